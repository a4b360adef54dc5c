SELECT
    sample_id,
    project_id,
    name,
    count(objid) AS n_objects,
    count(objid) FILTER (status = 'V') AS n_validated,
    coalesce(any_value(total), 0) AS project_validated
FROM project_samples
LEFT JOIN catalogue_objects USING (sample_id, project_id)
LEFT JOIN (SELECT project_id, count(*) AS total FROM validated_objects GROUP BY ALL) USING (project_id)
GROUP BY sample_id, project_id, name
