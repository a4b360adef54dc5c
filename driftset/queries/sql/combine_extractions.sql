SELECT
    column_name,
    count(DISTINCT project_id)::INTEGER AS n_projects,
    (SELECT count(*) FROM sampled_objects) AS n_rows,
    CASE WHEN is_text THEN count(value) ELSE count(number) END AS n_filled,
    min(number) FILTER (NOT is_text) AS min_value,
    max(number) FILTER (NOT is_text) AS max_value
FROM declared_fields
LEFT JOIN (SELECT * FROM free_values SEMI JOIN sampled_objects USING (objid)) USING (project_id, name)
GROUP BY column_name, is_text
