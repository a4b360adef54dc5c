SELECT
    project_id,
    annotator_id,
    count(*) AS n_objects,
    count(DISTINCT c.txo_id) AS n_taxa,
    count(*) / sum(count(*)) OVER (PARTITION BY project_id) AS share,
    row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, annotator_id)::INTEGER
        AS "position"
FROM last_changes c
JOIN catalogue_objects USING (objid)
WHERE c.status = 'V' AND annotator_id IS NOT NULL
GROUP BY project_id, annotator_id
