WITH filled AS (
    SELECT
        objid,
        any_value(number) FILTER (name = 'area') AS fre_area,
        any_value(value) FILTER (name = 'tag') AS fre_tag,
        count(*) AS n_free
    FROM free_values
    JOIN project_columns USING (project_id, name)
    WHERE number IS NOT NULL OR (kind = 'text' AND value IS NOT NULL)
    GROUP BY objid
)
SELECT
    objid, project_id, txo_id, txo_display_name, img_file_name, lineage, fre_area, fre_tag,
    coalesce(n_free, 0)::INTEGER AS n_free
FROM sampled_objects
LEFT JOIN known_lineages USING (txo_id)
LEFT JOIN filled USING (objid)
