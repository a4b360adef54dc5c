SELECT
    project_id,
    level,
    count(*) AS n_before,
    count(*) FILTER (n_values = 1) AS n_after,
    count(*) FILTER (n_values IS NULL) AS n_not_in_sheet,
    count(*) FILTER (n_values = 0) AS n_blank,
    count(*) FILTER (n_values > 1) AS n_conflict
FROM (
    SELECT project_id, txo_id, unnest(['level1', 'level2', 'level3']) AS level
    FROM validated_objects
)
LEFT JOIN sheet_classes USING (txo_id, level)
GROUP BY project_id, level
