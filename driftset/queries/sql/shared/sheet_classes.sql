SELECT
    id AS txo_id,
    level,
    count(DISTINCT cell) AS n_values,
    CASE WHEN count(DISTINCT cell) = 1 THEN any_value(cell) END AS taxon
FROM (
    SELECT
        id,
        unnest(['level1', 'level2', 'level3']) AS level,
        nullif(nullif(trim(unnest([level1, level2, level3]), ' ' || chr(9)), ''), 'NA') AS cell
    FROM grouping_sheet
    WHERE id IS NOT NULL
)
GROUP BY id, level
