SELECT taxon, "set", lineage, size AS n
FROM (
    SELECT *, unnest(['train', 'val', 'test']) AS "set", unnest([n - 2 * held, held, held]) AS size
    FROM (SELECT *, floor(n * 0.15::DOUBLE)::BIGINT AS held FROM class_paths WHERE level = 'level1')
)
WHERE size > 0
