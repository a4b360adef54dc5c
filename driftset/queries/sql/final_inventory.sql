SELECT lineage, taxon, n, row_number() OVER (ORDER BY lineage, taxon)::INTEGER AS "position"
FROM class_paths
WHERE level = 'level1'
