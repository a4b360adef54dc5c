SELECT
    i.lineage,
    id,
    i.level0,
    i.n0,
    nullif(nullif(trim(level1, ' ' || chr(9)), ''), 'NA') AS level1,
    nullif(nullif(trim(level2, ' ' || chr(9)), ''), 'NA') AS level2,
    nullif(nullif(trim(level3, ' ' || chr(9)), ''), 'NA') AS level3,
    nullif(nullif(trim(note, ' ' || chr(9)), ''), 'NA') AS note
FROM inventory_rows i
LEFT JOIN grouping_sheet USING (id)
