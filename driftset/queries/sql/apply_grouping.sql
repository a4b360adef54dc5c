SELECT
    objid,
    txo_id,
    any_value(taxon) FILTER (level = 'level1') AS level1,
    any_value(taxon) FILTER (level = 'level2') AS level2,
    any_value(taxon) FILTER (level = 'level3') AS level3
FROM validated_objects
LEFT JOIN sheet_classes USING (txo_id)
GROUP BY objid, txo_id
