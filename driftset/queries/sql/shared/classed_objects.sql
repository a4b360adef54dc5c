SELECT objid, txo_id, level, taxon
FROM validated_objects
JOIN sheet_classes USING (txo_id)
WHERE taxon IS NOT NULL
