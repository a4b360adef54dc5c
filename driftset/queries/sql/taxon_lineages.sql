SELECT DISTINCT txo_id, lineage, len(names)::INTEGER AS depth
FROM validated_objects
LEFT JOIN known_lineages USING (txo_id)
WHERE txo_id IS NOT NULL
