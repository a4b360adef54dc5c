SELECT lineage, txo_id AS id, txo_display_name AS level0, count(*) AS n0
FROM validated_objects
JOIN known_lineages USING (txo_id)
WHERE txo_display_name IS NOT NULL
GROUP BY ALL
