SELECT objid, project_id, txo_id, img_file_name, lineage, taxon
FROM validated_objects
LEFT JOIN known_lineages USING (txo_id)
LEFT JOIN finest_classes USING (txo_id)
