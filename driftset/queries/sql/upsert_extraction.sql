SELECT objid, txo_id, txo_display_name, img_file_name, lineage, change_id
FROM changed_objects
LEFT JOIN known_lineages USING (txo_id)
WHERE status = 'V'
