SELECT objid, c.status, c.txo_id, c.txo_display_name, img_file_name, change_id
FROM catalogue_objects
JOIN last_changes c USING (objid)
UNION ALL
SELECT objid, status, txo_id, txo_display_name, img_file_name, NULL
FROM catalogue_objects
ANTI JOIN last_changes USING (objid)
