SELECT objid, img_file_name, source, if(length IS NULL, 'absent', 'empty') AS reason
FROM validated_objects
LEFT JOIN stored_files ON relative_path = source
WHERE source IS NOT NULL AND coalesce(length, 0) <= 0
