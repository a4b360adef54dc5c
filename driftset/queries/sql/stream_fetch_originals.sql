SELECT objid, source, octet_length(content) AS length, sha256(content) AS sha256
FROM validated_objects
JOIN vault_files ON path = img_file_name
