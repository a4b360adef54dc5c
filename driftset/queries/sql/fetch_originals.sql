SELECT
    objid,
    source,
    CASE
        WHEN stored.length > 0 THEN 'present'
        WHEN path IS NOT NULL THEN 'fetched'
        ELSE 'missing'
    END AS action,
    CASE WHEN action = 'fetched' THEN octet_length(content) END AS length,
    CASE WHEN action = 'fetched' THEN sha256(content) END AS sha256
FROM validated_objects
LEFT JOIN stored_files stored ON relative_path = source
LEFT JOIN vault_files ON path = img_file_name
