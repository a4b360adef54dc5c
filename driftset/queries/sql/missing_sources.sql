SELECT
    objid,
    taxon,
    source,
    CASE WHEN source IS NULL THEN 'no_file_name' WHEN length IS NULL THEN 'absent' ELSE 'empty' END
        AS reason
FROM labelled_objects
LEFT JOIN stored_files ON relative_path = source
WHERE coalesce(length, 0) <= 0
