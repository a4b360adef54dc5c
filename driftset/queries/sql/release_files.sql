SELECT *, sum(length) OVER (PARTITION BY entry)::BIGINT AS entry_bytes
FROM (
    SELECT relative_path, split_part(relative_path, '/', 1) AS entry, length
    FROM stored_files
    WHERE NOT starts_with(relative_path, 'orig_')
)
