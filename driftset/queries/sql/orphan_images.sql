SELECT relative_path, length, dest AS current_dest
FROM stored_files
LEFT JOIN labelled_objects ON objid || '.png' = string_split(relative_path, '/')[-1]
WHERE relative_path LIKE 'imgs/%.png' AND relative_path NOT IN (SELECT dest FROM labelled_objects)
