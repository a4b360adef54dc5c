SELECT
    *,
    'imgs/' || CASE
        WHEN regexp_full_match(taxon, '\.+') THEN repeat('%2E', length(taxon))
        ELSE replace(replace(taxon, '%', '%25'), '/', '%2F')
    END || '/' || objid || '.png' AS dest
FROM validated_objects
JOIN finest_classes USING (txo_id)
