SELECT
    *,
    'orig_imgs/' || objid || '.' || regexp_extract(img_file_name, '\.([A-Za-z0-9]+)$', 1) AS source
FROM catalogue_objects
WHERE status = 'V'
