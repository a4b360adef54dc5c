WITH feature_rows AS (
    SELECT objid FROM earlier_features SEMI JOIN labelled_objects USING (objid)
)
SELECT 'validated' AS metric, count(*) AS n FROM validated_objects
UNION ALL
SELECT 'objects', count(*) FROM labelled_objects
UNION ALL
SELECT 'originals', count(*) FROM stored_files WHERE starts_with(relative_path, 'orig_imgs/')
UNION ALL
SELECT 'pending', count(*) FROM pending_objects
UNION ALL
SELECT 'feature_rows', count(*) FROM feature_rows
UNION ALL
SELECT 'duplicate_rows', count(*) - count(DISTINCT objid) FROM feature_rows
UNION ALL
SELECT 'images', count(*) FROM stored_files SEMI JOIN labelled_objects ON dest = relative_path
UNION ALL
SELECT 'orphans', count(*)
FROM stored_files
ANTI JOIN labelled_objects ON dest = relative_path
WHERE relative_path LIKE 'imgs/%.png'
