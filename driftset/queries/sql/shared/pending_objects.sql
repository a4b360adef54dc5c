SELECT
    objid,
    taxon,
    dest,
    dest NOT IN (SELECT relative_path FROM stored_files WHERE length > 0) AS needs_image,
    objid NOT IN (SELECT objid FROM earlier_features) AS needs_features
FROM labelled_objects
WHERE needs_image OR needs_features
