SELECT objid, change_id, status, txo_id, CASE WHEN status = 'V' THEN taxon END AS taxon, n_changes
FROM last_changes
LEFT JOIN finest_classes USING (txo_id)
JOIN (
    SELECT objid, count(DISTINCT change_id) AS n_changes FROM label_changes GROUP BY objid
) USING (objid)
