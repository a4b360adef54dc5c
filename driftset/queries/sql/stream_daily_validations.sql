SELECT
    changed_at::DATE AS day,
    taxon,
    count(*) AS n,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM label_changes WHERE status = 'V')
JOIN finest_classes USING (txo_id)
GROUP BY ALL
