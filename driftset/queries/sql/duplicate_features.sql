SELECT objid, count(*) - 1 AS n_extra, count(DISTINCT measured_at) AS n_runs
FROM earlier_features
GROUP BY objid
HAVING count(*) > 1
