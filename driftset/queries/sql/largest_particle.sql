SELECT
    objid,
    label,
    count(*) AS area,
    count(*) OVER (PARTITION BY objid)::INTEGER AS n_regions,
    count(*) / sum(count(*)) OVER (PARTITION BY objid) AS foreground_share
FROM region_pixels
GROUP BY objid, label
QUALIFY row_number() OVER (PARTITION BY objid ORDER BY count(*) DESC, label) = 1
