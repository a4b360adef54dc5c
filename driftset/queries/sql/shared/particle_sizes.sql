SELECT
    objid,
    count(*) AS area,
    sqrt(4 * count(*) / pi()) AS equivalent_diameter,
    min(w)::BIGINT AS min_intensity,
    avg(w) AS mean_intensity,
    max(w)::BIGINT AS max_intensity
FROM particle_pixels
GROUP BY objid
