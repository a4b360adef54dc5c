SELECT
    taxon,
    count(*) AS n,
    avg(area) AS mean_area,
    stddev_samp(area) AS sd_area,
    median(area) AS median_area,
    avg(mean_intensity) AS mean_intensity,
    avg(eccentricity) AS mean_eccentricity
FROM labelled_objects
JOIN particle_sizes USING (objid)
JOIN particle_ellipses USING (objid)
GROUP BY taxon
