SELECT
    project_id,
    count(*) AS n,
    sum(area) / sum(number) AS area_ratio,
    CASE WHEN count(DISTINCT area) > 1 AND count(DISTINCT number) > 1 THEN corr(area, number) END
        AS correlation,
    count(*) FILTER (area > 2 * number OR number > 2 * area) AS n_discordant
FROM free_values
JOIN particle_sizes USING (objid)
WHERE name = 'area' AND number > 0
GROUP BY project_id
