SELECT finer.level, finer.taxon, coarser.taxon AS coarser_taxon, count(*) AS n
FROM classed_objects finer
JOIN classed_objects coarser
    ON coarser.objid = finer.objid
    AND right(coarser.level, 1)::INTEGER = right(finer.level, 1)::INTEGER + 1
GROUP BY finer.level, finer.taxon, coarser.taxon
QUALIFY count(*) OVER (PARTITION BY finer.level, finer.taxon) > 1
