SELECT
    lat,
    lon,
    sum(size)::BIGINT AS n,
    count(*) AS n_classes,
    first(taxon ORDER BY size DESC, taxon) AS top_taxon,
    max(size) / sum(size) AS top_share
FROM (
    SELECT obj_latitude AS lat, obj_longitude AS lon, taxon, count(*) AS size
    FROM labelled_objects
    WHERE NOT isnan(obj_latitude) AND NOT isnan(obj_longitude)
    GROUP BY ALL
)
GROUP BY lat, lon
