WITH earlier AS (
    SELECT objid, taxon, true AS was_in FROM labelled_objects
),
later AS (
    SELECT objid, taxon, true AS is_in
    FROM changed_objects
    JOIN finest_classes USING (txo_id)
    WHERE status = 'V'
)
SELECT
    taxon,
    count(was_in) AS n_before,
    count(is_in) AS n_after,
    count(*) FILTER (was_in IS NULL) AS n_gained,
    count(*) FILTER (is_in IS NULL) AS n_lost
FROM earlier
FULL JOIN later USING (objid, taxon)
GROUP BY ALL
