WITH neighbours AS (
    SELECT
        objid, r AS own_r, c AS own_c, r + k // 3 - 1 AS r, c + k % 3 - 1 AS c, k % 2 = 1 AS is_side
    FROM (SELECT objid, r, c, unnest([0, 1, 2, 3, 5, 6, 7, 8]) AS k FROM particle_pixels)
),
border AS (
    SELECT objid, own_r, own_c
    FROM neighbours
    ANTI JOIN particle_pixels USING (objid, r, c)
    WHERE is_side
    GROUP BY ALL
),
codes AS (
    SELECT
        n.objid,
        1 + 2 * count(other.objid) FILTER (is_side) + 10 * count(other.objid) FILTER (NOT is_side)
            AS code
    FROM (SELECT * FROM neighbours SEMI JOIN border USING (objid, own_r, own_c)) n
    LEFT JOIN border other ON other.objid = n.objid AND other.own_r = n.r AND other.own_c = n.c
    GROUP BY n.objid, n.own_r, n.own_c
)
SELECT
    objid,
    count(*) AS n_border,
    sum(CASE
        WHEN code IN (5, 7, 15, 17, 25, 27) THEN 1
        WHEN code IN (21, 33) THEN sqrt(2)
        WHEN code IN (13, 23) THEN (1 + sqrt(2)) / 2
        ELSE 0
    END) AS perimeter
FROM codes
GROUP BY objid
