-- The Euler number comes from 2 x 2 windows (Gray 1971), the filled area from flooding the outside.
WITH RECURSIVE windows AS (
    SELECT objid, count(*) AS n_set, sum(k) AS corner_sum
    FROM (SELECT objid, r, c, unnest(range(4)) AS k FROM particle_pixels)
    GROUP BY objid, r + k // 2, c + k % 2
),
boxes AS (
    SELECT
        objid, min(r) - 1 AS r0, min(c) - 1 AS c0, max(r) - min(r) + 3 AS h, max(c) - min(c) + 3 AS w
    FROM particle_pixels
    GROUP BY objid
),
background AS (
    SELECT objid, r, c, r IN (r0, r0 + h - 1) OR c IN (c0, c0 + w - 1) AS is_rim
    FROM (
        SELECT *, r0 + k // w AS r, c0 + k % w AS c
        FROM (SELECT *, unnest(range(h * w)) AS k FROM boxes)
    )
    ANTI JOIN particle_pixels USING (objid, r, c)
),
outside AS (
    SELECT objid, r, c FROM background WHERE is_rim
    UNION
    SELECT b.objid, b.r, b.c
    FROM (SELECT objid, r, c, unnest(range(9)) AS k FROM outside) o
    JOIN background b ON b.objid = o.objid AND b.r = o.r + k // 3 - 1 AND b.c = o.c + k % 3 - 1
),
euler AS (
    SELECT
        objid,
        sum(CASE
            WHEN n_set = 1 THEN 1
            WHEN n_set = 3 THEN -1
            WHEN n_set = 2 AND corner_sum = 3 THEN -2
        END)::BIGINT // 4 AS euler_number
    FROM windows
    GROUP BY objid
)
SELECT objid, area, euler_number, h * w - n_outside AS filled_area
FROM particle_sizes
JOIN euler USING (objid)
JOIN boxes USING (objid)
JOIN (SELECT objid, count(*) AS n_outside FROM outside GROUP BY objid) USING (objid)
