-- In doubled coordinates, a row's extent in the hull is the widest that any chord gives it.
WITH spans AS (
    SELECT objid, r, min(c) AS c0, max(c) AS c1 FROM particle_pixels GROUP BY objid, r
),
midpoints AS (
    SELECT objid, 2 * r + dy AS y, min(2 * c0 - 1 + abs(dy)) AS x0, max(2 * c1 + 1 - abs(dy)) AS x1
    FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM spans)
    GROUP BY ALL
),
chords AS (
    SELECT a.objid, a, b, unnest(range(ceil(a.y / 2)::INTEGER, floor(b.y / 2)::INTEGER + 1)) AS r
    FROM midpoints a
    JOIN midpoints b ON a.objid = b.objid AND a.y < b.y
),
widths AS (
    SELECT
        objid,
        floor(max((a.x1 * (b.y - 2 * r) + b.x1 * (2 * r - a.y)) / (2 * (b.y - a.y))))
            - ceil(min((a.x0 * (b.y - 2 * r) + b.x0 * (2 * r - a.y)) / (2 * (b.y - a.y))))
            + 1 AS n
    FROM chords
    GROUP BY objid, r
)
SELECT objid, area, sum(n)::BIGINT AS convex_area, area / sum(n) AS solidity
FROM widths
JOIN particle_sizes USING (objid)
GROUP BY objid, area
