-- Foreground pixels with their darkness w and the label of their 8-connected region.
WITH RECURSIVE foreground AS (
    SELECT objid, r, c, 255 - v AS w, c - row_number() OVER (PARTITION BY objid, r ORDER BY c) AS run
    FROM cropped_pixels
    WHERE 255 - v > 4
),
runs AS (
    SELECT objid, r, run, min(c) AS c0, max(c) AS c1, row_number() OVER (ORDER BY objid, r, run) AS id
    FROM foreground
    GROUP BY objid, r, run
),
contacts AS (
    SELECT a.id AS above, b.id AS below
    FROM runs a
    JOIN runs b ON a.objid = b.objid AND a.r + 1 = b.r AND a.c0 <= b.c1 + 1 AND b.c0 <= a.c1 + 1
),
steps AS (
    SELECT above AS id, below AS neighbour FROM contacts
    UNION ALL
    SELECT below, above FROM contacts
),
reached AS (
    SELECT id, id AS origin FROM runs WHERE id NOT IN (SELECT below FROM contacts)
    UNION
    SELECT neighbour, origin FROM reached JOIN steps USING (id) WHERE neighbour > origin
)
SELECT objid, dense_rank() OVER (PARTITION BY objid ORDER BY origin)::INTEGER AS label, r, c, w
FROM foreground
JOIN runs USING (objid, r, run)
JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
