WITH RECURSIVE trials AS (
    SELECT objid, r, c, v, unnest([2, 4, 10, 20, 40]) AS threshold FROM cropped_pixels
),
runs AS (
    SELECT
        objid, threshold, r, min(c) AS c0, max(c) AS c1,
        row_number() OVER (ORDER BY objid, threshold, r, run) AS id
    FROM (
        SELECT *, c - row_number() OVER (PARTITION BY objid, threshold, r ORDER BY c) AS run
        FROM trials
        WHERE 255 - v > threshold
    )
    GROUP BY objid, threshold, r, run
),
contacts AS (
    SELECT a.id AS above, b.id AS below
    FROM runs a
    JOIN runs b
        ON a.objid = b.objid AND a.threshold = b.threshold AND a.r + 1 = b.r
        AND a.c0 <= b.c1 + 1 AND b.c0 <= a.c1 + 1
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
),
regions AS (
    SELECT objid, threshold, origin, sum(c1 - c0 + 1) AS area
    FROM runs
    JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
    GROUP BY ALL
),
pictures AS (
    SELECT objid, threshold, count(area) AS n, sum(area) AS foreground, max(area) AS largest
    FROM (SELECT DISTINCT objid, threshold FROM trials)
    LEFT JOIN regions USING (objid, threshold)
    GROUP BY ALL
)
SELECT
    project_id,
    threshold,
    count(*) AS n_images,
    count(*) FILTER (n = 0) AS n_blank,
    sum(n)::BIGINT AS n_regions,
    coalesce(sum(foreground), 0)::BIGINT AS foreground_pixels,
    coalesce(sum(largest), 0)::BIGINT AS particle_pixels
FROM pictures
JOIN catalogue_objects USING (objid)
GROUP BY project_id, threshold
