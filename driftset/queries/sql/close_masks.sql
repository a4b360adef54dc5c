WITH disks AS (
    SELECT objid, r AS centre_r, c AS centre_c, r + k // 5 - 2 AS r, c + k % 5 - 2 AS c
    FROM (SELECT objid, r, c, unnest(range(25)) AS k FROM cropped_pixels)
    WHERE (k // 5 - 2) ^ 2 + (k % 5 - 2) ^ 2 <= 4
),
dilated AS (
    SELECT objid, centre_r AS r, centre_c AS c, bool_or(255 - v > 4) AS is_dilated
    FROM disks
    JOIN cropped_pixels USING (objid, r, c)
    GROUP BY objid, centre_r, centre_c
),
closed AS (
    SELECT objid, centre_r AS r, centre_c AS c, bool_and(is_dilated) AS is_closed
    FROM disks
    JOIN dilated USING (objid, r, c)
    GROUP BY objid, centre_r, centre_c
)
SELECT
    objid,
    count(*) FILTER (255 - v > 4) AS n_foreground,
    count(*) FILTER (is_dilated) AS n_dilated,
    count(*) FILTER (is_closed) AS n_closed,
    sha256(unhex(string_agg(if(is_closed, '01', '00'), '' ORDER BY r, c))) AS mask_sha256
FROM cropped_pixels
JOIN dilated USING (objid, r, c)
JOIN closed USING (objid, r, c)
GROUP BY objid
