SELECT
    objid,
    label,
    count(*) AS area,
    min(r) AS min_row,
    min(c) AS min_col,
    max(r) - min(r) + 1 AS box_height,
    max(c) - min(c) + 1 AS box_width
FROM region_pixels
GROUP BY objid, label
