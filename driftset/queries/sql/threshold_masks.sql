SELECT
    objid,
    height,
    width,
    count(*) FILTER (255 - v > 4) AS n_foreground,
    sha256(unhex(string_agg(if(255 - v > 4, '01', '00'), '' ORDER BY r, c))) AS mask_sha256
FROM cropped_pixels
GROUP BY objid, height, width
