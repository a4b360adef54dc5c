SELECT
    objid,
    height,
    width,
    count(*) FILTER (v < 20) AS n_whitened,
    sum(cleaned)::BIGINT AS pixel_sum,
    sha256(unhex(string_agg(printf('%02x', cleaned), '' ORDER BY r, c))) AS pixel_sha256
FROM (SELECT *, if(v < 20, 0, 255 - v) AS cleaned FROM cropped_pixels)
GROUP BY objid, height, width
