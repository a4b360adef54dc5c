-- The first channel's value v at row r and column c of each usable raster, above its scale bar.
SELECT
    objid,
    height - 31 AS height,
    width,
    CAST(i // channels // width AS INTEGER) AS r,
    CAST(i // channels % width AS INTEGER) AS c,
    CAST('0x' || digits AS INTEGER) AS v
FROM (
    SELECT
        objid,
        image.height AS height,
        image.width AS width,
        image.channels AS channels,
        unnest(range(octet_length(image.data))) AS i,
        unnest(regexp_extract_all(hex(image.data), '..')) AS digits
    FROM image_rasters
    WHERE image.height > 31 AND image.width > 0 AND image.channels > 0
        AND octet_length(image.data) = image.height::HUGEINT * image.width * image.channels
)
WHERE i % channels = 0 AND i // channels // width < height - 31
