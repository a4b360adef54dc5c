SELECT *
FROM region_pixels
SEMI JOIN (
    SELECT objid, label
    FROM region_pixels
    GROUP BY objid, label
    QUALIFY row_number() OVER (PARTITION BY objid ORDER BY count(*) DESC, label) = 1
) USING (objid, label)
