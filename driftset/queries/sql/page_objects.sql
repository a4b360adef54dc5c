SELECT
    project_id,
    row_number() OVER (PARTITION BY project_id ORDER BY objid) - 1 AS "position",
    objid,
    txo_id,
    img_file_name,
    count(*) OVER (PARTITION BY project_id) AS total
FROM validated_objects
QUALIFY "position" = 0
