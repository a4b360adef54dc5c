SELECT
    least(floor((90 - obj_latitude) * 2), 359)::INTEGER AS map_row,
    least(floor((obj_longitude + 180) * 2), 719)::INTEGER AS map_col,
    count(DISTINCT (obj_latitude, obj_longitude)) AS n_sites,
    count(*) AS n
FROM validated_objects
WHERE obj_latitude BETWEEN -90 AND 90 AND obj_longitude BETWEEN -180 AND 180
GROUP BY ALL
