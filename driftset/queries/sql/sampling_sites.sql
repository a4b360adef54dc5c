SELECT DISTINCT obj_latitude AS lat, obj_longitude AS lon
FROM validated_objects
WHERE NOT isnan(obj_latitude) AND NOT isnan(obj_longitude)
