SELECT
    *,
    CASE
        WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE)
    END AS number
FROM (
    SELECT objid, project_id, unnest(map_keys(free)) AS name, unnest(map_values(free)) AS value
    FROM validated_objects
)
