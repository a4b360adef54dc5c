SELECT txo_id, names, '/' || coalesce(array_to_string(names, '/'), '') AS lineage
FROM (
    SELECT txo_id, list_reverse(list_filter(ancestors, lambda name: name IS NOT NULL)) AS names
    FROM taxonomy
)
