-- Each validated object with every node from below the root down to its own.
SELECT objid, txo_id, lineage, depth, '/' || array_to_string(parts[:depth], '/') AS node
FROM (
    SELECT *, unnest(range(1, len(parts) + 1)) AS depth
    FROM (
        SELECT objid, txo_id, lineage, string_split(lineage, '/')[2:] AS parts
        FROM validated_objects
        JOIN known_lineages USING (txo_id)
        WHERE lineage <> '/'
    )
)
