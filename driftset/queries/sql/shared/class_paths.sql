-- A class's common ancestor is the deepest node that all its placed objects pass through.
WITH sizes AS (
    SELECT level, taxon, count(*) AS n, count(lineage) AS n_placed
    FROM classed_objects
    LEFT JOIN known_lineages USING (txo_id)
    GROUP BY ALL
),
visits AS (
    SELECT level, taxon, node, depth, count(*) AS n_placed
    FROM classed_objects
    JOIN object_nodes USING (objid)
    GROUP BY ALL
),
ancestors AS (
    SELECT level, taxon, n, coalesce(arg_max(node, depth), '/') AS common
    FROM sizes
    LEFT JOIN visits USING (level, taxon, n_placed)
    GROUP BY ALL
)
SELECT
    *,
    regexp_replace(
        CASE
            WHEN string_split(common, '/')[-1] = string_split(taxon, '<')[1] THEN common
            ELSE coalesce(nullif(regexp_replace(common, '/[^/]*$', ''), ''), '/')
                || '/' || regexp_replace(taxon, '^(.*)<([^<]*)$', '\2/\1', 's')
        END,
        '//',
        '/'
    ) AS lineage
FROM ancestors
