-- One step per depth: the taxa of every pool at that depth that is too small move up a node.
WITH RECURSIVE taxa AS (
    SELECT
        txo_id,
        count(*) AS n,
        CASE WHEN lineage = '/' THEN [] ELSE string_split(lineage, '/')[2:] END AS parts,
        greatest(7, ceil(sum(count(*)) OVER () / 100)) AS minimum
    FROM validated_objects
    JOIN known_lineages USING (txo_id)
    GROUP BY txo_id, lineage
),
pools AS (
    SELECT txo_id, n, parts, minimum, max(len(parts)) OVER () AS depth FROM taxa
    UNION ALL
    SELECT
        txo_id,
        n,
        CASE
            WHEN len(parts) = depth AND sum(n) OVER (PARTITION BY parts) < minimum
                THEN parts[:depth - 1]
            ELSE parts
        END,
        minimum,
        depth - 1
    FROM pools
    WHERE depth > 0
)
SELECT
    txo_id,
    n,
    '/' || coalesce(array_to_string(parts, '/'), '') AS group_lineage,
    sum(n) OVER (PARTITION BY group_lineage)::BIGINT AS group_size
FROM pools
WHERE depth = 0
