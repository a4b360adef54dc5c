-- Works down from the ends of the chains; a taxon that is never reached lies in or below a cycle.
WITH RECURSIVE resolved AS (
    SELECT
        link.txo_id,
        CASE
            WHEN anchor.txo_id IS NOT NULL THEN 'anchored'
            WHEN parent_id IS NULL THEN 'root'
            ELSE 'dangling'
        END AS outcome,
        anchor.txo_id AS anchor_id,
        list_append(coalesce(anchor.names, []), name) AS names
    FROM taxon_links link
    LEFT JOIN known_lineages anchor ON anchor.txo_id = parent_id
    WHERE anchor.txo_id IS NOT NULL
        OR parent_id IS NULL
        OR parent_id NOT IN (SELECT txo_id FROM taxon_links)
    UNION ALL
    SELECT link.txo_id, outcome, anchor_id, list_append(names, name)
    FROM taxon_links link
    JOIN resolved ON resolved.txo_id = parent_id
    WHERE parent_id NOT IN (SELECT txo_id FROM taxonomy)
)
SELECT
    txo_id,
    coalesce(outcome, 'cycle') AS outcome,
    anchor_id,
    CASE WHEN outcome <> 'dangling' THEN '/' || array_to_string(names, '/') END AS lineage,
    CASE WHEN outcome <> 'dangling' THEN len(names)::INTEGER END AS depth
FROM taxon_links
LEFT JOIN resolved USING (txo_id)
