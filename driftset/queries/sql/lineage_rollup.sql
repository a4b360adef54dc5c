SELECT
    node,
    depth::INTEGER AS depth,
    count(*) FILTER (lineage = node) AS n_own,
    count(*) AS n_total,
    count(DISTINCT txo_id) AS n_taxa
FROM object_nodes
GROUP BY node, depth
