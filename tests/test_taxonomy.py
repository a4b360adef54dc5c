import random
from collections import Counter

import pytest

from driftset.operators import taxonomy
from driftset.operators.inventory import class_inventory
from tests.support import collect_sorted, table

COUNTS_SCHEMA = "txo_id bigint, n bigint, lineage string"


def test_lineage_skips_null_names_and_is_null_for_unknown_taxa(spark):
    taxonomy_df = table(
        spark, "taxonomy", [(1, ["c", None, "b b", "a"]), (2, []), (3, ["unused"])]
    )
    objects_df = table(spark, "txo_id bigint", [(1,), (1,), (2,), (9,), (None,)])
    assert collect_sorted(taxonomy.taxon_lineages(objects_df, taxonomy_df)) == [
        (1, "/a/b b/c", 3),
        (2, "/", 0),
        (9, None, None),
    ]


def test_class_lineage_ends_with_class_name(spark):
    cases = {
        "Copepoda": (["/life/Copepoda", "/life/Copepoda/Calanoida"], "/life/Copepoda"),
        "nauplii<Crustacea": (
            ["/life/Crustacea/nauplii", None],
            "/life/Crustacea/nauplii",
        ),
        "jelly": (
            ["/life/Cnidaria/Hydrozoa", "/life/Cnidaria/Hydroidolina"],
            "/life/jelly",
        ),
        "other<Mollusca": (
            ["/life/Mollusca/a", "/life/Mollusca/b"],
            "/life/Mollusca/other",
        ),
        "junk": (["/inert/fiber", "/life/part"], "/junk"),
        "s": (["/a/b", "/a/b c", "/a/b/z"], "/s"),
        "unplaced": ([None], "/unplaced"),
        "top": (["/", "/a/top"], "/top"),
    }
    members = [(name, path, 1) for name, (paths, _) in cases.items() for path in paths]
    inventory_df = class_inventory(
        table(spark, "taxon string, lineage string, n bigint", members)
    )
    assert collect_sorted(inventory_df, "taxon", "lineage", "n") == sorted(
        (name, lineage, len(paths)) for name, (paths, lineage) in cases.items()
    )


def test_rollup_matches_whole_path_components(spark):
    counts = [
        (1, 2, "/a/b"),
        (2, 3, "/a/bc"),
        (3, 5, "/a"),
        (4, 7, "/a/b"),
        (5, 1, "/"),
        (6, 1),
    ]
    assert collect_sorted(
        taxonomy.lineage_rollup(table(spark, COUNTS_SCHEMA, counts))
    ) == [
        ("/a", 1, 5, 17, 4),
        ("/a/b", 2, 9, 9, 2),
        ("/a/bc", 2, 3, 3, 1),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_suggest_grouping_matches_bottom_up_merge(spark, seed):
    rng = random.Random(seed)
    nodes = {
        i: tuple(rng.choices(["a", "ab", "c"], k=rng.randint(0, 6))) for i in range(300)
    }
    sizes = {i: rng.choice([1, 1, 2, 5, 60]) for i in nodes}
    counts_df = table(
        spark, COUNTS_SCHEMA, [(i, sizes[i], "/" + "/".join(nodes[i])) for i in nodes]
    )

    def count_objects_per_node():
        return Counter(node for i, node in nodes.items() for _ in range(sizes[i]))

    min_size = -(-sum(sizes.values()) // 100)
    for depth in range(6, 0, -1):
        small_nodes = {
            node
            for node, n in count_objects_per_node().items()
            if len(node) == depth and n < min_size
        }
        nodes = {
            i: node[:-1] if node in small_nodes else node for i, node in nodes.items()
        }
    group_sizes = count_objects_per_node()
    assert collect_sorted(taxonomy.suggest_grouping(counts_df)) == [
        (i, sizes[i], "/" + "/".join(node), group_sizes[node])
        for i, node in nodes.items()
    ]


def test_suggest_grouping_merges_into_root_when_too_few_objects(spark):
    counts_df = table(
        spark, COUNTS_SCHEMA, [(1, 2, "/a/b"), (2, 4, "/a"), (3, 50, None)]
    )
    assert collect_sorted(taxonomy.suggest_grouping(counts_df)) == [
        (1, 2, "/", 6),
        (2, 4, "/", 6),
    ]


def reference_resolve_lineage(txo_id, links, tree):
    names, visited = [], set()
    while txo_id not in visited:
        visited.add(txo_id)
        txo_id, name = links[txo_id]
        names.insert(0, name)
        if txo_id is None or txo_id in tree:
            names = [name for name in reversed(tree.get(txo_id, [])) if name] + names
            outcome = "root" if txo_id is None else "anchored"
            return outcome, txo_id, "/" + "/".join(names), len(names)
        if txo_id not in links:
            return "dangling", None, None, None
    return "cycle", None, None, None


@pytest.mark.parametrize("options", [{}, {"salt_above": 0}])
def test_resolve_linked_taxa_matches_reference_traversal(spark, options):
    rng = random.Random(0)
    tree = {1: ["b", None, "a"], 2: []}
    links = {i: (i - 1 if i > 100 else 1, f"deep {i}") for i in range(100, 230)}
    links |= {i: (300 + (i + 1) % 9, "ring") for i in range(300, 309)}
    links |= {i: (1000 + (i + 1) % 1000, "long ring") for i in range(1000, 2000)}
    links |= {2: (300, "also established"), 3: (2, "x"), 4: (4, "own parent")}
    links |= {5: (None, "new root"), 6: (0, "lost")}
    for i in range(400, 700):
        links[i] = (rng.choice([4, 5, 6, 229, rng.choice(list(links))]), f"leaf/{i}")
    resolved_df = taxonomy.resolve_linked_taxa(
        table(spark, "taxon_links", [(i, *link) for i, link in links.items()]),
        table(spark, "taxonomy", tree.items()),
        **options,
    )
    assert collect_sorted(resolved_df) == [
        (i, *reference_resolve_lineage(i, links, tree)) for i in sorted(links)
    ]
