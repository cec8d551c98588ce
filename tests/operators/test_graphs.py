import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators import graphs
from millrace.operators.execution import materialize
from millrace.operators.graphs import connected_components, find_roots
from millrace.session import settings
from tests.support import to_multiset, table, values


def find_root_and_depth(node: int, parents: dict) -> tuple:
    seen = {node}
    while parents[node] in parents:
        node = parents[node]
        if node in seen:
            return None, None
        seen.add(node)
    return node, len(seen) - 1


def test_find_roots_handles_chains_stars_cycles_and_orphans(spark):
    rng = random.Random(0)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        **dict.fromkeys(range(100, 200), 3),
        **{200: 200, 201: 202, 202: 203, 203: 201, 204: 203, 205: 204},
        **{300: 9999, 301: 300, 302: 9999, 303: None},
        **{node: rng.randrange(400, 520) for node in range(400, 500)},
    }
    roots_df = find_roots(table(spark, "id int, parent int", parents.items()))
    assert to_multiset(roots_df) == to_multiset(
        (node, *find_root_and_depth(node, parents)) for node in parents
    )


def test_find_roots_handles_empty_input(spark):
    assert find_roots(table(spark, "id int, parent int", [])).count() == 0


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *[(node, node + 1) for node in range(60)],
        *[(199, node) for node in range(100, 199)],
        *[(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)],
        *[(70, 70), (71, 72), (72, 71), (73, None)],
    ]
    components = {node: frozenset([node]) for node in range(400)}
    for a, b in edges[:-1]:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    nodes = table(spark, "node int", [(node,) for node in components])
    labels = connected_components(nodes, table(spark, "a int, b int", edges)).collect()
    assert sorted(node for node, _ in labels) == sorted(components)
    assert all(label in components[node] for node, label in labels)
    assert len({label for _, label in labels}) == len(set(components.values()))


def test_isolated_nodes_form_singleton_components(spark):
    empty_edges_df = table(spark, "a int, b int", [])
    labels = connected_components(table(spark, "node int", [(1,)]), empty_edges_df)
    assert to_multiset(labels) == to_multiset([(1, 1)])


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_joins_on_high_degree_node_are_split_across_partitions(spark):
    children = spark.range(1, 40_001, 1, 8)
    labels = materialize(
        children.select(F.col("id").alias("node"), F.lit(0).alias("component"))
    )
    pointers = materialize(
        children.selectExpr("id", "id AS top", "0 AS links", "0 AS next")
    )
    small_partition_conf = {
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, small_partition_conf):
        for joined in (
            graphs._relabel(labels, labels),
            graphs._pointer_jump(pointers, pointers),
        ):
            rows_per_partition = Counter(
                values(joined.select(F.spark_partition_id(), "*"))
            )
            assert rows_per_partition.total() == 40_000
            assert max(rows_per_partition.values()) <= 40_000 / 4
