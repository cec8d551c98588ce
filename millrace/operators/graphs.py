"""Iterative graph algorithms: root finding and connected components.

Both operators take a number of iterations logarithmic in the input size. Each iteration is
materialized to shared storage, so losing an executor only recomputes part of one iteration. No
join reads directly from an aggregate, which lets adaptive query execution split the skewed
partition of a high-degree node.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.execution import materialize
from millrace.operators.joins import join_lookup


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node, given its unique ``id`` and its ``parent``.

    A node is a root if its parent is null or missing from the input. Root and depth are null for
    nodes that are in a cycle or lead into one.
    """
    nodes_df = materialize(nodes_df.select("id", "parent"))
    children_df = nodes_df.where(F.col("parent").isNotNull())
    parent_ids_df = children_df.select(F.col("parent").alias("id")).distinct()
    ancestors_df = _resolve_ancestors(nodes_df.join(parent_ids_df, "id", "left_semi"))

    is_parent_missing = F.col("top").isNull()
    reaches_root = F.col("next").isNull()
    resolved_df = join_lookup(
        children_df, ancestors_df, "parent", "id", keep_unmatched=True
    ).select(
        "id",
        F.when(is_parent_missing, F.col("id"))
        .when(reaches_root, F.col("top"))
        .alias("root"),
        F.when(is_parent_missing, 0)
        .when(reaches_root, F.col("links") + 1)
        .alias("depth"),
    )
    roots_df = nodes_df.where(F.col("parent").isNull())
    return resolved_df.union(roots_df.select("id", F.col("id").alias("root"), F.lit(0)))


def _resolve_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Find each node's highest ancestor (``top``) and its distance (``links``) by pointer doubling.

    ``next`` is the parent of ``top`` and ends up null unless the path contains a cycle. While any
    node with a path to a root is unresolved, the one nearest its root resolves in the next
    iteration, so the loop can stop as soon as an iteration resolves no nodes.
    """
    initial_columns = F.col("id").alias("top"), F.lit(0).cast("long").alias("links")
    active_df = nodes_df.select("id", *initial_columns, F.col("parent").alias("next"))
    resolved_dfs: list[DataFrame] = []
    previous_unresolved_count = None
    while True:
        observation = Observation()
        active_df = materialize(
            active_df.observe(observation, F.count("next").alias("climbing"))
        )
        all_nodes_df = reduce(DataFrame.union, resolved_dfs, active_df)
        if observation.get["climbing"] in (0, previous_unresolved_count):
            return all_nodes_df
        previous_unresolved_count = observation.get["climbing"]
        resolved_dfs.append(active_df.where(F.col("next").isNull()))
        active_df = _pointer_jump(
            active_df.where(F.col("next").isNotNull()), all_nodes_df
        )


def _pointer_jump(unresolved_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    """Extend each path with that of its ``next`` node. If that is missing, ``top`` is a root."""
    next_nodes_df = all_nodes_df.toDF("next", "its_top", "its_links", "its_next")
    return unresolved_df.join(next_nodes_df, "next", "left").select(
        "id",
        F.coalesce("its_top", "top").alias("top"),
        (F.col("links") + F.coalesce(F.col("its_links") + 1, F.lit(0))).alias("links"),
        F.col("its_next").alias("next"),
    )


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each node with its ``component``, given unique ``node`` rows and ``(a, b)`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into a nearby node
    with a low hash until no edges remain. Each iteration shrinks the graph by a constant fraction,
    regardless of topology. The label is an arbitrary but deterministic member of the component.
    """
    merge_dfs: list[DataFrame] = []
    edges_df = _normalize_edges(edges_df)
    while not edges_df.isEmpty():
        merge_df = _pick_merge_targets(edges_df, seed=len(merge_dfs))
        merge_dfs.append(merge_df)
        for endpoint in ("a", "b"):
            edges_df = edges_df.join(
                merge_df.withColumnRenamed("node", endpoint), endpoint
            )
            edges_df = edges_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges_df = _normalize_edges(edges_df)
    initial_labels_df = nodes_df.select("node", F.col("node").alias("component"))
    return reduce(
        lambda acc, labels_df: _relabel(labels_df, acc),
        reversed([initial_labels_df, *merge_dfs]),
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.where(F.col("a") != F.col("b")).distinct())


def _pick_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's choice, whichever is lower.

    Looking two hops ahead lets a star graph contract in a single iteration.
    """

    def build_rank_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )

    adjacency_df = edges_df.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbour = F.min(build_rank_key("neighbour"))["node"]
    candidates_df = materialize(
        adjacency_df.groupBy("node").agg(min_neighbour.alias("pick"))
    )
    two_hop_df = candidates_df.join(candidates_df.toDF("pick", "its_pick"), "pick")
    target = F.least(build_rank_key("pick"), build_rank_key("its_pick"))["node"]
    return materialize(two_hop_df.select("node", target.alias("component")))


def _relabel(labels_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    """Remap component labels using ``merge_df``, leaving unmatched labels unchanged."""
    joined_df = labels_df.join(
        merge_df.toDF("component", "merged"), "component", "left"
    )
    return joined_df.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
