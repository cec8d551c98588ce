"""Generate candidate pairs from an inverted index without enumerating every pair in each list.

A posting is a (``list``, ``node``) row. A node is a distinct text described by :data:`SUMMARY_COLUMNS`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from millrace.llm.blocks import Block, partition_into_blocks
from millrace.llm.count_min import CountMin
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.tasks import Columns, map_batches
from millrace.operators.execution import materialize
from millrace.operators.joins import join_lookup
from millrace.operators.windows import group_max, ordered_groups

SUMMARY_COLUMNS = ["n_shingles", "signature", "parity"]

_PAIR_BATCH_SIZE = 1 << 15
_NO_SLACK = -1


class CandidateFilter:
    """Filter candidate pairs using structs of :data:`SUMMARY_COLUMNS`, without reading the texts."""

    def __init__(self, similarity: SimilarityConfig, entries: pa.StructArray):
        def decode_matrix(field_name: str) -> np.ndarray:
            buffer = b"".join(entries.field(field_name).to_pylist())
            return np.frombuffer(buffer, np.uint8).reshape(len(entries), -1)

        self._similarity = similarity
        self._min_matches = similarity.min_matches()
        self._sizes = entries.field("n_shingles").to_numpy()
        self._signatures = decode_matrix("signature")
        self._parities = decode_matrix("parity").view(np.uint64)

    def are_candidates(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return whether each pair collides in enough lists and could meet the Jaccard threshold.

        Collisions in skipped lists count too. Both checks are conservative: one byte per coordinate
        can only overcount collisions, and parity bits can only undercount differences.
        """
        collisions = (self._signatures[left_idx] == self._signatures[right_idx]).sum(
            1, dtype=np.int32
        )
        parity_diffs = np.bitwise_count(
            self._parities[left_idx] ^ self._parities[right_idx]
        )
        left_sizes = self._sizes[left_idx]
        right_sizes = self._sizes[right_idx]
        min_symmetric_diff = np.maximum(
            parity_diffs.sum(1, dtype=np.int64), np.abs(left_sizes - right_sizes)
        )
        may_meet_threshold = (
            self._similarity.slack(left_sizes + right_sizes, min_symmetric_diff) >= 0
        )
        return (collisions >= self._min_matches) & may_meet_threshold


def find_leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the leader ``b`` (highest ``typicality``) of each of its lists."""
    postings = postings.select(
        "list", "node", F.struct("typicality", "node").alias("standing")
    )
    with_leaders = (
        ordered_groups(postings, ["list"], ["node"])
        .add(leader=group_max("standing"))
        .rows()
    )
    pairs = with_leaders.select(
        F.col("node").alias("a"), F.col("leader.node").alias("b")
    )
    return pairs.where(F.col("a") != F.col("b")).distinct()


def find_cross_group_pairs(
    postings: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return all candidate pairs (``a``, ``b``) that share a posting list but not a ``group``.

    ``nodes`` holds each node's summary columns and ``text``. A ``camp`` is a subset of a list whose
    members need not be compared with each other. Members outside the largest camp are outer members.
    """
    postings = postings.withColumn("camp", F.col("group"))
    list_stats = _find_mixed_lists(postings)
    is_long = F.col("length") > tile_size
    postings_to_tile = _join_list_stats(postings, list_stats.where(~is_long))
    if not list_stats.where(is_long).isEmpty():
        long_list_postings = materialize(
            _join_list_stats(postings, list_stats.where(is_long))
        )
        pruned = _prune_long_lists(long_list_postings, nodes, similarity)
        postings_to_tile = postings_to_tile.union(
            _join_list_stats(pruned, _find_mixed_lists(pruned))
        )

    def generate_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _generate_tile_candidates(similarity, batch["entries"])

    tiles = _tiles(
        postings_to_tile.join(nodes.select("node", *SUMMARY_COLUMNS), "node"), tile_size
    )
    return map_batches(tiles, generate_candidates, "a long, b long").distinct()


def _find_mixed_lists(postings: DataFrame) -> DataFrame:
    """Return the lists with more than one ``camp``, along with their ``length`` and ``largest`` camp."""
    return materialize(
        postings.groupBy("list", "camp")
        .agg(F.count("*").alias("size"))
        .groupBy("list")
        .agg(
            F.max(F.struct("size", "camp")).alias("largest"),
            F.sum("size").alias("length"),
        )
        .where(F.col("length") > F.col("largest.size"))
    )


def _join_list_stats(postings: DataFrame, list_stats: DataFrame) -> DataFrame:
    with_stats = join_lookup(postings, list_stats, "list")
    return with_stats.select("list", "node", "group", "camp", "largest", "length")


def _is_outside_largest_camp() -> Column:
    return F.col("camp") != F.col("largest.camp")


def _prune_long_lists(
    postings: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune most pairs from long posting lists, such as texts that share only boilerplate.

    Shingles unique to a text reduce its slack, and the slacks of a matching pair sum to at least 0.
    A member is therefore dropped if even its highest-slack partner gives a negative sum. Outer members
    with negative slack cannot match each other, so they are assigned to a single ``camp``.
    """
    slack = F.col("slack")
    node_slacks = _compute_slack(nodes.join(postings, "node", "semi"), similarity)
    postings = materialize(postings.join(node_slacks, "node"))
    max_slacks = postings.groupBy("list").agg(
        F.max(slack).alias("of_all"),
        F.max(F.when(_is_outside_largest_camp(), slack)).alias("of_outsiders"),
    )
    max_partner_slack = F.when(_is_outside_largest_camp(), F.col("of_all")).otherwise(
        F.col("of_outsiders")
    )
    camp = F.when(_is_outside_largest_camp() & (slack < 0), _NO_SLACK).otherwise(
        F.col("camp")
    )
    candidates = join_lookup(postings, materialize(max_slacks), "list").where(
        slack + max_partner_slack >= 0
    )
    return candidates.select("list", "node", "group", camp.alias("camp"))


def _compute_slack(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    blocks = partition_into_blocks(
        nodes.select(F.col("node").alias("doc_id"), F.col("text").cast("string"))
    )
    sketch = CountMin.sized(blocks.total_bytes)

    def compute_block_slack(block: Block, counters: pa.Table) -> Columns:
        hashes, sizes = similarity.shingle_hashes(block.texts)
        unique_counts = np.diff(
            sizes_to_offsets(sketch.estimate(hashes, counters) == 1)[
                sizes_to_offsets(sizes)
            ]
        )
        return {
            "node": block.rows["doc_id"],
            "slack": similarity.slack(sizes, unique_counts),
        }

    counters = sketch.count(
        blocks, lambda block: similarity.shingle_hashes(block.texts)[0]
    )
    return blocks.apply_with(counters, compute_block_slack, "node long, slack long")


def _tiles(postings: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles by hashing each list's outer members into slices and its largest camp into later ones.

    A tile's ``entries`` pair a slice of outer members with itself or with a later slice.
    """
    n_outer = F.ceil((F.col("length") - F.col("largest.size")) / tile_size)
    n_inner = F.ceil(F.col("largest.size") / tile_size)
    hashed = F.xxhash64("node")
    slice_id = F.when(_is_outside_largest_camp(), F.pmod(hashed, n_outer)).otherwise(
        F.pmod(hashed, n_inner) + n_outer
    )
    n_partner_slices = F.when(_is_outside_largest_camp(), n_outer + n_inner).otherwise(
        n_outer
    )
    entries = F.sort_array(
        F.collect_list(F.struct("slice", "camp", "group", "node", *SUMMARY_COLUMNS))
    )
    return (
        postings.withColumn("slice", slice_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_partner_slices - 1)))
        .groupBy("list", F.least("slice", "other"), F.greatest("slice", "other"))
        .agg(entries.alias("entries"))
        .select("entries")
    )


def _generate_tile_candidates(
    similarity: SimilarityConfig, tiles: pa.ListArray
) -> Iterator[Columns]:
    """Yield candidate pairs across each tile's two slices, or across camps in a single-slice tile."""
    entries = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    slices, camps, groups, nodes = (field.to_numpy() for field in entries.flatten()[:4])
    tile_ids = segment_ids(sizes)
    offsets = sizes_to_offsets(sizes)
    is_single_slice = slices[offsets[:-1]] == slices[offsets[1:] - 1]
    runs = run_offsets(np.where(is_single_slice[tile_ids], camps, slices))
    partner_starts = np.repeat(runs[1:], np.diff(runs))
    partner_counts = np.maximum(offsets[tile_ids + 1] - partner_starts, 0)

    candidate_filter = CandidateFilter(similarity, entries)
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(partner_counts)[:-1] // _PAIR_BATCH_SIZE)
    ):
        left_idx = start + segment_ids(partner_counts[start:end])
        right_idx = concat_ranges(partner_starts[start:end], partner_counts[start:end])
        is_candidate = candidate_filter.are_candidates(left_idx, right_idx) & (
            groups[left_idx] != groups[right_idx]
        )
        yield {"a": nodes[right_idx[is_candidate]], "b": nodes[left_idx[is_candidate]]}
