"""Group near-duplicate documents using an inverted index of MinHash coordinates.

Each distinct text is indexed under every (coordinate, value) of its signature, and a pair is a
candidate if it collides in enough of these posting lists. Such a pair must share a list in both
texts' prefixes (their shortest lists), so only those lists are merged. Long lists are skipped, and
their collisions are counted by comparing signatures. Candidates are verified on full shingle sets.

A posting list is never expanded into all its pairs. Its members are first compared with its leader
(the most typical member), which connects a group of near-duplicates with one edge per member. After
that, only members of different groups are compared, in tiles of bounded size, unless their unique
shingles already rule out a match. No edge that would change the grouping is lost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.blocks import BLOCK_BYTES, Block, partition_into_blocks
from millrace.llm.count_min import CountMin
from millrace.llm.minhash import SimilarityConfig, compute_parities
from millrace.llm.posting_lists import (
    SUMMARY_COLUMNS,
    CandidateFilter,
    find_cross_group_pairs,
    find_leader_pairs,
)
from millrace.llm.tasks import Columns
from millrace.llm.texts import text_digest
from millrace.operators.execution import materialize
from millrace.operators.graphs import connected_components
from millrace.operators.joins import join_lookup
from millrace.operators.windows import group_min, ordered_groups

TILE_SIZE = 512

_TYPICAL_TEXT_BYTES = 256
_PROFILE_SCHEMA = (
    "doc_id long, digest binary, first_id long, n_shingles long, "
    "node long, typicality double, prefix array<long>, signature binary, parity binary, text binary"
)


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and the row with that id is
    ``kept``. A text that is null or has no words matches nothing. The minimum ignores null ids, so
    ``component_id`` is null only if every id in the group is null. Rows with duplicate ids are
    evaluated independently by their text. Other columns are ignored.
    """
    return _assign_components(documents, similarity, tile_size, block_bytes).drop(
        "digest"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all their columns.

    Kept rows are also deduplicated by id and text.
    """

    def build_dedup_key(digest: Column) -> Column:
        return F.concat_ws(":", F.hex(digest), F.col("doc_id").cast("long")).alias(
            "identity"
        )

    representatives = _assign_components(
        documents, similarity, TILE_SIZE, BLOCK_BYTES
    ).where("kept")
    dedup_window = Window.partitionBy("identity").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        documents.select(
            build_dedup_key(text_digest("text")), F.struct("*").alias("row")
        )
        .join(
            representatives.select(build_dedup_key(F.col("digest"))),
            "identity",
            "left_semi",
        )
        .withColumn("place", F.row_number().over(dedup_window))
        .where(F.col("place") == 1)
        .select("row.*")
    )


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, tile_size: int, block_bytes: int
) -> DataFrame:
    profiles = materialize(_build_profiles(documents, similarity, block_bytes))
    nodes = profiles.where(F.isnotnull("node"))

    leader_edges = _verify_pairs(
        find_leader_pairs(_explode_postings(nodes)), nodes, similarity
    )
    groups = connected_components(nodes, leader_edges).withColumnRenamed(
        "component", "group"
    )
    members = materialize(nodes.drop("text", *SUMMARY_COLUMNS).join(groups, "node"))

    cross_group_pairs = find_cross_group_pairs(
        _explode_postings(members), nodes, similarity, tile_size
    )
    cross_edges = _verify_pairs(cross_group_pairs, nodes, similarity)
    rows = profiles.select("doc_id", "digest", "first_id", "n_shingles")
    rows = join_lookup(
        rows,
        materialize(_find_min_component_ids(members, cross_edges)),
        "digest",
        keep_unmatched=True,
    )
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.coalesce("least_id", "first_id")
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def _find_min_component_ids(members: DataFrame, cross_edges: DataFrame) -> DataFrame:
    """Merge groups along ``cross_edges`` and map each ``digest`` to its component's ``least_id``."""
    for endpoint in ("a", "b"):
        group_lookup = members.select(F.col("node").alias(endpoint), "group")
        cross_edges = (
            cross_edges.join(group_lookup, endpoint)
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    groups = members.groupBy(F.col("group").alias("node")).agg(
        F.min("first_id").alias("first_id")
    )
    components = materialize(
        groups.join(connected_components(groups, cross_edges), "node")
    )
    min_ids = ordered_groups(components, ["component"], ["node"]).add(
        least_id=group_min("first_id")
    )
    with_min_ids = join_lookup(
        members, min_ids.rows().select("node", "least_id"), "group", "node"
    )
    return with_min_ids.select("digest", "least_id")


def _build_profiles(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return one row per document. ``node`` and later columns are set only for texts that may match."""
    blocks = partition_into_blocks(documents, block_bytes)
    sketch = CountMin.sized(
        similarity.coordinates * blocks.total_bytes // _TYPICAL_TEXT_BYTES
    )

    def compute_postings(block: Block) -> np.ndarray:
        return similarity.postings(
            *similarity.shingle_hashes(block.originals())
        ).ravel()

    list_lengths = sketch.count(blocks, compute_postings)
    return blocks.apply_with(
        list_lengths, partial(_profile_block, similarity, sketch), _PROFILE_SCHEMA
    )


def _profile_block(
    similarity: SimilarityConfig, sketch: CountMin, block: Block, counters: pa.Table
) -> Columns:
    """Profile a block. Estimated list lengths suffice because prefixes only need a consistent order."""
    hashes, sizes = similarity.shingle_hashes(block.texts)
    rows = np.flatnonzero((sizes > 0) & block.is_original)
    postings = similarity.postings(
        hashes[np.repeat(block.is_original, sizes)], sizes[rows]
    )
    lengths = sketch.estimate(postings.ravel(), counters).reshape(postings.shape)
    may_match = (lengths > 1).sum(axis=1) >= similarity.min_matches()

    parity = compute_parities(hashes, sizes)
    prefix_length = similarity.prefix_length()
    node_fields: list[tuple] = [(None,) * 6] * len(sizes)
    for row, list_keys, list_lengths in zip(
        rows[may_match], postings[may_match], lengths[may_match]
    ):
        prefix = np.lexsort([list_keys, list_lengths])[:prefix_length]
        node_fields[row] = (
            block.number << 32 | int(row),
            np.log(list_lengths).sum(),
            list_keys[prefix[list_lengths[prefix] > 1]].view(np.int64),
            list_keys.astype(np.uint8).tobytes(),
            parity[row].tobytes(),
            block.texts[row],
        )
    return {
        **{name: block.rows[name] for name in ("doc_id", "digest", "first_id")},
        "n_shingles": sizes,
        **dict(
            zip(
                ["node", "typicality", "prefix", "signature", "parity", "text"],
                zip(*node_fields),
            )
        ),
    }


def _explode_postings(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("list", F.explode("prefix"))


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that pass the candidate filter and exact Jaccard check. Many pairs may share a ``b``."""

    def verify_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        indices = np.arange(len(left))
        candidate_filter = CandidateFilter(similarity, pa.concat_arrays([left, right]))
        match_mask = candidate_filter.are_candidates(indices, indices + len(left))
        left_texts = left.field("text")
        right_texts = right.field("text")
        cached_right_text, right_shingles = None, set()
        for index in np.flatnonzero(match_mask):
            if (text := right_texts[index].as_py()) != cached_right_text:
                cached_right_text = text
                right_shingles = similarity.shingles(text)
            left_shingles = similarity.shingles(left_texts[index].as_py())
            match_mask[index] = similarity.links(left_shingles, right_shingles)
        return pa.array(match_mask)

    def build_lookup(endpoint: str) -> DataFrame:
        return nodes.select("node", F.struct(*SUMMARY_COLUMNS, "text")).toDF(
            endpoint, f"of_{endpoint}"
        )

    is_match = F.arrow_udf(verify_batch, "boolean").asNondeterministic()("of_a", "of_b")
    with_texts = join_lookup(materialize(pairs), build_lookup("b"), "b").join(
        build_lookup("a"), "a"
    )
    return with_texts.where(is_match).select("a", "b")
