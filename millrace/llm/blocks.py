"""Partitioning of a corpus into bounded-size blocks for multi-pass jobs.

Each pass emits intermediate results keyed by the ``block`` column, which the next pass cogroups
with that block's texts. All passes belong to one query and reuse the same shuffle, so the texts are
shuffled only once and Spark can recompute partitions after an executor is lost.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tasks import Columns, map_groups, map_cogroups
from millrace.llm.texts import text_digest, utf8_bytes
from millrace.session import get_shuffle_parallelism

BLOCK_BYTES = 4 << 20

_MIN_BLOCK_BYTES = 128 << 10
_ROW_BYTES = 64


class Block:
    """The documents in one block, sorted in the same order on every pass.

    ``rows`` has ``doc_id``, the text's ``digest``, and its corpus-wide count (``copies``) and
    minimum id (``first_id``). ``is_original`` is true for exactly one row per distinct text.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [("digest", "ascending"), ("is_original", "descending")]
        )
        self.number: int = rows["block"][0].as_py()
        self.texts: list[bytes] = self.rows["text"].to_pylist()
        self.is_original: np.ndarray = self.rows["is_original"].to_numpy()

    def originals(self) -> list[bytes]:
        """Return the texts, with duplicates replaced by empty bytes."""
        return [
            text if original else b""
            for text, original in zip(self.texts, self.is_original)
        ]


@dataclass(frozen=True)
class PartitionedCorpus:
    """A corpus of ``total_bytes`` in ``count`` blocks, created by :func:`partition_into_blocks`."""

    _rows: DataFrame
    _tasks: int
    count: int
    total_bytes: int

    def apply(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return map_groups(self._rows, ["block"], lambda rows: func(Block(rows)), schema)

    def apply_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``side_input`` on ``block`` and apply ``func`` to each pair."""
        side_input = _repartition_round_robin(side_input, self._tasks)
        return map_cogroups(
            self._rows,
            side_input,
            ["block"],
            lambda rows, side: func(Block(rows), side),
            schema,
        )


def partition_into_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> PartitionedCorpus:
    """Hash-partition documents by id and text into blocks of about ``block_bytes``.

    Duplicate texts are spread across blocks and pre-aggregated per block, so even a text that makes
    up a third of the corpus causes no skew.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    total_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 0
    parallelism = get_shuffle_parallelism(documents.sparkSession)
    num_blocks = max(
        total_bytes // block_bytes + 1,
        min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
    )
    num_partitions = min(num_blocks, parallelism)

    rows = documents.select(
        F.col("doc_id").cast("long"),
        utf8_bytes("text").alias("text"),
        text_digest("text").alias("digest"),
    ).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(num_blocks)).cast("int")
    )
    digest_window = Window.partitionBy("digest")
    dup_counts = (
        rows.groupBy("digest", "block")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("first_id", F.min("first_id").over(digest_window))
        .withColumn("copies", F.sum("copies").over(digest_window))
        .where(F.col("copies") > 1)
    )
    # Union the counts with the texts to share one shuffle; a join would shuffle the texts again.
    ordered_window = Window.partitionBy("block", "digest").orderBy(
        F.isnull("text"), F.asc_nulls_last("doc_id")
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_id = F.coalesce(F.max("first_id").over(full_window), "doc_id")
    is_original = (F.row_number().over(ordered_window) == 1) & first_id.eqNullSafe(
        F.col("doc_id")
    )
    partitioned = (
        _repartition_round_robin(
            rows.unionByName(dup_counts, allowMissingColumns=True), num_partitions
        )
        .withColumns(
            {
                "first_id": first_id,
                "copies": F.coalesce(F.max("copies").over(full_window), F.lit(1)),
                "is_original": is_original,
            }
        )
        .where(F.isnotnull("text"))
    )
    return PartitionedCorpus(partitioned, num_partitions, num_blocks, total_bytes)


def _repartition_round_robin(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Assign blocks to partitions round-robin, avoiding the skew of hash partitioning."""
    return rows.withColumn("block", F.col("block").cast("int")).repartitionById(
        num_partitions, "block"
    )
