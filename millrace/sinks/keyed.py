"""A Parquet-backed upsert table that keeps the latest row per key."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.operators.grouping import first_per_group
from millrace.sinks.batches import (
    Batch,
    commit_folder,
    list_partition_numbers,
    ensure_folder_ownership,
)
from millrace.sources.records import from_records

_NO_LAYER = -1


@dataclass(frozen=True)
class KeyedTable:
    """Upserts on plain Parquet, keeping the row with the highest ``version`` for each ``key``.

    Each batch adds a ``layer=N`` directory that references its parent layer. An older layer is
    compacted into the new one only when the layers above it add up to at least its size, so small
    batches are merged without rewriting a large layer. The number of active layers is logarithmic,
    and the table directory is never listed. Layers are immutable and committed atomically, so an
    interrupted write leaves the previous state readable.
    """

    path: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str]

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Upsert ``df``, unless the batch has already been committed."""
        spark = df.sparkSession
        ensure_folder_ownership(spark, self.path, batch.writer)
        num_layers = self._count_layers(spark)
        get_batch_id = partial(self._note, spark, "batch")
        if num_layers and batch.number <= (
            last_batch_id := get_batch_id(num_layers - 1)
        ):
            if (
                get_batch_id(
                    bisect_left(range(num_layers), batch.number, key=get_batch_id)
                )
                == batch.number
            ):
                return
            raise ValueError(
                f"batch {batch.number} cannot follow batch {last_batch_id}"
            )

        layers = self._live_layers(spark, num_layers)
        sizes = [storage.size(spark, self._folder(layer)) for layer in layers]
        compaction_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        num_retained = next(compaction_candidates, len(layers))
        merged_df = self._scan(spark, layers[num_retained:]).union(
            df.select(*self.schema.names)
        )
        metadata = {
            "batch": batch.number,
            "below": layers[num_retained - 1] if num_retained else _NO_LAYER,
        }
        commit_folder(
            self._newest(merged_df), self.path, f"layer={num_layers}", **metadata
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        active_layers = self._live_layers(spark, self._count_layers(spark))
        df = self._scan(spark, active_layers)
        return self._newest(df) if len(active_layers) > 1 else df

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the layer directories whose data files new readers no longer open.

        A retention job may delete those files, but must keep the directories and their
        ``_notes`` metadata.
        """
        num_layers = self._count_layers(spark)
        active_layers = self._live_layers(spark, num_layers)
        return [
            self._folder(layer)
            for layer in range(num_layers)
            if layer not in active_layers
        ]

    def _folder(self, layer: int) -> str:
        return f"{self.path}/layer={layer}"

    def _note(self, spark: SparkSession, metadata_key: str, layer: int) -> int:
        return list_partition_numbers(
            spark, f"{self._folder(layer)}/_notes", metadata_key
        )[0]

    def _count_layers(self, spark: SparkSession) -> int:
        def is_missing(layer: int) -> bool:
            return not storage.exists(spark, self._folder(layer))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _live_layers(self, spark: SparkSession, num_layers: int) -> list[int]:
        """Return the latest of ``num_layers`` layers and its ancestors, oldest first."""
        active_layers, layer = [], num_layers - 1
        while layer != _NO_LAYER:
            active_layers.insert(0, layer)
            layer = self._note(spark, "below", layer)
        return active_layers

    def _scan(self, spark: SparkSession, layers: list[int]) -> DataFrame:
        if not layers:
            return from_records(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*map(self._folder, layers))

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(
            df, self.key, [F.desc_nulls_last(name) for name in self.version]
        )
