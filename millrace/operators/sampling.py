"""Sample-based detection of skewed groups that are too large for a single task."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.formats import TIMESTAMP_OPTIONS
from millrace.session import get_shuffle_parallelism

MIN_SLICE_ROWS_SETTING = "spark.millrace.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 5_000
_SLICES_PER_TASK = 2
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 25


@dataclass(frozen=True)
class SliceBoundaries:
    """The (group key, sort key) boundaries that split large groups into evenly sized slices.

    There are at most two boundaries per task, regardless of table size. They only determine which
    task processes a row: results are the same for any choice of boundaries.
    """

    schema: StructType
    tasks: int
    as_json: Sequence[str]
    group_hashes: Sequence[int]

    def __len__(self) -> int:
        return len(self.as_json)

    def has_repeats(self) -> bool:
        """Check for duplicate boundaries, which occur when tied rows fill more than one slice."""
        return len(set(self.as_json)) < len(self)

    def array(self) -> Column:
        """Return the boundaries as a sorted constant array."""
        json_array = F.lit(f"[{','.join(self.as_json)}]")
        return F.sort_array(F.from_json(json_array, ArrayType(self.schema)))

    def slices_by_group(self) -> dict[int, int]:
        """Return the slice count of each sliced group, keyed by :func:`group_hash`."""
        return {group: count + 1 for group, count in Counter(self.group_hashes).items()}


def group_hash(group_by: Sequence[str]) -> Column:
    """Return a 64-bit hash of the group key, for key columns of any type."""
    return F.xxhash64(F.lit(0), *group_by, *map(F.isnull, group_by))


def sample_slice_boundaries(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str] = ()
) -> SliceBoundaries:
    """Sample ``df`` and select boundaries at slice-sized intervals within each group."""
    spark = df.sparkSession
    keys_df = df.select(*group_by, *order_by)
    row_count = keys_df.count()
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    max_slices_by_size = row_count // min_rows
    num_tasks = min(get_shuffle_parallelism(spark), max_slices_by_size)
    num_slices = min(num_tasks * _SLICES_PER_TASK, _MAX_SLICES, max_slices_by_size)
    if num_slices < 2:
        return SliceBoundaries(keys_df.schema, num_tasks, [], [])

    step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    sample = keys_df.sample(fraction=num_slices * step / row_count, seed=0).select(
        group_hash(group_by).alias("group"), F.struct("*").alias("point")
    )
    position = F.row_number().over(Window.partitionBy("group").orderBy("point"))
    boundary_rows = (
        sample.withColumn("position", position)
        .where(F.col("position") % step == 0)
        .select("group", F.to_json("point", TIMESTAMP_OPTIONS).alias("point"))
        .collect()
    )
    boundaries = [row.point for row in boundary_rows]
    hashes = [row.group for row in boundary_rows]
    return SliceBoundaries(keys_df.schema, num_tasks, boundaries, hashes)
