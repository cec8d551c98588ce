"""Helpers for running Python functions on bounded-size Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.arrays import sizes_to_offsets, run_offsets
from millrace.llm.texts import utf8_bytes

# Return type of a task function: columns by name, including at least those in its output schema.
Columns = Mapping[str, Sequence | np.ndarray | pa.Array] | pa.Table

_MAX_BATCH_BYTES = 1 << 20
_ROWS_PER_BATCH = 256


def map_texts(
    func: Callable[[list[bytes]], Columns], schema: str, text_column: str
) -> Column:
    """Return a struct column computed by applying ``func`` to batches of whole UTF-8 texts."""
    arrow_schema = _arrow_schema(schema)

    def apply(column: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(func(texts), arrow_schema)
            for texts in iter_text_batches(column)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic, or Spark evaluates it again when a filter uses its result.
    return F.arrow_udf(apply, schema).asNondeterministic()(utf8_bytes(text_column))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    arrow_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming input and output rows as tuples."""
    column_names = _arrow_schema(schema).names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = func(
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in zip(*batch.slice(offset, _ROWS_PER_BATCH).to_pydict().values())
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield dict(zip(column_names, zip(*chunk)))

    return map_batches(df, apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(keys).applyInArrow(apply, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but ``func`` also receives the ``right_df`` rows with matching keys."""
    arrow_schema = _arrow_schema(schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(left_group, right_group), arrow_schema))

    return (
        left_df.groupBy(keys)
        .cogroup(right_df.groupBy(keys))
        .applyInArrow(apply, schema)
    )


def iter_text_batches(column: pa.Array) -> Iterator[list[bytes]]:
    """Yield the values of a binary column in order, in batches of about 1 MiB."""
    offsets = sizes_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    for start, end in pairwise(run_offsets(offsets // _MAX_BATCH_BYTES)):
        yield column[start:end].to_pylist()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema
    )
