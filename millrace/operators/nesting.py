"""Nest child rows into sorted arrays on their parent rows, and flatten nested data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from millrace.operators.grouping import count_by
from millrace.operators.windows import with_row_number
from millrace.schemas import DOUBLE, LONG, STRING, record

LEAF_SCHEMA = record(
    field_path=STRING,
    stored_type=STRING,
    int_value=LONG,
    double_value=DOUBLE,
    bool_value=BooleanType(),
    text_value=STRING,
)


def nest_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    on: str,
    order: Sequence[str],
    child: Column,
    name: str,
) -> DataFrame:
    """Add an array column ``name`` with each parent's children, sorted ascending by ``order``.

    ``child`` is the expression for each array element and also breaks ties. Null join keys never
    match, and parents without children get an empty array. Each array must fit within Spark's
    2 GB row limit; use :func:`nest_children_in_chunks` for larger ones.
    """
    sorted_children = F.sort_array(
        F.collect_list(F.struct(*order, child.alias("_child")))
    )
    child_arrays_df = (
        children_df.where(F.col(on).isNotNull())
        .groupBy(on)
        .agg(sorted_children["_child"].alias(name))
    )
    return parents_df.join(child_arrays_df, on, "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def nest_children_in_chunks(
    parents_df: DataFrame,
    children_df: DataFrame,
    on: str,
    order: Sequence[str],
    child: Column,
    name: str,
    chunk_size: int,
) -> DataFrame:
    """Nest children as in :func:`nest_children`, with one row per ``chunk_size`` children.

    Chunking spreads a large array across tasks. ``first_slot`` is the 1-based position of the
    chunk's first element, and ``child_count`` is the parent's total number of children.
    """
    children_df = children_df.where(F.col(on).isNotNull())
    position = F.col("_slot")
    sorted_children = F.sort_array(
        F.collect_list(F.struct(position, child.alias("child")))
    )
    chunks_df = (
        with_row_number(children_df, [on], order, "_slot")
        .groupBy(on, (position - (position - 1) % chunk_size).alias("first_slot"))
        .agg(sorted_children["child"].alias(name))
    )
    # Replicate each parent per chunk so that the join does not shuffle all its chunks to one task.
    parent_counts_df = parents_df.join(
        count_by(children_df, on, name="child_count"), on, "left"
    )
    chunk_starts = F.sequence(
        F.lit(1), F.coalesce("child_count", F.lit(1)), F.lit(chunk_size)
    )
    return (
        parent_counts_df.withColumn("first_slot", F.explode(chunk_starts))
        .fillna({"child_count": 0})
        .join(chunks_df, [on, "first_slot"], "left")
        .withColumn(name, F.coalesce(name, F.array()))
    )


def flatten_records(
    df: DataFrame,
    records: Column,
    fields: Sequence[str],
    position_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode a struct array into rows of ``keep`` columns, a 1-based position and ``fields``."""
    exploded_df = df.select(*keep, F.posexplode(records).alias("_index", "_record"))
    field_columns = [F.col("_record")[name].alias(name) for name in fields]
    return exploded_df.select(
        *keep, (F.col("_index") + 1).alias(position_column), *field_columns
    )


def leaf_values(path: Column, value: Column, data_type: DataType) -> Column:
    """Return the non-null leaves as a :data:`LEAF_SCHEMA` array, with paths such as ``a[2].b``."""
    if isinstance(data_type, StructType):
        prefix = F.when(path.isNotNull(), F.concat(path, F.lit("."))).otherwise("")
        field_leaves = [
            leaf_values(
                F.concat(prefix, F.lit(field.name)), value[field.name], field.dataType
            )
            for field in data_type
        ]
        return F.concat(F.array().cast(ArrayType(LEAF_SCHEMA)), *field_leaves)
    if isinstance(data_type, ArrayType):

        def get_element_leaves(element: Column, index: Column) -> Column:
            element_path = F.concat(path, F.lit("["), index + 1, F.lit("]"))
            return leaf_values(element_path, element, data_type.elementType)

        return F.coalesce(F.flatten(F.transform(value, get_element_leaves)), F.array())
    leaf = F.struct(
        path,
        F.lit(data_type.simpleString()),
        *typed_value_columns(value, data_type, LEAF_SCHEMA[2:])
    ).cast(LEAF_SCHEMA)
    return F.when(value.isNotNull(), F.array(leaf)).otherwise(F.array())


def typed_value_columns(
    value: Column, data_type: DataType, fields: StructType
) -> list[Column]:
    """Return one column per field: ``value`` if the field has ``data_type``, otherwise null."""
    return [
        (value if field.dataType == data_type else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in fields
    ]
