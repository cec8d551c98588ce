"""Process a web shop's order export, which has string columns and one row per order version."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import cells
from millrace.functions.times import micros_between
from millrace.operators import windows
from millrace.operators.conforming import conform_to_schema
from millrace.operators.execution import materialize
from millrace.operators.graphs import find_roots
from millrace.operators.grouping import first_per_group
from millrace.operators.inference import type_name
from millrace.operators.joins import join_lookup
from millrace.operators.nesting import typed_value_columns
from millrace.operators.views import sql
from millrace.schemas import (
    DOUBLE,
    INT,
    LONG,
    SHOP_ORDER_SCHEMA,
    STRING,
    TIMESTAMP,
    to_string_schema,
    extend_schema,
    record,
)
from millrace.sinks.batches import Batch, BatchFolder
from millrace.sinks.keyed import KeyedTable
from millrace.sources.files import read_csv
from millrace.sources.records import from_records

EXPORT_ROW_SCHEMA = extend_schema(to_string_schema(SHOP_ORDER_SCHEMA), row_no=LONG)
CURRENT_ORDER_SCHEMA = extend_schema(EXPORT_ROW_SCHEMA, modified_at=TIMESTAMP)

# Maps each order status to a stage indicating whether the order is still in progress.
STAGE_LOOKUP_SCHEMA = record(status=STRING, stage=STRING)
STAGES = (
    ("pending", "open"),
    ("processing", "open"),
    ("on-hold", "open"),
    ("completed", "closed"),
    ("cancelled", "closed"),
    ("refunded", "closed"),
    (None, "unknown"),
)

LARGE_ORDER_THRESHOLD = 40

_CELL_SCHEMA = record(
    int_value=LONG, double_value=DOUBLE, time_value=TIMESTAMP, text_value=STRING
)
_NO_PARENT = "0"
_VERSION_COLUMNS = ("modified_at", "row_no")
_WRITER_ID = "order-loads"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export's CSV files as strings, casting the increasing ``row_no`` to long."""
    return read_csv(spark, path, multiline=True).withColumn(
        "row_no", F.col("row_no").cast("long")
    )


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Cast the order columns, keeping ``row_no``. Empty or invalid values become null."""
    id_patterns = {"id": "[0-9]+", "parent_id": "[0-9]+"}
    return conform_to_schema(raw_orders, EXPORT_ROW_SCHEMA).select(
        "row_no",
        *[
            cells.parse_cell(
                F.col(name), SHOP_ORDER_SCHEMA[name].dataType, id_patterns.get(name)
            ).alias(name)
            for name in SHOP_ORDER_SCHEMA.names
        ],
    )


def report_pending_and_large_orders(
    orders: DataFrame, threshold: int = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Build both reports in one scan of the ``typed_orders`` view; a row may appear in both."""
    query = """
        SELECT explode(array_compact(array(
                   CASE WHEN status = 'pending' THEN 'pending' END,
                   CASE WHEN total > :above THEN :large END
               ))) AS report, *
        FROM typed_orders
        WHERE status = 'pending' OR total > :above
    """
    return sql(
        query, {"above": threshold, "large": f"over_{threshold}"}, typed_orders=orders
    )


def unpivot_cells(orders: DataFrame) -> DataFrame:
    """Unpivot the ``loaded_orders`` view to one row per non-null cell, with typed value columns."""
    cell_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(type_name(field.dataType)).alias("inferred_type"),
            *typed_value_columns(
                F.col(field.name),
                LONG if field.dataType == INT else field.dataType,
                _CELL_SCHEMA,
            ),
        )
        for field in orders.drop("row_no").schema
    ]
    orders_view = sql("SELECT * FROM loaded_orders", loaded_orders=orders)
    unpivoted = orders_view.select(
        F.col("row_no").cast("long"), F.inline(F.array(*cell_structs))
    )
    return unpivoted.dropna(how="all", subset=_CELL_SCHEMA.names)


def label(
    raw_orders: DataFrame,
    lookup_records: Iterable[tuple] = STAGES,
    schema: StructType = STAGE_LOOKUP_SCHEMA,
    join_key: str = "status",
) -> DataFrame:
    """Inner join orders to in-memory lookup records on ``join_key``, adding the lookup columns."""
    lookup = from_records(raw_orders.sparkSession, lookup_records, schema)
    return join_lookup(raw_orders, lookup, join_key).drop(f"lookup_{join_key}")


def get_latest_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the latest version of each order.

    Unparseable timestamps sort as oldest, and the highest ``row_no`` breaks ties.
    """
    return first_per_group(
        _parse_order_versions(raw_orders),
        ["id"],
        [F.desc(name) for name in _VERSION_COLUMNS],
    )


def current_orders_table(path: str) -> KeyedTable:
    """Return the table that stores :func:`get_latest_orders` rows with their raw export values."""
    return KeyedTable(path, CURRENT_ORDER_SCHEMA, key=["id"], version=_VERSION_COLUMNS)


def merge_load(
    raw_orders: DataFrame, batch_id: int, table: str, quarantine: str
) -> None:
    """Upsert one export into :func:`current_orders_table`, quarantining rows without an id.

    The caller assigns increasing batch ids. The merge is idempotent, so replays are safe.
    """
    batch = Batch(_WRITER_ID, batch_id)
    raw_orders = conform_to_schema(raw_orders, EXPORT_ROW_SCHEMA)
    missing_id_rows = raw_orders.where(cells.parse_cell(F.col("id"), STRING).isNull())
    BatchFolder(quarantine, EXPORT_ROW_SCHEMA).write(missing_id_rows, batch)
    current_orders_table(table).write(_parse_order_versions(raw_orders), batch)


def totals_by_status(
    raw_orders: DataFrame, threshold: int = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Aggregate counts and amounts of the latest order versions by status and currency."""
    order_totals = get_latest_orders(raw_orders).select(
        "status", "currency", cells.parse_cell(F.col("total"), DOUBLE).alias("total")
    )
    # Sum as decimal so the result is independent of row order. Fall back to double on overflow.
    decimal_total = F.col("total").try_cast("decimal(38,18)")
    decimal_sum = F.when(
        F.count(decimal_total) == F.count("total"), F.try_sum(decimal_total)
    )
    total_sum = F.coalesce(decimal_sum.cast("double"), F.sum("total"))
    return order_totals.groupBy("status", "currency").agg(
        F.count("*").alias("order_count"),
        F.count("total").alias("priced"),
        F.count_if(F.col("total") > threshold).alias(f"over_{threshold}"),
        total_sum.alias("total_sum"),
        F.try_divide(total_sum, F.count("total")).alias("total_mean"),
    )


def find_root_orders(raw_orders: DataFrame) -> DataFrame:
    """Return each order's ``root_id`` and depth in its hierarchy of refunds and renewals.

    An order's parent is taken from its last exported row.
    """
    parent = F.nullif(F.max_by("parent_id", "row_no"), F.lit(_NO_PARENT))
    edges = _parse_order_versions(raw_orders).groupBy("id").agg(parent.alias("parent"))
    roots = find_roots(edges)
    return roots.select(
        "id", F.col("root").alias("root_id"), F.col("depth").cast("int")
    )


def summarize_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Return counts and wait time statistics, in seconds, for each status transition.

    Wait time runs from the first version in one status to the first version in the next. Versions
    without a valid timestamp are dropped. The exact median uses row numbers computed in parallel.
    """
    versions = (
        _parse_order_versions(raw_orders)
        .dropna(subset="modified_at")
        .select("id", "status", *_VERSION_COLUMNS)
    )
    status_periods = (
        windows.ordered_groups(materialize(versions), ["id"], _VERSION_COLUMNS)
        .add(before=windows.lag_row("status"))
        .where(F.col("before").isNull() | ~F.equal_null("status", "before.status"))
        .add(after=windows.lead_row("status", "modified_at"))
        .rows()
    )
    wait_micros = micros_between(F.col("modified_at"), F.col("after.modified_at"))
    transitions = status_periods.where(F.col("after").isNotNull()).select(
        "id",
        "row_no",
        F.col("status").alias("from_status"),
        F.col("after.status").alias("to_status"),
        F.call_function("div", wait_micros, F.lit(1_000_000)).alias("wait"),
    )
    group_keys = ["from_status", "to_status"]
    is_median_row = F.abs(2 * F.col("place") - F.col("of") - 1) <= 1
    return (
        windows.ordered_groups(materialize(transitions), group_keys, ["wait", "row_no"])
        .add(place=windows.row_number(), of=windows.group_size())
        .rows()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("id").alias("order_count"),
            F.avg("wait").alias("mean_wait"),
            F.avg(F.when(is_median_row, F.col("wait"))).alias("median_wait"),
            F.max("wait").alias("max_wait"),
        )
    )


def _parse_order_versions(raw_orders: DataFrame) -> DataFrame:
    orders_with_id = raw_orders.where(F.col("id") != "")
    return orders_with_id.withColumn(
        "modified_at", cells.parse_cell(F.col("date_modified"), TIMESTAMP)
    )
