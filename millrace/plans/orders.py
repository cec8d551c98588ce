"""Plans over the stored order export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import cells
from millrace.jobs import orders
from millrace.operators.inference import infer_column_types, with_inferred_types
from millrace.plans.sql_parts import cast_double, cast_integer, cast_timestamp
from millrace.schemas import DOUBLE, SHOP_ORDER_SCHEMA
from millrace.sources.files import read_csv, read_table
from millrace.sources.replay import stage_csv_files, split_by_key_range
from millrace.storage import create_scratch_folder

_WITH_CURRENT_ORDERS = f"""
WITH current_orders AS (
    SELECT id, row_no, status, currency,
           {cast_timestamp("shop_orders.date_modified")} AS modified,
           {cast_double("shop_orders.total")} AS amount
    FROM shop_orders
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST, row_no DESC) = 1
)"""


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _read_orders_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.read_export(spark, stage_csv_files(_read_orders(spark, data_dir)))


def pending_and_large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export as typed rows and report pending orders and orders totalling over 40."""
    return orders.report_pending_and_large_orders(
        orders.typed_orders(_read_orders_from_csv(spark, data_dir))
    )


PENDING_AND_LARGE_SQL = f"""
WITH typed AS (
    SELECT row_no,
           {cast_integer("id", "BIGINT", "[0-9]+")} AS id,
           {cast_integer("parent_id", "BIGINT", "[0-9]+")} AS parent_id,
           nullif(COLUMNS('order_number|order_key|created_via|shop_version|status|currency'), ''),
           {cast_timestamp("COLUMNS('^date_')")},
           {cast_double("COLUMNS('total$|tax$')")}
    FROM shop_orders
)
SELECT 'pending' AS report, * FROM typed WHERE status = 'pending'
UNION ALL
SELECT 'over_40', * FROM typed WHERE total > 40
"""


def infer_order_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the CSV export from all of its values."""
    return infer_column_types(_read_orders_from_csv(spark, data_dir).drop("row_no"))


INFERRED_TYPES_SQL = f"""
SELECT ordinal::INTEGER AS ordinal, column_name,
       CASE count(nullif(cell, ''))
           WHEN 0 THEN 'string'
           WHEN count({cast_integer("cell", "INTEGER")}) THEN 'int'
           WHEN count({cast_integer("cell", "BIGINT")}) THEN 'bigint'
           WHEN count({cast_double("cell")}) THEN 'double'
           WHEN count({cast_timestamp("cell")}) THEN 'timestamp'
           ELSE 'string' END AS inferred_type
FROM (SELECT generate_subscripts({SHOP_ORDER_SCHEMA.names}, 1) AS ordinal,
             unnest({SHOP_ORDER_SCHEMA.names}) AS column_name,
             unnest([{", ".join(SHOP_ORDER_SCHEMA.names)}]) AS cell
      FROM (FROM shop_orders UNION ALL BY NAME SELECT NULL AS row_no))
GROUP BY ordinal, column_name
"""


def load_orders_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export as a view with inferred types and unpivot it to one row per cell."""
    orders_df = read_csv(
        spark, stage_csv_files(_read_orders(spark, data_dir)), multiline=True
    )
    return orders.unpivot_cells(with_inferred_types(orders_df))


TYPED_CELLS_SQL = f"""
SELECT row_no, column_name, inferred_type,
       CASE WHEN inferred_type LIKE '%int' THEN cell::BIGINT END AS int_value,
       CASE WHEN inferred_type = 'double' THEN cell::DOUBLE END AS double_value,
       CASE WHEN inferred_type = 'timestamp' THEN cell::TIMESTAMP END AS time_value,
       CASE WHEN inferred_type = 'string' THEN cell END AS text_value
FROM (FROM shop_orders UNPIVOT (cell FOR column_name IN ({", ".join(SHOP_ORDER_SCHEMA.names)})))
JOIN ({INFERRED_TYPES_SQL}) USING (column_name)
WHERE cell <> ''
"""


def label_orders_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the exported orders as open, closed or unknown using a small local lookup table."""
    orders_df = _read_orders(spark, data_dir).select("row_no", "id", "status")
    return orders.label(orders_df, orders.STAGES, orders.STAGE_LOOKUP_SCHEMA)


LABELLED_ORDERS_SQL = """
SELECT row_no, id, status,
       CASE WHEN status IN ('pending', 'processing', 'on-hold') THEN 'open'
            WHEN status IN ('completed', 'cancelled', 'refunded') THEN 'closed'
            WHEN status IS NULL THEN 'unknown' END AS stage
FROM shop_orders
WHERE stage IS NOT NULL
"""


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a table of current orders in batches and return that table."""
    work_dir = create_scratch_folder(spark, "current-orders")
    for batch_id, batch_df in enumerate(
        split_by_key_range(_read_orders(spark, data_dir), "row_no")
    ):
        orders.merge_load(
            batch_df,
            batch_id,
            table=f"{work_dir}/table",
            quarantine=f"{work_dir}/quarantine",
        )
    return (
        orders.current_orders_table(f"{work_dir}/table")
        .read(spark)
        .select(
            "id",
            "row_no",
            "status",
            "currency",
            F.col("modified_at").alias("date_modified"),
            cells.parse_cell(F.col("total"), DOUBLE).alias("total"),
        )
    )


CURRENT_ORDERS_SQL = f"""{_WITH_CURRENT_ORDERS}
SELECT id, row_no, status, currency, modified AS date_modified, amount AS total FROM current_orders
"""


def order_totals_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and totals of the current orders by status and currency."""
    return orders.totals_by_status(_read_orders(spark, data_dir))


ORDER_TOTALS_SQL = f"""{_WITH_CURRENT_ORDERS}
SELECT status, currency, count(*) AS order_count, count(amount) AS priced,
       count(*) FILTER (amount > 40) AS over_40,
       fsum(amount) AS total_sum, favg(amount) AS total_mean
FROM current_orders
GROUP BY status, currency
"""


def order_root_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root ancestor of each order in its chain of refunds and renewals."""
    return orders.find_root_orders(_read_orders(spark, data_dir))


ROOT_ORDERS_SQL = """
WITH RECURSIVE links AS (
    SELECT id, nullif(arg_max_null(parent_id, row_no), '0') AS parent
    FROM shop_orders WHERE id <> '' GROUP BY id
), chains AS (
    SELECT id, id AS root_id, 0 AS depth
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, root_id, depth + 1 FROM links JOIN chains ON links.parent = chains.id
)
SELECT id, root_id, depth FROM links LEFT JOIN chains USING (id)
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their wait times across successive exports."""
    return orders.summarize_status_transitions(_read_orders(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH stays AS (
    SELECT id, row_no, status, {cast_timestamp("date_modified")} AS modified
    FROM shop_orders
    WHERE id <> '' AND modified IS NOT NULL
    QUALIFY lag([status]) OVER (PARTITION BY id ORDER BY modified, row_no) IS DISTINCT FROM [status]
), moves AS (
    SELECT id, status AS from_status, lead(status) OVER versions AS to_status,
           date_diff('second', modified, lead(modified) OVER versions) AS wait
    FROM stays
    WINDOW versions AS (PARTITION BY id ORDER BY modified, row_no)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id) AS order_count,
       avg(wait) AS mean_wait, median(wait) AS median_wait, max(wait) AS max_wait
FROM moves
WHERE wait IS NOT NULL
GROUP BY ALL
"""
