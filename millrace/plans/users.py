"""Plans for the user tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import salary_model, users
from millrace.operators.execution import run_concurrently
from millrace.operators.paging import paginate
from millrace.operators.profiling import profile_columns
from millrace.operators.stacking import union_with_labels
from millrace.plans.sql_parts import cast_double, cast_integer, cast_timestamp
from millrace.schemas import STRING, TIMESTAMP, USER_CSV_SCHEMA
from millrace.sinks.batches import BatchFolder
from millrace.sinks.files import export_csv
from millrace.sources.files import read_back, read_table
from millrace.sources.replay import stage_text_files
from millrace.storage import create_scratch_folder
from millrace.streaming.files import ingest_delimited
from millrace.streaming.runner import AVAILABLE_NOW

log = logging.getLogger(__name__)

_CSV_LAYOUTS = {
    "comma": {"sep": ",", "header": False},
    "semicolon": {"sep": ";", "header": True},
}


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def user_keyset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch six pages of up to 20 users using keyset pagination with fixed id bounds."""
    return users.fetch_keyset_pages(_read_users(spark, data_dir))


KEYSET_PAGES_SQL = """
SELECT page_no::INTEGER AS page_no,
       row_number() OVER (PARTITION BY page_no ORDER BY id)::INTEGER AS slot, user_profiles.*
FROM user_profiles
JOIN range(1, 7) AS pages(page_no) ON if(page_no = 1, id <= 20, id > (page_no - 1) * 20)
QUALIFY slot <= 20
"""


def user_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and the minimum and maximum id for each id range of width 20."""
    return users.summarize_key_ranges(_read_users(spark, data_dir))


KEY_RANGES_SQL = """
SELECT id - 1 - ((id - 1) % 20 + 20) % 20 AS after_id, after_id + 20 AS upto_id,
       count(*) AS users, min(id) AS first_id, max(id) AS last_id
FROM user_profiles
GROUP BY ALL
"""


def paginate_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to pages of 20 in id order, with the keyset cursor for each page."""
    return paginate(_read_users(spark, data_dir), "id", users.PAGE_SIZE)


ALL_PAGES_SQL = """
SELECT id, earlier // 20 + 1 AS page_no, (earlier % 20 + 1)::INTEGER AS slot,
       lag(id, earlier % 20 + 1) OVER (ORDER BY id) AS after_id
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS earlier FROM user_profiles)
"""


def export_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export users to one CSV file per layout, then read back and union the results."""
    scratch_dir = create_scratch_folder(spark, "user-export")
    users_df = _read_users(spark, data_dir)
    layouts = {
        name: {"path": f"{scratch_dir}/{name}", **options}
        for name, options in _CSV_LAYOUTS.items()
    }
    run_concurrently(
        spark,
        [partial(export_csv, users_df, **options) for options in layouts.values()],
    )
    read_export = partial(read_back, spark, file_format="csv", schema=users_df.schema)
    return union_with_labels(
        "layout", {name: read_export(**options) for name, options in layouts.items()}
    )


USERS_PER_LAYOUT_SQL = (
    "SELECT unnest(['comma', 'semicolon']) AS layout, * FROM user_profiles"
)


def stream_user_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the semicolon-delimited user files and return the rows that conform to the schema."""
    scratch_dir = create_scratch_folder(spark, "user-ingest")
    query = ingest_delimited(
        spark,
        stage_text_files(read_table(spark, data_dir, "user_csv_lines"), "line_text"),
        USER_CSV_SCHEMA,
        output=f"{scratch_dir}/users",
        quarantine=f"{scratch_dir}/quarantine",
        checkpoint=f"{scratch_dir}/checkpoint",
        trigger=AVAILABLE_NOW,
        lineSep="\n",
    )
    query.awaitTermination()
    return BatchFolder(f"{scratch_dir}/users", USER_CSV_SCHEMA).read(spark)


TYPED_USER_LINES_SQL = f"""
WITH fields AS (
    SELECT list_transform(
               regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
               lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
           ) AS cells
    FROM user_csv_lines
)
SELECT {cast_timestamp("cells[1]")} AS registration_dttm, {cast_integer("cells[2]", "BIGINT")} AS id,
       cells[3] AS first_name, cells[4] AS last_name, cells[5] AS email, cells[6] AS gender,
       cells[7] AS ip_address, cells[8] AS cc, cells[9] AS country, cells[10] AS birthdate,
       {cast_double("cells[11]")} AS salary, cells[12] AS title, cells[13] AS comments
FROM fields
WHERE len(cells) = 13
  AND (cells[1] IS NULL) = (registration_dttm IS NULL)
  AND (cells[2] IS NULL) = (id IS NULL)
  AND (cells[11] IS NULL) = (salary IS NULL)
"""


def estimate_user_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's salary from title and country, and log the test RMSE."""
    predictions_df = salary_model.estimate(_read_users(spark, data_dir))
    log.info(
        "Salary estimates: %s",
        salary_model.compute_test_rmse(predictions_df).first().asDict(),
    )
    return predictions_df


def profile_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and value range of each column in the user table."""
    return profile_columns(_read_users(spark, data_dir))


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(*) FILTER (text = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
           coalesce(max(equals), 0) AS top_count, min(text) AS min_text, max(text) AS max_text,
           min(time) AS min_time, max(time) AS max_time,
           min(finite) AS min_number, max(finite) AS max_number, favg(finite) AS mean_number
    FROM (SELECT {name} AS cell, count(cell) OVER (PARTITION BY cell) AS equals,
                 {name if data_type == STRING else "NULL"}::VARCHAR AS text,
                 {name if data_type == TIMESTAMP else "NULL"}::TIMESTAMP AS time,
                 {"NULL" if data_type in (STRING, TIMESTAMP) else name}::DOUBLE AS number,
                 CASE WHEN isfinite(number) THEN number END AS finite
          FROM user_profiles)"""
    for name, data_type in ((field.name, field.dataType) for field in USER_CSV_SCHEMA)
)
