"""Plans for the departments and employees tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.formats import FILE_FORMATS
from millrace.jobs import staff
from millrace.operators.execution import run_concurrently
from millrace.operators.messages import encode_json
from millrace.operators.stacking import union_with_labels
from millrace.plans.sql_parts import compact_json
from millrace.schemas import DEPARTMENT_EMPLOYEE_SCHEMA
from millrace.sinks.files import export
from millrace.sources.files import read_back, read_table
from millrace.storage import create_scratch_folder


def _read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def build_department_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per department with nested employees, and return the flattened rows."""
    output_path = f"{create_scratch_folder(spark, 'rosters')}/table"
    rosters_df = staff.rosters(
        _read_departments(spark, data_dir), _read_employees(spark, data_dir)
    )
    export(rosters_df, output_path, "parquet", files=None)
    return staff.flatten_rosters(
        read_back(spark, output_path, "parquet", rosters_df.schema)
    )


FLAT_ROSTERS_SQL = """
SELECT id AS department_id, department_name, coalesce(slot, 0)::INTEGER AS slot,
       coalesce(roster_size, 0)::INTEGER AS roster_size, first_name, last_name, email, salary
FROM (SELECT DISTINCT * FROM departments)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY department_id) AS roster_size,
           row_number() OVER (PARTITION BY department_id
                              ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
                                       email NULLS FIRST, salary NULLS FIRST) AS slot
    FROM employees
) ON id = department_id
"""


def encode_employees_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each employee as a JSON message, keeping ``department_id`` as a separate column."""
    return encode_json(
        _read_employees(spark, data_dir).select(*DEPARTMENT_EMPLOYEE_SCHEMA.names),
        keep=["department_id"],
    )


EMPLOYEE_MESSAGES_SQL = f"""
SELECT department_id, {compact_json("first_name, last_name, email, salary")} AS value
FROM employees
"""


def export_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export employees to one file per format, then read back and union the results."""
    scratch_dir = create_scratch_folder(spark, "employee-export")
    employees_df = _read_employees(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(export, employees_df, f"{scratch_dir}/{fmt}", fmt)
            for fmt in FILE_FORMATS
        ],
    )
    dfs_by_format = {
        fmt: read_back(spark, f"{scratch_dir}/{fmt}", fmt, employees_df.schema)
        for fmt in FILE_FORMATS
    }
    return union_with_labels("file_format", dfs_by_format)


EMPLOYEES_PER_FORMAT_SQL = """
SELECT unnest(['json', 'csv', 'parquet']) AS file_format, * FROM employees
"""


def distinct_department_salary_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of department name, maximum salary and minimum salary."""
    return staff.distinct_salary_extremes(
        _read_departments(spark, data_dir), _read_employees(spark, data_dir)
    )


DEPARTMENT_SALARY_MIN_MAX_SQL = """
SELECT DISTINCT department_name, max(salary) AS max_salary, min(salary) AS min_salary
FROM departments JOIN employees ON id = department_id
GROUP BY id, department_name
"""


def top_earners_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-paid employees in each department."""
    return staff.get_top_earners(_read_employees(spark, data_dir))


TOP_EARNERS_SQL = """
SELECT department_id,
       row_number() OVER (PARTITION BY department_id
                          ORDER BY salary DESC, email NULLS LAST, last_name NULLS LAST,
                                   first_name NULLS LAST)::INTEGER AS place,
       first_name, last_name, email, salary
FROM (SELECT DISTINCT * FROM employees WHERE department_id IS NOT NULL AND salary IS NOT NULL)
QUALIFY place <= 3
"""


def employees_in_several_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who belong to more than one department."""
    return staff.find_multi_department_employees(_read_employees(spark, data_dir))


SHARED_EMPLOYEES_SQL = """
SELECT email, count(DISTINCT department_id) AS department_count,
       string_agg(DISTINCT department_id, ',' ORDER BY department_id) AS department_ids
FROM employees
WHERE email <> ''
GROUP BY email
HAVING department_count > 1
"""


def linked_department_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of departments linked by shared employees."""
    return staff.find_department_components(_read_employees(spark, data_dir))


DEPARTMENT_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT one.department_id AS a, other.department_id AS b
    FROM employees AS one JOIN employees AS other USING (email)
    WHERE email <> '' AND one.department_id <> other.department_id
), reachable AS (
    SELECT department_id, department_id AS reached FROM employees WHERE department_id IS NOT NULL
    UNION
    SELECT department_id, b FROM reachable JOIN links ON reached = a
)
SELECT department_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY department_id
"""
