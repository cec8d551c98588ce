"""Plans for the person records in the stored topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import people
from millrace.jobs.people import POSITION_COLUMNS
from millrace.plans.inputs import read_topic
from millrace.plans.sql_parts import PERSON_FIELDS, WITH_PEOPLE
from millrace.schemas import PERSON_SCHEMA
from millrace.sources.files import read_back
from millrace.storage import create_scratch_folder


def decode_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into one row per person, with the source partition, offset and position."""
    return people.decode(read_topic(spark, data_dir)).select(
        *POSITION_COLUMNS, *PERSON_SCHEMA.names, "ts"
    )


DECODED_PEOPLE_SQL = f"""{WITH_PEOPLE}
SELECT partition_no, offset_no, pos, {PERSON_FIELDS}, ts FROM people
"""


def number_people_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers in arrival order within each event timestamp."""
    people_df = people.decode(read_topic(spark, data_dir), "id", "name")
    numbered_df = people.with_arrival_number(people_df)
    return numbered_df.select(*POSITION_COLUMNS, "ts", "id", "name", "arrival_no")


ARRIVAL_NUMBERS_SQL = f"""{WITH_PEOPLE}
SELECT partition_no, offset_no, pos, ts, id, name,
       row_number() OVER (PARTITION BY ts ORDER BY received_at, partition_no, offset_no, pos)
           AS arrival_no
FROM people
"""


def salary_min_max_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person record with the maximum and minimum salary for its event timestamp."""
    salaries_df = people.decode(read_topic(spark, data_dir), "id", "salary")
    return people.with_salary_extremes(
        salaries_df.select(*POSITION_COLUMNS, "ts", "id", "salary")
    )


SALARY_MIN_MAX_SQL = f"""{WITH_PEOPLE}
SELECT partition_no, offset_no, pos, ts, id, salary,
       max(salary) OVER (PARTITION BY ts) AS max_salary,
       min(salary) OVER (PARTITION BY ts) AS min_salary
FROM people
"""


def mean_salary_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and mean salary per event timestamp."""
    return people.mean_salary_per_timestamp(
        people.decode(read_topic(spark, data_dir), "salary")
    )


MEAN_SALARIES_SQL = f"""{WITH_PEOPLE}
SELECT ts, count(*) AS people, avg(salary) AS mean_salary FROM people GROUP BY ts
"""


def adults_age_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people older than 21, with their age next year."""
    adults_df = people.filter_adults(
        people.decode(read_topic(spark, data_dir), "name", "dob_year")
    )
    return adults_df.select(*POSITION_COLUMNS, "name", "age", "age_next_year")


ADULTS_SQL = f"""{WITH_PEOPLE}
SELECT partition_no, offset_no, pos, name, year(ts) - dob_year AS age, age + 1 AS age_next_year
FROM people
WHERE age > 21
"""


def count_people_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person records by age."""
    return people.count_by_age(people.decode(read_topic(spark, data_dir), "dob_year"))


AGE_COUNTS_SQL = f"""{WITH_PEOPLE}
SELECT year(ts) - dob_year AS age, count(*) AS people FROM people GROUP BY age
"""


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 25th, 50th, 75th and 95th salary percentiles per birth year."""
    salaries_df = people.decode(read_topic(spark, data_dir), "dob_year", "salary")
    return people.salary_percentiles(salaries_df)


def person_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's salary history with validity intervals (SCD Type 2)."""
    return people.build_salary_history(
        people.decode(read_topic(spark, data_dir), "id", "salary")
    )


SALARY_HISTORY_SQL = f"""{WITH_PEOPLE}, changes AS (
    SELECT *, salary IS DISTINCT FROM lag(salary) OVER history AS changed
    FROM people
    WHERE id IS NOT NULL AND salary IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY ts, partition_no, offset_no, pos)
), versions AS (
    SELECT *, count(*) FILTER (changed)
              OVER (PARTITION BY id ORDER BY ts, partition_no, offset_no, pos) AS version_no
    FROM changes
)
SELECT id, version_no, salary, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS records
FROM versions
GROUP BY id, version_no, salary
"""


def validate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined records separately, and return one row per rule violation."""
    scratch_dir = create_scratch_folder(spark, "validation")
    people_df = people.decode(read_topic(spark, data_dir))
    people.write_valid_and_quarantine(
        people_df, clean=f"{scratch_dir}/clean", quarantine=f"{scratch_dir}/quarantine"
    )
    invalid_df = read_back(
        spark, f"{scratch_dir}/quarantine", "parquet", people.INVALID_PERSON_SCHEMA
    )
    return invalid_df.select(
        *POSITION_COLUMNS, F.explode("broken_rules").alias("broken_rule"), "id"
    )


RULE_VIOLATIONS_SQL = f"""{WITH_PEOPLE}
SELECT partition_no, offset_no, pos, 'id_missing' AS broken_rule, id FROM people WHERE id IS NULL
UNION ALL
SELECT partition_no, offset_no, pos, 'name_missing', id FROM people WHERE name IS NULL
UNION ALL
SELECT partition_no, offset_no, pos, 'bad_month', id FROM people
WHERE dob_month NOT BETWEEN 1 AND 12
"""
