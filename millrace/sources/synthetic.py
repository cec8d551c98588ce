"""Synthetic person records for load testing the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import PERSON_SCHEMA
from millrace.sinks.files import append

# Value ranges and lengths of the generated fields, and the number of records per file.
IDS = range(10_000)
BIRTH_YEARS = range(1965, 1985)
BIRTH_MONTHS = range(1, 12)
SALARIES = range(9_999_999)
NAME_LENGTH = 10
GENDER_LENGTH = 5
PEOPLE_PER_FILE = 200

_PRINTABLE = range(ord("!"), ord("~") + 1)


def synthetic_people(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate ``num_rows`` people with uniformly distributed fields and a zero-based ``row_no``.

    Each value is a hash of the seed, field name and row number. Unlike ``rand``, this is
    deterministic regardless of partitioning and task retries.
    """

    def random_int(field: str, values: range) -> Column:
        hashed = F.xxhash64(F.lit(f"{seed}:{field}"), F.col("row_no"))
        return (F.pmod(hashed, F.lit(len(values))) + values.start).cast("int")

    def random_string(field: str, length: int) -> Column:
        return F.concat(
            *[F.char(random_int(f"{field}:{i}", _PRINTABLE)) for i in range(length)]
        )

    range_df = spark.range(num_rows).toDF("row_no")
    return range_df.select(
        "row_no",
        random_int("id", IDS).alias("id"),
        random_string("name", NAME_LENGTH).alias("name"),
        random_int("dob_year", BIRTH_YEARS).alias("dob_year"),
        random_int("dob_month", BIRTH_MONTHS).alias("dob_month"),
        random_string("gender", GENDER_LENGTH).alias("gender"),
        random_int("salary", SALARIES).alias("salary"),
    )


def write_person_files(
    people_df: DataFrame, path: str, rows_per_file: int = PEOPLE_PER_FILE
) -> None:
    """Append person records to ``path`` as JSON Lines. The publisher only sees complete files."""
    append(
        people_df.select(*PERSON_SCHEMA.names),
        path,
        "json",
        maxRecordsPerFile=str(rows_per_file),
    )
