"""Decode, rank, validate and aggregate person records from messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.functions.flags import true_condition_names
from millrace.operators import windows
from millrace.operators.execution import cached, materialize
from millrace.operators.grouping import count_by, first_per_group, mean_by
from millrace.operators.messages import decode_json
from millrace.schemas import (
    PERSON_SCHEMA,
    STRING,
    PERSON_WITH_OFFSET_SCHEMA,
    extend_schema,
)
from millrace.sinks.files import export

MESSAGE_COLUMNS = ("partition_no", "offset_no", "ts", "received_at")

# Columns that uniquely identify a record within a topic; they break ties in both sort orders.
POSITION_COLUMNS = ("partition_no", "offset_no", "pos")
ARRIVAL_ORDER = ("received_at", *POSITION_COLUMNS)
EVENT_TIME_ORDER = ("ts", *POSITION_COLUMNS)

INVALID_PERSON_SCHEMA = extend_schema(
    PERSON_WITH_OFFSET_SCHEMA, broken_rules=ArrayType(STRING)
)

ADULT_AGE = 21
PERCENTILES = (25, 50, 75, 95)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages into one row per person, with message metadata and ``pos`` in the message.

    Pass ``fields`` to parse only those fields.
    """
    schema = (
        StructType([PERSON_SCHEMA[name] for name in fields])
        if fields
        else PERSON_SCHEMA
    )
    return decode_json(messages, F.col("msg_value"), schema, keep=MESSAGE_COLUMNS)


def deduplicate_by_timestamp(people: DataFrame) -> DataFrame:
    """Keep the first record received for each event time."""
    return first_per_group(people, ["ts"], ARRIVAL_ORDER)


def with_arrival_number(people: DataFrame) -> DataFrame:
    """Add ``arrival_no``, the row number in arrival order within each event time."""
    return windows.with_row_number(
        materialize(people), ["ts"], ARRIVAL_ORDER, "arrival_no"
    )


def with_salary_extremes(people: DataFrame) -> DataFrame:
    """Add the ``max_salary`` and ``min_salary`` across records with the same event time."""
    return windows.with_group_min_max(
        materialize(people), ["ts"], "salary", cut_along=POSITION_COLUMNS
    )


def mean_salary_per_timestamp(people: DataFrame) -> DataFrame:
    """Return the record count and mean salary for each event time."""
    return mean_by(people, ["ts"], "salary", count_name="people")


def age() -> Column:
    """Return event year minus birth year, as a long so that extreme years cannot overflow."""
    return (F.year("ts") - F.col("dob_year").cast("long")).alias("age")


def filter_adults(people: DataFrame, older_than: int = ADULT_AGE) -> DataFrame:
    """Keep people whose age exceeds ``older_than``, adding ``age`` and ``age_next_year``."""
    adults = people.select("*", age()).where(F.col("age") > older_than)
    return adults.withColumn("age_next_year", F.col("age") + 1)


def count_by_age(people: DataFrame) -> DataFrame:
    """Count records by age, including null ages."""
    return count_by(people, age(), name="people")


def salary_percentiles(
    people: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Approximate salary percentiles per birth year, using mergeable sketches to avoid a sort."""
    fractions = [percentile / 100 for percentile in percentiles]
    stats_by_year = (
        people.where(F.col("salary").isNotNull())
        .groupBy("dob_year")
        .agg(
            F.count("*").alias("salaries"),
            F.percentile_approx("salary", fractions, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return stats_by_year.select(
        "dob_year", F.explode(percentile_map).alias("pct", "salary_at_pct"), "salaries"
    ).select("dob_year", "pct", "salaries", "salary_at_pct")


def build_salary_history(people: DataFrame) -> DataFrame:
    """Build an SCD Type 2 salary history per id, with validity ranges and record counts.

    Consecutive records with the same salary, in event time order, form one version. A version is
    valid from its first record until the first record of the next version.
    """
    salaries = people.select("id", "salary", *EVENT_TIME_ORDER).dropna(
        subset=["id", "salary"]
    )
    versions = (
        windows.ordered_groups(materialize(salaries), ["id"], EVENT_TIME_ORDER)
        .add(
            record_no=windows.row_number(),
            record_count=windows.group_size(),
            before=windows.lag_row("salary"),
        )
        .where(~F.col("salary").eqNullSafe(F.col("before.salary")))
        .add(
            version_no=windows.row_number(),
            next_run=windows.lead_row("ts", "record_no"),
        )
        .rows()
    )
    end_record_no = F.coalesce(F.col("next_run.record_no"), F.col("record_count") + 1)
    return versions.select(
        "id",
        "version_no",
        "salary",
        F.col("ts").alias("valid_from"),
        F.col("next_run.ts").alias("valid_to"),
        (end_record_no - F.col("record_no")).alias("records"),
    )


def broken_rules() -> Column:
    """Return an array column naming the validation rules that a record fails."""
    rules = {
        "id_missing": F.col("id").isNull(),
        "name_missing": F.col("name").isNull(),
        "bad_month": ~F.col("dob_month").between(1, 12),
    }
    return true_condition_names(rules)


def write_valid_and_quarantine(people: DataFrame, clean: str, quarantine: str) -> None:
    """Write valid records to ``clean`` and invalid ones to ``quarantine``, both new directories.

    Quarantined records list the validation rules they failed.
    """
    validated = people.select(
        *PERSON_WITH_OFFSET_SCHEMA.names, broken_rules().alias("broken_rules")
    )
    is_valid = F.size("broken_rules") == 0
    with cached(validated):
        export(
            validated.where(is_valid).drop("broken_rules"), clean, "parquet", files=None
        )
        export(validated.where(~is_valid), quarantine, "parquet", files=None)
