"""Stream-stream join of person records from two topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.payloads import starts_with_bracket
from millrace.functions.times import as_instant
from millrace.jobs import people
from millrace.streaming.event_time import LATENESS, with_clock

MATCH_MINUTES = 10


def match_people(
    split_name_messages: DataFrame,
    person_messages: DataFrame,
    minutes: int = MATCH_MINUTES,
    lateness: str = LATENESS,
    num_salts: int = 4,
) -> DataFrame:
    """Join person records from two topics on id, where event times differ by at most ``minutes``.

    Columns from the first topic are prefixed with ``test_`` and those from the second with
    ``event_``. Only single-object payloads are read from the first topic. A record stays in state
    until the watermark rules out a match. State is keyed by id, time bucket and one of
    ``num_salts`` salts to spread hot ids across tasks. The first topic should be the smaller one,
    because its rows are replicated to every bucket and salt they could match.
    """
    is_object = starts_with_bracket(F.col("msg_value").cast("string"), "{")
    tests_df = _prepare_join_side(
        split_name_messages.where(is_object), "test", lateness
    ).drop("test_pos")
    events_df = _prepare_join_side(person_messages, "event", lateness)
    tolerance = F.expr(f"INTERVAL {minutes:d} MINUTES")

    def to_time_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_seconds(as_instant(timestamp)) / (120 * max(minutes, 1)))

    buckets = F.sequence(
        to_time_bucket(F.col("test_ts") - tolerance),
        to_time_bucket(F.col("test_ts") + tolerance),
    )
    replicated_df = tests_df.withColumn("stretch", F.explode(buckets))
    replicated_df = replicated_df.withColumn(
        "salt", F.explode(F.lit(list(range(num_salts))))
    )
    salt = F.pmod(
        F.hash("event_partition_no", "event_offset_no", "event_pos"), F.lit(num_salts)
    )
    salted_df = events_df.withColumns(
        {"stretch": to_time_bucket(F.col("event_ts")), "salt": salt}
    )

    test_time = F.col("test_clock")
    within_tolerance = F.col("event_clock").between(
        test_time - tolerance, test_time + tolerance
    )
    key_conditions = [
        replicated_df[name] == salted_df[name] for name in ("stretch", "salt")
    ]
    return replicated_df.join(
        salted_df,
        [F.col("test_id") == F.col("event_id"), *key_conditions, within_tolerance],
    ).select(
        F.col("test_id").alias("id"),
        *tests_df.drop("test_id", "test_clock").columns,
        *events_df.drop("event_id", "event_clock").columns,
        F.equal_null("test_salary", "event_salary").alias("same_salary"),
    )


def _prepare_join_side(messages: DataFrame, prefix: str, lateness: str) -> DataFrame:
    people_df = people.decode(messages, "id", "salary").where(F.col("id").isNotNull())
    columns = ["id", *people.POSITION_COLUMNS, "ts", "salary"]
    return with_clock(people_df, lateness, f"{prefix}_clock").select(
        *[F.col(name).alias(f"{prefix}_{name}") for name in columns], f"{prefix}_clock"
    )
