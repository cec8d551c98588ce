"""Join fact rows to a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.execution import (
    estimate_size_bytes,
    materialize,
    deterministic_salt,
)
from millrace.operators.sampling import sample_slice_boundaries, group_hash
from millrace.schemas import INT, LONG, record
from millrace.sources.records import from_records

BROADCAST_BYTES_SETTING = "spark.millrace.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_SKEWED_KEY_SCHEMA = record(_hash=LONG, _ways=INT)

# Salts are hash-partitioned across tasks, so an even distribution needs several salts per task.
_SALTS_PER_SLICE = 8


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    lookup_on: str | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each fact row to all matching lookup rows using null-safe key equality.

    The result has the columns of both sides, with conflicting lookup column names prefixed by
    ``lookup_``. The lookup is broadcast if its measured size is small enough. Otherwise both sides
    are shuffled, and skewed fact keys are salted across several tasks. In that case, facts read
    from text files are materialized first so that they are parsed only once. Skew on the lookup
    side is left to adaptive query execution.
    """
    renames = {
        name: f"lookup_{name}" for name in lookup_df.columns if name in facts_df.columns
    }
    lookup_key = renames.get(lookup_on or on, lookup_on or on)
    lookup_df = lookup_df.withColumnsRenamed(renames)
    how = "left" if keep_unmatched else "inner"
    if fits_broadcast(lookup_df):
        return facts_df.join(
            F.broadcast(lookup_df), F.col(on).eqNullSafe(F.col(lookup_key)), how
        )
    return _salted_join(facts_df, lookup_df, on, lookup_key, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Size estimates for compressed files can be far too low, so an estimate within the threshold is
    confirmed by measuring the rows serialized as JSON.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    if estimate_size_bytes(df) > threshold_bytes:
        return False
    if df.isLocal():
        return True
    measured_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (measured_bytes or 0) <= threshold_bytes


def _is_cheap_to_sample(df: DataFrame) -> bool:
    """Return whether all input files are Parquet, so that sampling benefits from column pruning."""
    return all(file.endswith(".parquet") for file in df.inputFiles())


def _salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, fact_key: str, lookup_key: str, how: str
) -> DataFrame:
    """Join with salting on skewed fact keys, replicating lookup rows only for those keys."""
    keys_match = F.col(fact_key).eqNullSafe(F.col(lookup_key))
    if not facts_df.isStreaming and not _is_cheap_to_sample(facts_df):
        facts_df = materialize(facts_df)
    boundaries = (
        None if facts_df.isStreaming else sample_slice_boundaries(facts_df, [fact_key])
    )
    if not boundaries:
        return facts_df.join(lookup_df.hint("merge"), keys_match, how)

    salt_counts = [
        (key_hash, count * _SALTS_PER_SLICE)
        for key_hash, count in boundaries.slices_by_group().items()
    ]
    skewed_keys_df = from_records(
        facts_df.sparkSession, salt_counts, _SKEWED_KEY_SCHEMA
    )

    def with_salt_count(df: DataFrame, column: str) -> DataFrame:
        enriched_df = df.join(
            F.broadcast(skewed_keys_df), group_hash([column]) == F.col("_hash"), "left"
        )
        return enriched_df.drop("_hash").fillna({"_ways": 1})

    fact_salt = deterministic_salt(F.col("_ways")).alias("_salt")
    salted_facts_df = with_salt_count(facts_df, fact_key).select(
        *facts_df.columns, fact_salt
    )
    # Cast the lookup key to the fact key's type so that equal keys produce equal hashes.
    cast_lookup_df = lookup_df.withColumn(
        "_key", F.col(lookup_key).try_cast(facts_df.schema[fact_key].dataType)
    )
    lookup_salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1)).alias(
        "_lookup_salt"
    )
    salted_lookup_df = with_salt_count(cast_lookup_df, "_key").select(
        *lookup_df.columns, lookup_salts
    )
    salts_match = F.col("_salt") == F.col("_lookup_salt")
    joined_df = salted_facts_df.join(
        salted_lookup_df.hint("merge"), keys_match & salts_match, how
    )
    return joined_df.drop("_salt", "_lookup_salt")
