import pytest
from pyspark.sql import functions as F

from millrace.operators.execution import estimate_size_bytes, materialize
from millrace.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    fits_broadcast,
)
from millrace.session import settings
from tests.support import to_multiset, plan_text, table

FACTS = [
    *[("copy", "hot")] * 300,
    *[(str(n), None) for n in range(200)],
    ("a", ""),
    ("b", "gone"),
]
LOOKUP = [
    ("hot", 1),
    ("hot", 1),
    ("Hot", 2),
    (None, 3),
    (None, 4),
    ("", 5),
    ("unused", 6),
]
MATCHED_ROWS = [
    (*fact, *entry) for fact in FACTS for entry in LOOKUP if fact[1] == entry[0]
]


@pytest.fixture
def sides(spark):
    facts = table(spark, "name string, city string", FACTS)
    return facts, table(spark, "city string, n int", LOOKUP)


def test_small_lookup_uses_null_safe_broadcast_join(sides):
    joined = join_lookup(*sides, "city")
    assert "BroadcastHashJoin" in plan_text(joined)
    assert joined.columns == ["name", "city", "lookup_city", "n"]
    assert to_multiset(joined) == to_multiset(MATCHED_ROWS)


@pytest.mark.usefixtures("no_broadcast")
def test_large_lookup_uses_shuffle_join(sides):
    joined = join_lookup(*sides, "city")
    assert "Broadcast" not in plan_text(joined)
    assert to_multiset(joined) == to_multiset(MATCHED_ROWS)


@pytest.mark.usefixtures("no_broadcast", "tiny_slices")
def test_salting_preserves_join_results(sides):
    assert to_multiset(join_lookup(*sides, "city")) == to_multiset(MATCHED_ROWS)
    with_unmatched = join_lookup(*sides, "city", keep_unmatched=True)
    assert to_multiset(with_unmatched) == to_multiset(
        [*MATCHED_ROWS, ("b", "gone", None, None)]
    )


@pytest.mark.usefixtures("no_broadcast", "tiny_slices")
def test_duplicate_fact_rows_are_distributed_across_partitions(spark):
    facts = materialize(spark.range(0, 6000, 1, 8).select(F.lit("hot").alias("key")))
    lookup = table(spark, "id string", [("hot",), ("cold",)])
    one_task_per_file = {"spark.sql.files.minPartitionNum": "8"}
    with settings(spark, {"spark.sql.adaptive.enabled": "false", **one_task_per_file}):
        rows_per_partition = to_multiset(
            join_lookup(facts, lookup, "key", "id").select(F.spark_partition_id())
        )
    assert rows_per_partition.total() == 6000
    assert max(rows_per_partition.values()) <= 6000 / 2


def test_highly_compressed_large_lookup_does_not_fit_broadcast(spark):
    lookup = materialize(
        spark.range(0, 50_000, 1, 1).select(F.lit("x" * 100).alias("text"))
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100000"}):
        assert estimate_size_bytes(lookup) < 100_000
        assert not fits_broadcast(lookup)


@pytest.mark.usefixtures("no_broadcast", "tiny_slices")
def test_facts_in_text_files_are_parsed_once(spark, tmp_path, sides):
    facts, lookup = sides
    facts.write.json(f"{tmp_path}/facts")
    parse_count = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: parse_count.add(1) or True, "boolean"
    ).asNondeterministic()
    json_facts_df = spark.read.json(f"{tmp_path}/facts", facts.schema).where(
        count_rows_udf()
    )
    assert to_multiset(join_lookup(json_facts_df, lookup, "city")) == to_multiset(
        MATCHED_ROWS
    )
    assert parse_count.value == len(FACTS)
