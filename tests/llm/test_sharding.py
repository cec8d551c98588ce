import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from millrace.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, list_data_files, plan_text, table


def sized(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id long, size long", rows).repartition(3)
    )


def test_shards_are_contiguous_balanced_and_stored_in_slot_order(spark, tmp_path):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 500)) for doc_id in range(3_000)]
    sharded = assign_shards(sized(spark, rows), 7)
    assert not any(
        name in plan_text(sharded) for name in ("Python", "Arrow", "SinglePartition")
    )
    write_shards(sharded, str(tmp_path / "shards"))

    target_size = sum(size for _, size in rows) / 7
    written_rows = []
    for shard in range(7):
        files = list_data_files(tmp_path / "shards" / f"shard={shard}")
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - target_size) <= 500
        written_rows += [(row["doc_id"], row["size"]) for row in shard_rows]
    assert written_rows == rows


def test_assigns_shard_by_midpoint_and_treats_null_or_negative_size_as_zero(spark):
    df = sized(spark, [(None, 10), (1, None), (2, -4), (3, 70), (4, 20), (5, 0)])
    sharded = assign_shards(df, 4)
    assert sharded.columns == [*df.columns, "shard", "slot"]
    expected = [(None, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0), (4, 3, 0), (5, 3, 1)]
    assert to_multiset(sharded.select("doc_id", "shard", "slot")) == to_multiset(
        expected
    )


def test_distributes_duplicate_rows_and_overwrites_existing_assignment(spark):
    sharded = assign_shards(assign_shards(sized(spark, [(1, 8)] * 600), 2), 3)
    assert to_multiset(sharded.select("shard", "slot")) == Counter(
        divmod(index, 200) for index in range(600)
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(sized(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(sized(spark, []), 0)
