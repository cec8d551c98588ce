import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace import storage
from millrace.formats import FILE_FORMATS
from millrace.schemas import INT, LONG, STRING, record
from millrace.sinks.batches import Batch, BatchFolder, CatalogTable, WriterConflictError
from millrace.sinks.keyed import KeyedTable
from tests.support import to_multiset, table

SCHEMA = record(key=LONG, version=INT, note=STRING)


def create_failing_df(spark):
    """Create a DataFrame whose last task fails after the other tasks have written their rows."""
    note = F.when(F.col("id") == 99, F.raise_error(F.lit("disk full"))).otherwise(
        "partial"
    )
    return spark.range(0, 100, 1, 4).select("id", F.lit(9), note).toDF(*SCHEMA.names)


@pytest.fixture(params=["folder", *FILE_FORMATS])
def sink(request, spark, tmp_path):
    if request.param == "folder":
        return BatchFolder(f"{tmp_path}/out", SCHEMA)
    request.addfinalizer(lambda: spark.sql("DROP TABLE IF EXISTS batches"))
    return CatalogTable("batches", f"{tmp_path}/out", SCHEMA, request.param)


def test_batch_writes_are_idempotent(spark, sink):
    rows = [(1, 1, ""), (1, 1, None), (2, None, "two\nlines")]
    assert to_multiset(sink.read(spark)) == to_multiset([])
    for batch_id in (0, 0, 1):
        sink.write(
            table(spark, SCHEMA, rows).withColumn("extra", F.lit(1)),
            Batch("a", batch_id),
        )
    assert to_multiset(sink.read(spark)) == to_multiset(rows * 2)


def test_recreated_catalog_table_recovers_existing_batches(spark, tmp_path):
    sink = CatalogTable("forgotten", f"{tmp_path}/two words", SCHEMA)
    for batch_id in range(3):
        if batch_id == 1:
            spark.sql("DROP TABLE forgotten")
        sink.write(table(spark, SCHEMA, [(batch_id, 1, None)]), Batch("a", batch_id))
    assert to_multiset(sink.read(spark).select("key")) == to_multiset(
        [(0,), (1,), (2,)]
    )


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    sink = BatchFolder(str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException, match="disk full"):
        sink.write(create_failing_df(spark), Batch("a", 0))
    assert to_multiset(sink.read(spark)) == to_multiset([])
    sink.write(table(spark, SCHEMA, [(1, 1, "again")]), Batch("a", 0))
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(
        [(1, 1, "again", 0)]
    )


def test_rejects_conflicting_writer(spark, tmp_path):
    sink = BatchFolder(str(tmp_path), SCHEMA)
    sink.write(table(spark, SCHEMA, []), Batch("a", 0))
    with pytest.raises(WriterConflictError):
        sink.write(table(spark, SCHEMA, [(1, 1, "would be lost")]), Batch("b", 0))


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    keyed_table = KeyedTable(str(tmp_path), SCHEMA, key=["key"], version=["version"])
    batches = [
        [(1, 2, "first"), (1, 1, "older"), (2, None, "undated")],
        [(1, 3, None), (3, 1, "new")],
        [(1, 0, "late"), (2, 1, "dated"), (3, None, "undated")],
        [],
        [(4, 1, "last")],
    ]
    latest_by_key = {}
    for batch_id, rows in enumerate(batches):
        keyed_table.write(table(spark, SCHEMA, rows), Batch("a", batch_id))
        for row in rows:
            latest_by_key[row[0]] = max(
                latest_by_key.get(row[0], row), row, key=lambda row: row[1] or 0
            )
        assert to_multiset(keyed_table.read(spark)) == to_multiset(
            latest_by_key.values()
        )

    keyed_table.write(table(spark, SCHEMA, [(1, 99, "repeated batch")]), Batch("a", 1))
    assert to_multiset(keyed_table.read(spark)) == to_multiset(latest_by_key.values())
    superseded = keyed_table.superseded(spark)
    assert f"{tmp_path}/layer=0" in superseded
    assert not any(
        layer in path
        for layer in superseded
        for path in keyed_table.read(spark).inputFiles()
    )


def test_keyed_table_rejects_out_of_order_batch(spark, tmp_path):
    keyed_table = KeyedTable(str(tmp_path), SCHEMA, key=["key"], version=["version"])
    keyed_table.write(table(spark, SCHEMA, [(1, 1, "fifth")]), Batch("a", 5))
    with pytest.raises(ValueError, match="batch 3 cannot follow batch 5"):
        keyed_table.write(table(spark, SCHEMA, [(2, 1, "third")]), Batch("a", 3))


def test_small_upserts_do_not_rewrite_large_layer_or_list_full_history(
    spark, tmp_path, monkeypatch
):
    keyed_table = KeyedTable(str(tmp_path), SCHEMA, key=["key"], version=["version"])
    keyed_table.write(
        spark.range(9999).select("id", F.lit(0), F.uuid()).toDF(*SCHEMA.names),
        Batch("a", 0),
    )
    for batch_id in range(1, 66):
        keyed_table.write(
            table(spark, SCHEMA, [(batch_id, batch_id, "changed")]),
            Batch("a", batch_id),
        )

    listed_names = []
    original_children = storage.children

    def children_spy(spark, folder):
        listed_names.extend(names := original_children(spark, folder))
        return names

    monkeypatch.setattr(storage, "children", children_spy)
    keyed_table.write(table(spark, SCHEMA, [(1, 66, "changed")]), Batch("a", 66))
    assert len(listed_names) < 25
    assert f"{tmp_path}/layer=0" not in keyed_table.superseded(spark)
    assert to_multiset(keyed_table.read(spark).select(F.col("version") > 0)) == {
        (True,): 65,
        (False,): 9934,
    }


def test_failed_upsert_preserves_previous_state(spark, tmp_path):
    keyed_table = KeyedTable(str(tmp_path), SCHEMA, key=["key"], version=["version"])
    keyed_table.write(table(spark, SCHEMA, [(1, 1, "kept")]), Batch("a", 0))
    with pytest.raises(PySparkException, match="disk full"):
        keyed_table.write(create_failing_df(spark), Batch("a", 1))
    assert to_multiset(keyed_table.read(spark)) == to_multiset([(1, 1, "kept")])
