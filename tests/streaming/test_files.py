import pytest

from millrace.operators.joins import BROADCAST_BYTES_SETTING, fits_broadcast
from millrace.schemas import LONG, STRING, record
from millrace.session import settings
from millrace.sinks.batches import BatchFolder
from millrace.streaming import files
from millrace.streaming.runner import AVAILABLE_NOW, append_to_folder
from tests.support import to_multiset, write_text_file, table


def test_sql_query_runs_on_person_file_stream(spark, tmp_path, checkpoint):
    write_text_file(tmp_path / "in", "a", '{"id":1,"salary":5}\n{"id":2,"salary":50}\n')
    query = "SELECT id, salary + 1 AS raised FROM people WHERE salary > 9"
    result_df = files.query_person_files(spark, f"{tmp_path}/in", query)
    append_to_folder(
        result_df, f"{tmp_path}/out", checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset([(2, 51)])


def test_delimited_lines_are_parsed_or_quarantined_once(spark, tmp_path, checkpoint):
    schema = record(id=LONG, name=STRING)
    output_dir = f"{tmp_path}/out"
    quarantine_dir = f"{tmp_path}/bad"
    for name, text in [
        ("a", "id;name\r\n1;one\r\n\r\nx;two\r\n"),
        ("b", "id;name\n1;one\n3\n"),
    ]:
        write_text_file(tmp_path / "in", name, text)
        query = files.ingest_delimited(
            spark,
            f"{tmp_path}/in",
            schema,
            output_dir,
            quarantine_dir,
            checkpoint,
            AVAILABLE_NOW,
        )
        query.awaitTermination()
    assert to_multiset(BatchFolder(output_dir, schema).read(spark)) == to_multiset(
        [(1, "one")] * 2
    )
    rejected = (
        BatchFolder(quarantine_dir, files.REJECTED_LINE_SCHEMA).read(spark).collect()
    )
    assert to_multiset((file[-1], *rest) for file, *rest in rejected) == to_multiset(
        [("a", "x;two", "unreadable id"), ("b", "3", "wrong number of fields")]
    )


@pytest.mark.parametrize("other_trains", [0, 2_000])
def test_load_totals_accumulate_across_restarts(
    spark, tmp_path, checkpoint, monkeypatch, other_trains
):
    rows = [("1", "east"), ("1", "east"), ("", "")]
    rows += [(f"t{i}", "west") for i in range(other_trains)]
    trains_df = table(spark, "id string, direction string", rows)
    broadcast_checks = []

    def spy_fits_broadcast(df):
        broadcast_checks.append((df.columns[0], fits_broadcast(df)))
        return broadcast_checks[-1][1]

    monkeypatch.setattr(files, "fits_broadcast", spy_fits_broadcast)
    runs = [
        ["9,1,,,,,,,coil,2", "9,01,,,,,,,coil,2"],
        ["9,1,,,,,,,coil,-1", ",,,,,,,,,3"],
    ]
    for run_index, file_contents in enumerate(runs):
        for i, text in enumerate(file_contents):
            write_text_file(tmp_path / "in", f"{run_index}-{i}", text)
        with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
            job_args = f"{tmp_path}/in", trains_df, f"{tmp_path}/totals", checkpoint
            files.aggregate_car_loads(
                *job_args, AVAILABLE_NOW, maxFilesPerTrigger=1
            ).awaitTermination()
    totals_df = files.load_totals_table(f"{tmp_path}/totals").read_last(spark)
    assert to_multiset(totals_df) == to_multiset(
        [("east", "coil", 4, 4), (None, None, 1, 3)]
    )
    expected_batch_checks = [("train_id", True)] * 2 if other_trains else []
    assert broadcast_checks == [("id", not other_trains), *expected_batch_checks] * 2
