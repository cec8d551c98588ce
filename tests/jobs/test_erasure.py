import pytest

from millrace import storage
from millrace.jobs import erasure
from millrace.schemas import INT, STRING, TIMESTAMP, record
from millrace.sinks.batches import Batch, BatchFolder
from tests.support import (
    timestamp_at,
    to_multiset,
    list_data_files,
    message,
    create_messages_df,
    table,
)

PERSON_SCHEMA = record(id=INT, name=STRING, ts=TIMESTAMP)
BATCHES = [
    [
        (7, "gone", timestamp_at(0)),
        (7, "", timestamp_at(6)),
        (None, None, timestamp_at(0)),
    ],
    [(7, "gone", timestamp_at(5))],
    [(8, "padded key", timestamp_at(0)), (9, "not a request", timestamp_at(0))],
]
REMAINING_ROWS = [row for batch in BATCHES for row in batch if row[1] != "gone"]


@pytest.fixture
def requests(spark):
    keys_and_minutes = [(b"7", 5), (b"7", 1), (b" 8", 9), (b"08", 9), (None, 9)]
    tombstones = [
        message(0, None, timestamp_at(minutes), key=key)
        for key, minutes in keys_and_minutes
    ]
    return erasure.extract_erasure_requests(
        create_messages_df(
            spark, [*tombstones, message(0, b"", timestamp_at(9), key=b"9")]
        )
    )


@pytest.fixture
def sink(spark, tmp_path):
    batch_folder = BatchFolder(f"{tmp_path}/sink", PERSON_SCHEMA, "csv")
    for batch_id, rows in enumerate(BATCHES):
        batch_folder.write(table(spark, PERSON_SCHEMA, rows), Batch("a", batch_id))
    return batch_folder


def test_rewrites_only_affected_batches(spark, tmp_path, sink, requests):
    unaffected_files = list_data_files(tmp_path / "sink" / "batch_id=2")
    erasure.erase_people(sink, requests, f"{tmp_path}/retired")
    assert to_multiset(sink.read(spark)) == to_multiset(REMAINING_ROWS)
    assert sink.numbers(spark) == [0, 1, 2]
    assert list_data_files(tmp_path / "sink" / "batch_id=2") == unaffected_files
    files = [path for path in (tmp_path / "sink").rglob("*") if path.is_file()]
    assert not any(b"gone" in path.read_bytes() for path in files)


def test_rerun_recovers_from_failure_between_renames(
    spark, tmp_path, monkeypatch, sink, requests
):
    def fail_after_move_to_retired(
        spark, source, target, original_move=storage.move_into_place
    ):
        original_move(spark, source, target)
        if "retired" in target:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "move_into_place", fail_after_move_to_retired)
        erasure.erase_people(sink, requests, f"{tmp_path}/retired")
    erasure.erase_people(sink, requests, f"{tmp_path}/retired")
    assert to_multiset(sink.read(spark)) == to_multiset(REMAINING_ROWS)
