"""Streaming aggregation tests. Each batch is a separate run, which also tests state recovery."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace.session import settings
from millrace.sinks.batches import BatchFolder
from millrace.streaming import figures
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    append_to_folder,
    write_changelog,
    read_latest_aggregates,
)
from tests.support import timestamp_at, to_multiset, message


class CrashAfterWriteSink(BatchFolder):
    def write(self, df, batch):
        super().write(df, batch)
        raise OSError("lost before the commit")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def emitted(spark, tmp_path, inbox, checkpoint):
    """Provide a function that aggregates one batch of messages and returns the updated rows."""

    def run_batch(aggregate_fn, *messages, sink=BatchFolder):
        if messages:
            inbox.add(*messages)
        aggregate_df = aggregate_fn(inbox.stream())
        changelog = sink(f"{tmp_path}/changes", aggregate_df.schema)
        write_changelog(
            aggregate_df, changelog, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return to_multiset(changelog.read_last(spark))

    return run_batch


def test_windows_behind_watermark_drop_late_messages(emitted):
    count_values = figures.sliding_value_counts
    first = emitted(
        count_values,
        message(0, b"a", timestamp_at(30)),
        message(1, None, timestamp_at(16)),
    )
    assert first == to_multiset(
        [
            *[
                (timestamp_at(25), timestamp_at(35), "a", 1),
                (timestamp_at(30), timestamp_at(40), "a", 1),
            ],
            *[
                (timestamp_at(10), timestamp_at(20), None, 1),
                (timestamp_at(15), timestamp_at(25), None, 1),
            ],
        ]
    )
    second = emitted(
        count_values,
        message(2, None, timestamp_at(19)),
        message(3, b"a", timestamp_at(1)),
    )
    assert second == to_multiset([(timestamp_at(15), timestamp_at(25), None, 2)])


@pytest.mark.parametrize(
    "figure", [figures.sliding_value_counts, figures.sliding_key_counts]
)
def test_first_batch_does_not_drop_old_events_as_late(emitted, figure):
    event_times = [
        datetime(1, 1, 2),
        datetime(1969, 7, 20, 20, 15),
        datetime(1970, 1, 1),
        timestamp_at(0),
    ]
    actual = emitted(
        figure, *(message(offset, b"a", ts) for offset, ts in enumerate(event_times))
    )
    window_starts = [
        ts - timedelta(minutes=minutes) for ts in event_times for minutes in (5, 0)
    ]
    assert sorted(row[0] for row in actual) == window_starts


def test_key_counts_sum_payload_bytes(emitted):
    actual = emitted(
        figures.sliding_key_counts, message(0, "é".encode()), message(1, None)
    )
    assert actual == to_multiset(
        (timestamp_at(start), timestamp_at(start + 10), "people", None, 2, 2)
        for start in (-5, 0)
    )


def test_closed_window_is_appended_once(spark, tmp_path, inbox, checkpoint):
    def run_and_read_output(*messages):
        inbox.add(*messages)
        salaries_df = figures.closed_window_salaries(inbox.stream())
        append_to_folder(
            salaries_df, f"{tmp_path}/out", checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return to_multiset(
            spark.read.schema(salaries_df.schema).parquet(f"{tmp_path}/out")
        )

    pre_epoch_window = to_multiset(
        [(datetime(1969, 1, 1), datetime(1969, 1, 1, 0, 10), 1, None, None, None)]
    )
    first_batch = message(0, [{"salary": 1}, {}], timestamp_at(1)), message(
        1, b"junk", timestamp_at(99)
    )
    assert (
        run_and_read_output(*first_batch, message(9, {}, datetime(1969, 1, 1)))
        == pre_epoch_window
    )
    closed_windows = pre_epoch_window + to_multiset(
        [(timestamp_at(0), timestamp_at(10), 3, 1, 4, 2.5)]
    )
    assert (
        run_and_read_output(
            message(2, {"salary": 4}, timestamp_at(9)), message(3, {}, timestamp_at(20))
        )
        == closed_windows
    )
    assert (
        run_and_read_output(message(4, {"salary": 9}, timestamp_at(5)))
        == closed_windows
    )


def test_only_updated_ids_are_emitted(spark, tmp_path, inbox, emitted):
    emitted(
        figures.person_counts, message(0, [{"id": 1, "salary": 1}, {}], timestamp_at(5))
    )
    updated_row = (1, 2, timestamp_at(0), timestamp_at(5), 2.0)
    late_message = message(1, {"id": 1, "salary": 3}, timestamp_at(0))
    assert emitted(figures.person_counts, late_message) == to_multiset([updated_row])
    changelog = BatchFolder(
        f"{tmp_path}/changes", figures.person_counts(inbox.stream()).schema
    )
    unchanged_row = (None, 1, timestamp_at(5), timestamp_at(5), None)
    assert to_multiset(read_latest_aggregates(spark, changelog, ["id"])) == to_multiset(
        [updated_row, unchanged_row]
    )
    assert to_multiset(
        read_latest_aggregates(spark, changelog, ["id"], since_batch=1)
    ) == to_multiset([updated_row])


def test_replayed_batch_is_counted_once(emitted):
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        emitted(figures.word_counts, message(0, b"a  b\n"), sink=CrashAfterWriteSink)
    assert emitted(figures.word_counts) == to_multiset([("a", 1), ("", 1), ("b", 1)])
    assert emitted(figures.word_counts, message(1, b"a")) == to_multiset([("a", 2)])


def test_first_people_selects_earliest_received_across_batches(emitted):
    emitted(figures.first_people, message(0, {"id": 1}, received_at=timestamp_at(9)))
    actual = emitted(
        figures.first_people, message(5, [None, {"id": 0}], received_at=timestamp_at(1))
    )
    assert actual == to_multiset([(timestamp_at(0), 0, 5, *[None] * 6, 3)])


def test_messages_are_deduplicated_across_restarts(emitted):
    first = emitted(
        figures.first_sightings, message(0, b"a"), message(1, b"a"), message(2, None)
    )
    assert first == to_multiset(
        [(None, b"a", timestamp_at(0)), (None, None, timestamp_at(0))]
    )
    second = emitted(
        figures.first_sightings,
        message(3, b"a", received_at=timestamp_at(99999)),
        message(4, None),
        message(5, b""),
        message(6, b"a", key=b""),
        message(7, b"a", timestamp_at(1)),
    )
    assert second == to_multiset(
        [
            (None, b"", timestamp_at(0)),
            (b"", b"a", timestamp_at(0)),
            (None, b"a", timestamp_at(1)),
        ]
    )


def test_state_store_holds_digests_instead_of_messages(spark, checkpoint, emitted):
    emitted(figures.first_sightings, message(0, b"long" * 9_999, key=b"k" * 999))
    for operator_id in (0, 1):
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(checkpoint)
        )
        assert set(state_df.select("key.*").columns) <= {"digest", "group"}
        assert [data_type for _, data_type in state_df.select("value.*").dtypes] == [
            "void"
        ]


def test_session_window_survives_restarts_and_is_appended_once(
    spark, tmp_path, inbox, checkpoint
):
    def run_and_read_output(*messages):
        inbox.add(*messages)
        sessions_df = figures.sender_sessions(inbox.stream())
        append_to_folder(
            sessions_df, f"{tmp_path}/out", checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return to_multiset(
            spark.read.schema(sessions_df.schema).parquet(f"{tmp_path}/out")
        )

    assert not run_and_read_output(
        message(0, b"ab", timestamp_at(0), key=b""),
        message(1, b"keyless", timestamp_at(999)),
    )
    assert not run_and_read_output(
        message(2, None, timestamp_at(10), key=b""),
        message(3, b"c", timestamp_at(29), key=b""),
    )
    closed_sessions = to_multiset(
        [("people", "", timestamp_at(0), timestamp_at(10), 2, 2)]
    )
    assert (
        run_and_read_output(message(4, b"d", timestamp_at(30), key=b"other"))
        == closed_sessions
    )
    assert (
        run_and_read_output(message(5, b"e", timestamp_at(31), key=b"other"))
        == closed_sessions
    )


def test_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(emitted):
    bulk_messages = [
        message(n, [{"id": n * 1000 + i} for i in range(1000)], timestamp_at(61))
        for n in range(60)
    ]
    small_messages = [
        message(100, [{"id": 1}, {"id": 1}, {"id": 0}], timestamp_at(0)),
        message(101, {}, timestamp_at(-1)),
    ]
    null_id_window, small_window, large_window = sorted(
        emitted(figures.distinct_people_per_hour, *bulk_messages, *small_messages)
    )
    assert (null_id_window, small_window) == (
        (timestamp_at(-60), 1, 0),
        (timestamp_at(0), 3, 2),
    )
    assert large_window == (timestamp_at(60), 60_000, pytest.approx(60_000, rel=0.03))
    after_resend = emitted(figures.distinct_people_per_hour, *bulk_messages[:30])
    assert after_resend == to_multiset([(timestamp_at(60), 90_000, large_window[2])])


def test_starting_stream_preserves_session_config(spark, emitted):
    original_conf = dict(spark.conf.getAll)
    emitted(figures.word_counts, message(0, b"a"))
    assert dict(spark.conf.getAll) == original_conf
