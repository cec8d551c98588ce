import itertools
import random
from datetime import timedelta

import pytest

from millrace.jobs import messages
from millrace.schemas import PERSON_SCHEMA
from tests import by_hand
from tests.payloads import EDGE_CASE_PAYLOADS, random_payloads
from tests.support import timestamp_at, to_multiset, message, create_messages_df


def expected_rejection_reason(payload: str) -> str | None:
    records = by_hand.parse_json_objects(payload, nulls=True)
    if not records:
        return "no_people"
    integer_fields = ("id", "dob_year", "dob_month", "salary")
    field_values = [
        (record or {}).get(name) for record in records for name in integer_fields
    ]
    if any(
        value is not None and by_hand.integer(value) is None for value in field_values
    ):
        return "bad_field"
    return "empty_person" if (None,) * 6 in map(by_hand.fields, records) else None


def test_quarantines_invalid_messages_with_raw_payload_and_first_reason(
    spark, tmp_path
):
    payloads = [
        b"\xff\xfe",
        *(text.encode() for text in [*EDGE_CASE_PAYLOADS, *random_payloads(2000)]),
    ]
    messages_df = create_messages_df(
        spark, itertools.starmap(message, enumerate([None, *payloads]))
    )
    messages.quarantine_bad(messages_df, f"{tmp_path}/bad")

    expected = [(None, "null_value", 0)]
    for payload in payloads:
        text = payload.decode(errors="replace")
        if reason := expected_rejection_reason(text):
            expected.append((payload, reason, len(by_hand.parse_people(text))))
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    assert to_multiset(
        quarantined_df.select("msg_value", "reason", "people")
    ) == to_multiset(expected)


def test_finds_offset_gaps_within_and_between_blocks(spark):
    partition_offsets = [
        [5],
        [0, 63],
        list(range(-70, 200)),
        sorted(random.Random(0).sample(range(2**20 - 500, 2**20 + 500), 400)),
        [-3, 0, 1, 4, 2**20 - 2, 2**20 + 1, 2**42 - 1, 2**42, 2**62],
    ]
    input_messages = [
        message(offset, None, partition=partition_id)
        for partition_id, offsets in enumerate(partition_offsets)
        for offset in offsets
    ]
    expected = []
    for partition_id, offsets in enumerate(partition_offsets):
        gaps = [b - a - 1 for a, b in itertools.pairwise(offsets) if b - a > 1]
        offset_stats = len(offsets), offsets[0], offsets[-1]
        expected.append(
            (
                "people",
                partition_id,
                *offset_stats,
                len(gaps),
                sum(gaps),
                max(gaps, default=0),
            )
        )
    assert to_multiset(
        messages.audit_offsets(create_messages_df(spark, reversed(input_messages)))
    ) == to_multiset(expected)


@pytest.mark.usefixtures("tiny_slices")
def test_lateness_is_measured_against_messages_received_strictly_earlier(spark):
    rng = random.Random(0)
    rows = []
    for offset in range(600):
        received_at = rng.choice([20, rng.randrange(60)])
        sent_at = received_at + rng.randint(-15, 15)
        rows.append(
            (
                rng.choice("aaab"),
                offset,
                timestamp_at(sent_at),
                timestamp_at(received_at),
            )
        )

    expected = []
    for topic, offset, ts, received_at in rows:
        max_prior_ts = max(
            (r[2] for r in rows if r[0] == topic and r[3] < received_at), default=ts
        )
        if max_prior_ts - ts > timedelta(minutes=10):
            lateness_micros = (max_prior_ts - ts) // timedelta(microseconds=1)
            expected.append((topic, 0, offset, ts, max_prior_ts, lateness_micros))
    input_messages = [
        message(offset, None, ts, received_at, topic=topic)
        for topic, offset, ts, received_at in rows
    ]
    assert to_multiset(
        messages.find_late_messages(create_messages_df(spark, input_messages))
    ) == to_multiset(expected)


def test_schema_drift_reports_new_fields_and_types(spark):
    input_messages = [
        message(0, {"id": 1, "ID": None}, timestamp_at(0)),
        message(1, [{"id": "1"}, None, {"id": 2}], timestamp_at(5)),
        message(2, b'{"id": {"cut"', timestamp_at(9)),
    ]
    assert to_multiset(
        messages.detect_schema_drift(
            create_messages_df(spark, input_messages), PERSON_SCHEMA
        )
    ) == to_multiset(
        [
            ("id", "integer", 2, timestamp_at(0), timestamp_at(5), True),
            ("id", "string", 1, timestamp_at(5), timestamp_at(5), True),
            ("ID", "null", 1, timestamp_at(0), timestamp_at(0), False),
        ]
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    payloads = [b'{"id":1,"id":2}', b'{"id":"x","id":2}']
    payloads.append(b'{"id":"7","extra":{"a":1,"a":2},"n":"true"}')
    messages_df = create_messages_df(
        spark, [message(offset, payload) for offset, payload in enumerate(payloads)]
    )
    assert to_multiset(
        messages.detect_schema_drift(messages_df, PERSON_SCHEMA).select(
            "field", "json_type", "records"
        )
    ) == to_multiset(
        [
            ("id", "integer", 2),
            ("id", "string", 1),
            ("extra", "object", 1),
            ("n", "string", 1),
        ]
    )


def test_partition_load_breaks_hot_key_ties_by_smallest_key(spark):
    keys = [None, None, None, b"b", b"b", b"a", b"a"]
    input_messages = [
        message(offset, b"xy", key=key) for offset, key in enumerate(keys)
    ]
    input_messages.append(message(0, None, partition=1))
    assert to_multiset(
        messages.summarize_partition_load(create_messages_df(spark, input_messages))
    ) == to_multiset(
        [("people", 0, 7, 14, "a", 2, 0.875), ("people", 1, 1, 0, None, None, 0.125)]
    )


def test_message_exactly_at_lateness_threshold_is_not_late(spark):
    input_messages = [
        message(n, None, timestamp_at(ts), received_at=timestamp_at(n))
        for n, ts in enumerate([60, 55, 50, 49])
    ]
    assert to_multiset(
        messages.count_late_by_threshold(
            create_messages_df(spark, input_messages), minutes=[1, 10, 11]
        )
    ) == to_multiset(
        [
            ("people", 4, 1, 3, 0.75),
            ("people", 4, 10, 1, 0.25),
            ("people", 4, 11, 0, 0.0),
        ]
    )


def test_decoding_keys_and_payloads_distinguishes_null_from_empty(spark):
    input_messages = [message(0, "é".encode() + b"\xff", key=b""), message(1, None)]
    assert to_multiset(
        messages.decode_messages(create_messages_df(spark, input_messages), "offset_no")
    ) == to_multiset([(0, "", "é\ufffd"), (1, None, None)])
