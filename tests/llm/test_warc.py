import gzip
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from millrace.llm import warc
from millrace.llm.warc_records import Capture, decode, encode, payload_digest
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import EDGE_CASE_TEXTS, to_multiset, table


def create_pages_df(spark, rows):
    pages = table(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(pages.repartition(3))


def test_edge_case_pages_round_trip(spark, tmp_path, tiny_slices, no_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        "about:blank",
        "%20",
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(1, 100_000),
        None,
    ]
    rows = [(page_id, text and text[:99], text) for page_id, text in enumerate(texts)]
    rows += [
        (page_id, f"http://a.example/{page_id}", "copy") for page_id in range(100, 160)
    ]
    rows += [
        (159, "twice", "copy"),
        (None, "no id", "copy"),
        (None, None, "x"),
        (None, None, "x"),
    ]
    output_dir = str(tmp_path / "a folder")
    index = warc.write_archives(
        create_pages_df(spark, rows), output_dir, archive_bytes=4_000
    )
    expected = [(page_id, url, html or "") for page_id, url, html in rows]
    assert to_multiset(warc.read_pages(index, output_dir)) == to_multiset(expected)
    records = warc.read_records(index, output_dir, range_bytes=1_500)
    assert to_multiset(records.select("page_id", "url")) == to_multiset(
        row[:2] for row in rows
    )
    assert index.select("archive").distinct().count() > 3


def test_deduplication_stores_payload_on_max_id_and_skips_small_payloads(
    spark, tmp_path
):
    rows = [
        *((page_id, "u", "é long") for page_id in (1, 3, None)),
        (4, "u", "s"),
        (5, "u", "s"),
    ]
    index = warc.write_archives(
        create_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=2
    )
    records = warc.read_records(index, str(tmp_path))
    assert to_multiset(
        records.drop("url", "payload_digest", "response_id")
    ) == to_multiset(
        [
            (1, "revisit", 3, 7, None),
            (None, "revisit", 3, 7, None),
            (3, "response", None, 7, "é long".encode()),
            (4, "response", None, 1, b"s"),
            (5, "response", None, 1, b"s"),
        ]
    )
    with pytest.raises(AnalysisException):
        warc.write_archives(create_pages_df(spark, rows), str(tmp_path))


def test_read_ignores_corruption_in_unselected_records(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, 50))
        for page_id in range(30)
    ]
    capture_time = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
    index = warc.write_archives(
        create_pages_df(spark, rows).coalesce(1), str(tmp_path), capture_time
    )
    (archive,) = (tmp_path / "archives").iterdir()
    data = bytearray(archive.read_bytes())
    assert gzip.decompress(data).count(b"\r\nWARC-Date: 2024-03-04T12:00:00Z\r\n") == 30
    # Deliberately corrupt the unselected records by zeroing their bytes.
    for entry in index.where("page_id % 7 > 0").collect():
        data[entry.offset : entry.offset + entry.length] = bytes(entry.length)
    archive.write_bytes(data)
    assert to_multiset(
        warc.read_pages(index.where("page_id % 7 = 0"), str(tmp_path))
    ) == to_multiset(rows[::7])


def test_coalesces_nearby_byte_ranges_up_to_size_limit():
    entries = [(0, 10), (10, 10), (25, 10), (35, 10), (60, 100), (160, 1)]
    assert list(warc.coalesce_byte_ranges(entries, max_gap=5, range_bytes=40)) == [
        entries[:3],
        *([entry] for entry in entries[3:]),
    ]


def test_decode_rejects_corrupt_records():
    capture = Capture(1, "u", "response", None, 3, payload_digest(b"abc"), b"abc")
    member = encode(capture, "<a>", "<a>", "2024-03-04T12:00:00Z", 1)
    assert decode(member) == capture
    for corrupted in (
        member[:-5],
        gzip.compress(gzip.decompress(member).replace(b"abc", b"abd")),
    ):
        with pytest.raises(ValueError):
            decode(corrupted)


def test_empty_input(spark, tmp_path):
    index = warc.write_archives(create_pages_df(spark, []), str(tmp_path))
    assert warc.read_records(index, str(tmp_path)).collect() == []
