"""Compare plan results on the sample tables with SQL or Python reference implementations."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import plans
from millrace.llm.bin_evolution import Island
from millrace.llm.tokens import get_vocabulary_path
from tests.llm import by_hand
from tests.support import assert_matches_sql, to_multiset, open_tables


@pytest.fixture(scope="module")
def tables(data_root):
    return open_tables(data_root / "sf0.001")


@pytest.fixture(scope="module")
def documents(tables):
    return tables.sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.fixture
def run(spark, data_root):
    return lambda plan: plan(spark, str(data_root / "sf0.001"))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_packing_preserves_tokens_and_is_no_worse_than_best_fit_decreasing(
    run, documents
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    pieces = run(plans.pack_documents).collect()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    tokens_by_doc = {doc_id: [*encode(text).ids, 2] for doc_id, text in documents}
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
    greedy = Island(
        np.array([piece.length for piece in pieces]), 1024, np.random.default_rng(0)
    )
    assert (
        by_hand.count_gapless_sequences(pieces, 1024) <= greedy.founders(1)[0].max() + 1
    )


def test_secret_spans(run, documents):
    def build_expected_row(doc_id, text):
        matches = by_hand.pattern_matches(text)
        spans = ",".join(":".join(map(str, match)) for match in matches)
        counts = map(
            [kind for kind, _, _ in matches].count, ("assign", "access", "hex")
        )
        return doc_id, *counts, sha256(spans.encode()), spans, 0

    assert to_multiset(run(plans.scan_secrets)) == to_multiset(
        build_expected_row(*row) for row in documents
    )


def test_near_duplicate_groups(run, documents):
    assert to_multiset(run(plans.near_duplicate_groups)) == to_multiset(
        by_hand.near_duplicate_groups(documents, 4)
    )


def test_flags_verbatim_benchmark_leaks_with_few_extra_matches(run, tables):
    verbatim_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    verbatim = to_multiset(tables.sql(verbatim_sql).fetchall())
    flagged = to_multiset(
        run(plans.benchmark_leaks).where("contaminated").select("doc_id")
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.5 * len(verbatim)


def test_archived_pages(run, tables):
    assert_matches_sql(run(plans.archive_pages), tables, plans.ARCHIVED_PAGES_SQL)


def test_quality_statistics(run, documents):
    expected = to_multiset(
        (doc_id, *by_hand.text_statistics(text)) for doc_id, text in documents
    )
    assert to_multiset(run(plans.document_quality).drop("kept", "score")) == expected


def test_shards(run, tables, documents):
    sharded = run(plans.shard_documents)
    slots = sharded.select("doc_id", "size", "shard", "slot")
    assert_matches_sql(slots, tables, plans.SHARD_SLOTS_SQL)
    expected = to_multiset(
        (doc_id, zlib.crc32(text.encode()), "bytes", None) for doc_id, text in documents
    )
    assert to_multiset(sharded.drop("size", "shard", "slot")) == expected


def test_repeated_windows(run, documents):
    deduplicated = by_hand.remove_duplicate_windows(documents, 50)
    expected = to_multiset(
        (*counts, sha256(remaining_text.encode()))
        for *counts, remaining_text in deduplicated
    )
    assert to_multiset(run(plans.cut_repeated_windows)) == expected


def test_repeated_bytes(run, documents):
    deduplicated = by_hand.cut_bytes(documents, 400)
    expected = to_multiset(
        (*counts, sha256(remaining_bytes)) for *counts, remaining_bytes in deduplicated
    )
    assert to_multiset(run(plans.cut_repeated_bytes).drop("n_spans")) == expected
