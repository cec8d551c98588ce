import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.quality import (
    QualityThresholds,
    assess_quality,
    fit_log_ratios,
    filter_trusted_documents,
)
from millrace.sources.files import read_table
from tests.llm import by_hand
from tests.llm.corpora import edge_case_documents, create_documents_df, generate_text
from tests.support import to_multiset, table, values


def test_edge_case_statistics_and_decisions_with_empty_trusted_corpus(spark):
    texts = [
        generate_text(number, 45 + number, vocabulary=2 + number)
        for number in range(12)
    ]
    texts += [
        "a <b>\n \na <b>\n \na <b>\r\n#|",
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    documents = create_documents_df(spark, rows)
    scored_df = assess_quality(documents, fit_log_ratios(documents.limit(0), documents))
    statistics = [(doc_id, *by_hand.text_statistics(text)) for doc_id, text in rows]
    expected = [(*counts, failed, not failed, 0.0) for *counts, failed in statistics]
    assert to_multiset(scored_df.select("doc_id", "quality.*")) == to_multiset(expected)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = create_documents_df(spark, [(1, "good text"), (2, "bad text")])
    log_ratios = fit_log_ratios(raw_df.where("doc_id = 1"), raw_df, prior_count=1)
    scored_df = assess_quality(
        raw_df, log_ratios, QualityThresholds(min_score=0, min_words=1)
    ).sort("doc_id")
    assert scored_df.select("quality.score", "quality.kept").collect() == [
        (pytest.approx(2 * np.log(2 / 1.5) / 3), True),
        (pytest.approx(2 * np.log(1 / 1.5) / 3), False),
    ]


def test_decisions_agree_with_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    log_ratios = fit_log_ratios(
        filter_trusted_documents(documents, labels.where(~is_held_out)), documents
    )
    scored_df = assess_quality(documents, log_ratios).select("doc_id", "quality.*")
    decisions = scored_df.where("NOT base_failed")
    confusion_matrix = to_multiset(
        decisions.join(labels.where(is_held_out), "doc_id").select("quality", "kept")
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_trusted_document_is_returned_once_despite_duplicate_or_conflicting_labels(
    spark, no_broadcast
):
    rows = [
        (1, 1, None),
        (1, 1, None),
        (1, 0, 0),
        (2, None, 0),
        (2, 1, 1),
        (None, 1, 0),
    ]
    labels = table(spark, "doc_id long, quality int, toxic int", rows)
    documents = create_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    assert values(filter_trusted_documents(documents, labels)) == [1]


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert assess_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []
