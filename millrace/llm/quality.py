"""Document quality scoring by n-gram likelihood ratio between trusted text and the raw corpus.

The two models are multinomials over hashed unigrams and bigrams, as in Xie et al. (2023), "Data
Selection for Language Models via Importance Resampling". A score threshold replaces resampling.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    count_occurrences,
    odd_multipliers,
    sizes_to_offsets,
    segment_ids,
    window_hashes,
)
from millrace.llm.tasks import Columns, map_batches, map_texts, iter_text_batches
from millrace.llm.texts import WHITE_SPACE, Words, utf8_bytes
from millrace.operators.joins import fits_broadcast

_PUNCTUATION = string.punctuation.encode()
_ALL_BUT_PUNCTUATION = bytes(range(256)).translate(None, _PUNCTUATION)
_SPACE_OR_CONTINUATION = WHITE_SPACE + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 3

_COUNT_SCHEMA = "bucket long, count long"
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    A score of 0 means the document is equally likely under both models. Most of a corpus resembles
    the trusted text, so typical documents score around 0 and ``min_score`` is set below that.
    """

    min_score: float = -0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with a row in ``labels`` where ``quality`` is 1 and ``toxic`` is not 1."""
    trusted_ids = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return documents.join(
        F.broadcast(trusted_ids) if fits_broadcast(trusted_ids) else trusted_ids,
        "doc_id",
        "semi",
    )


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    bucket_bits: int = 16,
    prior_count: float = 10.0,
) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each n-gram hash bucket.

    Both DataFrames are counted in full. Each bucket is smoothed with ``prior_count`` trusted
    n-grams and a proportional number of raw ones, so sparse buckets score close to 0. If either
    input has no n-grams, all buckets score 0.
    """
    trusted_counts = _count_ngrams(trusted_df, bucket_bits)
    raw_counts = _count_ngrams(raw_df, bucket_bits)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(1 << bucket_bits)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + prior_count) / (expected_counts + prior_count))


def assess_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add a ``quality`` struct column whose ``score`` is the mean log ratio of the text's n-grams.

    The struct also contains ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters from ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed`` flags texts that
    are too short or too repetitive; the rest are ``kept`` if their score meets the threshold.

    Scoring is deterministic and needs no shuffle, so identical texts get identical results. Null
    text is treated as empty: it scores 0 and fails. An existing ``quality`` column is replaced and
    all other columns are preserved.
    """
    assess = partial(_assess_batch, log_ratios, thresholds)
    return documents.withColumn("quality", map_texts(assess, _QUALITY_SCHEMA, "text"))


def _hash_ngrams(
    texts: list[bytes], bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hash buckets, n-gram count per text) for n-grams of words and of punctuation runs."""
    for separators in (WHITE_SPACE + _PUNCTUATION, _ALL_BUT_PUNCTUATION):
        tokens = Words(texts, separators)
        hashes = tokens.hashes()
        for width in (1, 2):
            ngram_hashes = window_hashes(hashes, width)[tokens.window_starts(width)]
            yield (ngram_hashes >> (64 - bucket_bits)).view(
                np.int64
            ), tokens.windows_per_text(width)


def _count_ngrams(documents: DataFrame, bucket_bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch[0]):
                for buckets, _ in _hash_ngrams(texts, bucket_bits):
                    counts += np.bincount(buckets, minlength=len(counts))
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        documents.select(utf8_bytes("text")), count_partition, _COUNT_SCHEMA
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(1 << bucket_bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _assess_batch(
    log_ratios: np.ndarray, thresholds: QualityThresholds, texts: list[bytes]
) -> Columns:
    log_ratio_sums = np.zeros(len(texts))
    ngram_counts = np.zeros(len(texts))
    for buckets, ngrams_per_text in _hash_ngrams(
        texts, len(log_ratios).bit_length() - 1
    ):
        log_ratio_sums += np.bincount(
            segment_ids(ngrams_per_text), log_ratios[buckets], len(texts)
        )
        ngram_counts += ngrams_per_text
    score = log_ratio_sums / np.maximum(ngram_counts, 1)

    words = Words(texts)
    repeat_word_counts = _count_repeat_words(words)
    is_repetitive = (
        100 * repeat_word_counts > thresholds.max_repeat_percent * words.counts
    )
    base_failed = (words.counts < thresholds.min_words) | is_repetitive
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _SPACE_OR_CONTINUATION)) for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": repeat_word_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= thresholds.min_score),
        "score": score,
    }


def _count_repeat_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WORDS)
    windows_per_text = words.windows_per_text(_REPEAT_WORDS)
    text_salts = np.repeat(odd_multipliers(len(windows_per_text)), windows_per_text)
    counts, _ = count_occurrences(
        window_hashes(words.hashes(), _REPEAT_WORDS)[starts] + text_salts
    )
    is_covered = np.zeros(words.offsets[-1], bool)
    is_covered[starts[counts > 1, None] + np.arange(_REPEAT_WORDS)] = True
    return np.diff(sizes_to_offsets(is_covered)[words.offsets])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
