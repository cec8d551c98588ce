"""Benchmark contamination detection that tolerates word substitutions, insertions and deletions."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import merge_spans, concat_ranges, run_offsets, window_hashes
from millrace.llm.cgk import PADDING, WalkHash, substring_edit_distance
from millrace.llm.tasks import map_texts
from millrace.llm.texts import Words, text_digest, utf8_bytes
from millrace.operators.execution import materialize
from millrace.operators.joins import join_lookup

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_LEAKS_SCHEMA = "leaks array<struct<edit_distance: int, item_id: long>>"
_WINDOW_BATCH_SIZE = 512
_SLOTS_PER_PAIR = 4
_ITEM_BYTES = 64


@dataclass(frozen=True)
class LeakRule:
    """A document leaks an item if any span is within ``edit_percent`` percent word edits of it.

    Words are lowercased alphanumeric runs. Items longer than ``max_words`` are split into equal
    passages, and a match on any passage is a leak. Items shorter than ``min_words`` are skipped
    because they would match by chance. Exact matches are always found; ``recall`` is the detection
    rate for copies with the maximum allowed edits at random positions.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5
    max_words: int = 64

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(f"no search can meet {self}")

    def edits(self, length: int) -> int:
        return length * self.edit_percent // 100

    def passages(self, length: int) -> Iterator[tuple[int, int]]:
        """Split an item of ``length`` words into the word spans to search for."""
        count = math.ceil(length / self.max_words) if length >= self.min_words else 0
        return ((length * i // count, length * (i + 1) // count) for i in range(count))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``leaks`` column with each match's ``edit_distance`` and ``item_id``, closest first.

    Item-length windows are hashed by repeated CGK embedding and coordinate sampling. Each collision
    with an item is verified by exact edit distance, so there are no false positives.

    If ``benchmark`` fits in ``part_bytes``, its index is broadcast and no text is shuffled. Larger
    benchmarks are split into partitions of that size, with one pass over the documents for each.

    Null or empty documents have no leaks, and null or empty items are skipped. Items with the same
    id, including null, count as one. All rows and columns are preserved, except that an existing
    ``leaks`` column is overwritten.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), utf8_bytes("text").alias("text")
    )
    items = items.distinct()
    num_parts = (
        items.agg(F.sum(F.length("text") + _ITEM_BYTES)).first()[0] or 0
    ) // part_bytes + 1

    def build_leaks_column(part_id: int) -> Column:
        part_items = items.where(F.pmod(F.xxhash64("*"), F.lit(num_parts)) == part_id)
        index = ItemIndex(part_items.collect(), rule)
        return map_texts(
            lambda texts: {"leaks": index.leaks(texts)}, _LEAKS_SCHEMA, "text"
        )["leaks"]

    if num_parts == 1:
        return documents.withColumn("leaks", build_leaks_column(0))

    digest = text_digest("text").alias("digest")
    matches = []
    for part_id in range(num_parts):
        part_leaks = documents.select(
            digest, build_leaks_column(part_id).alias("leaks")
        )
        matches.append(materialize(part_leaks.select("digest", F.inline("leaks"))))
    leaks_by_digest = (
        reduce(DataFrame.union, matches)
        .groupBy("digest", "item_id")
        .agg(F.min("edit_distance").alias("edit_distance"))
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("edit_distance", "item_id"))).alias(
                "leaks"
            )
        )
    )
    rows = documents.select(digest, F.struct("*").alias("row"))
    joined = join_lookup(
        rows, materialize(leaks_by_digest), "digest", keep_unmatched=True
    )
    with_leaks = F.col("row").withField("leaks", F.coalesce("leaks", F.array()))
    return joined.select(with_leaks.alias("row")).select("row.*")


def _words(texts: list[bytes]) -> Words:
    lowercased = pc.utf8_lower(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    return Words(lowercased.view(pa.large_binary()).to_pylist(), _SEPARATORS)


class ItemIndex:
    """An LSH index over a bounded set of items, with one table per passage length in words."""

    def __init__(self, items: Iterable[tuple[int | None, bytes]], rule: LeakRule):
        items = list(items)
        words = _words([bytes(text) for _, text in items])
        self._rule = rule
        self._spelling = words.spelled_out()
        passages = [
            (item_id, offset + start, end - start)
            for (item_id, _), offset, count in zip(items, words.offsets, words.counts)
            for start, end in rule.passages(count)
        ]
        self._item_ids = [item_id for item_id, _, _ in passages]
        self._starts, lengths = (
            np.array([row[1:] for row in passages], np.int64).reshape(-1, 2).T
        )

        symbols = words.hashes()
        self._slot_shift = (
            64 - max(len(symbols) * _SLOTS_PER_PAIR, 1 << 16).bit_length()
        )
        self._lengths_with_pair = np.zeros(1 << (64 - self._slot_shift), np.uint64)
        bigram_slots = self._pair_slots(symbols)
        self._tables = {}
        for length in np.unique(lengths).tolist():
            passage_ids = np.flatnonzero(lengths == length).astype(np.int32)
            positions = self._starts[passage_ids, None] + np.arange(length)
            self._lengths_with_pair[bigram_slots[positions[:, :-1]]] |= _length_bitmask(
                length
            )
            hasher = WalkHash.for_recall(length, rule.edits(length), rule.recall)
            keys = hasher.keys(symbols[positions]).ravel()
            order = np.argsort(keys)
            self._tables[length] = (
                hasher,
                keys[order],
                passage_ids[order % len(passage_ids)],
            )

    def leaks(self, texts: list[bytes]) -> list[list[tuple[int, int | None]]]:
        """Return the (edit distance, item id) matches for each text, closest first."""
        words = _words(texts)
        symbols, word_buffer = words.hashes(), None
        masks = self._lengths_with_pair[self._pair_slots(symbols)]
        bigram_hits = np.flatnonzero(masks)
        masks = masks[bigram_hits]
        matches = [{} for _ in texts]
        for length in self._tables:
            starts = self._possible_starts(
                bigram_hits[masks & _length_bitmask(length) > 0], length, words
            )
            for row, passage, start, end in self._collisions(
                words, symbols, starts, length
            ):
                word_buffer = word_buffer or words.spelled_out()
                item = _slice_words(
                    self._spelling,
                    self._starts[passage],
                    self._starts[passage] + length,
                )
                distance = substring_edit_distance(
                    item, _slice_words(word_buffer, start, end)
                )
                if distance <= self._rule.edits(length):
                    item_id = self._item_ids[passage]
                    matches[row][item_id] = min(
                        distance, matches[row].get(item_id, distance)
                    )
        return [
            sorted(zip(leaks.values(), leaks), key=_nulls_first_key)
            for leaks in matches
        ]

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        return (window_hashes(symbols, 2) >> self._slot_shift).view(np.int64)

    def _possible_starts(
        self, bigram_hits: np.ndarray, length: int, words: Words
    ) -> np.ndarray:
        """Return candidate window starts, using a bigram count filter with no false negatives.

        An edit changes at most two bigrams, so a match's remaining bigrams must be in the index.
        """
        min_hits = length - 1 - 2 * self._rule.edits(length)
        if min_hits < 1:
            return np.arange(words.offsets[-1])
        earliest = np.maximum(bigram_hits[min_hits - 1 :] - (length - 2), 0)
        latest = bigram_hits[: len(earliest)]
        starts, ends = merge_spans(
            earliest[earliest <= latest], latest[earliest <= latest] + 1
        )
        return concat_ranges(starts, ends - starts)

    def _collisions(
        self, words: Words, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, passage index and word span to verify for LSH collisions."""
        hasher, item_keys, passages = self._tables[length]
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            windows = starts[offset : offset + _WINDOW_BATCH_SIZE]
            rows = np.searchsorted(words.offsets, windows, "right") - 1
            text_starts = words.offsets[rows]
            text_ends = words.offsets[rows + 1]
            positions = windows[:, None] + np.arange(length)
            content = symbols.take(positions, mode="clip")
            content[positions >= text_ends[:, None]] = PADDING
            # Deduplicate before embedding, since repetitive text has many identical windows.
            distinct, inverse = np.unique(
                content.view(f"V{8 * length}")[:, 0], return_inverse=True
            )
            keys = hasher.keys(distinct.view(np.uint64).reshape(-1, length))[
                :, inverse
            ].ravel()
            key_starts = np.searchsorted(item_keys, keys)
            counts = np.searchsorted(item_keys, keys, "right") - key_starts
            window_ids = np.repeat(np.arange(len(keys)) % len(windows), counts)
            pair_ids = (
                rows[window_ids] * len(self._starts)
                + passages[concat_ranges(key_starts, counts)]
            )
            # A colliding window may only partly overlap the match, so verify its context too.
            span_starts = np.maximum(windows - length, text_starts)
            span_ends = np.minimum(windows + 2 * length, text_ends)
            order = np.argsort(pair_ids)
            for start, end in pairwise(run_offsets(pair_ids[order])):
                colliding = window_ids[order[start:end]]
                for span in zip(
                    *merge_spans(span_starts[colliding], span_ends[colliding])
                ):
                    yield *divmod(pair_ids[order[start]], len(self._starts)), *span


def _length_bitmask(length: int) -> np.uint64:
    return np.uint64(1 << length % 64)


def _slice_words(
    word_buffer: tuple[bytes, np.ndarray], start: int, end: int
) -> list[bytes]:
    text, offsets = word_buffer
    return text[offsets[start] : offsets[end]].split()


def _nulls_first_key(leak: tuple[int, int | None]) -> tuple:
    distance, item_id = leak
    return distance, item_id is not None, item_id or 0
