"""Exact substring deduplication using distributed sparse suffix arrays.

A window is a substring of the minimum match length. Its anchor is the start of its minimizer (the
n-gram with the smallest hash), so equal windows have the same minimizer at the same offset, and
adjacent windows usually share an anchor. Only the suffixes at anchors are sorted, once forward and
once backward. Two windows are equal if and only if the text around their anchors matches far enough
in both directions, as given by the longest common prefix (LCP) arrays of the two suffix arrays.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    merge_spans,
    mix,
    count_occurrences,
    sizes_to_offsets,
    run_offsets,
    window_hashes,
)
from millrace.llm.blocks import BLOCK_BYTES, Block, partition_into_blocks
from millrace.llm.count_min import CountMin
from millrace.llm.suffix_sort import Suffixes
from millrace.llm.tasks import Columns, map_groups

_SCAN_BYTES = 1 << 15
_POSITION_MASK = (1 << 24) - 1

_SPAN_SCHEMA = "block long, start long, end long"
_SPAN_OR_SEGMENT_SCHEMA = (
    f"bucket int, {_SPAN_SCHEMA}, gram long, lead int, is_split boolean, text binary"
)
_SPAN_OR_WINDOWS_SCHEMA = f"bucket int, {_SPAN_SCHEMA}, windows binary"
_WINDOW_DTYPE = np.dtype([("digest", "S16"), ("block", "<i4"), ("start", "<i8")])
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 400,
    group_size: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document; a match never crosses
    a document boundary. Suffixes are bucketed by prefix, and those whose prefix is unique according
    to a count-min sketch are not shuffled. If more than ``group_size`` suffixes share a prefix, they
    are sorted in salted subgroups, whose distinct windows are then matched by 128-bit BLAKE2 digest.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal
    spans of UTF-8 bytes) and ``kept`` (the remaining bytes, which may contain partial characters).
    Null text is treated as empty. IDs do not affect matching, so duplicate rows count as repeats of
    each other. Other columns are ignored.
    """
    if not 0 < min_length < _POSITION_MASK - _SCAN_BYTES:
        raise ValueError(f"cannot look for repeats of {min_length} bytes")
    blocks = partition_into_blocks(documents, block_bytes)
    finder = _RepeatedSpanFinder(min_length, group_size, buckets=2 * blocks.count)
    sketch = CountMin.sized(2 * blocks.total_bytes // finder.grams_per_window)
    counters = sketch.count(blocks, lambda block: finder.anchors(block)[0])
    segments = blocks.apply_with(
        counters, partial(finder.stretches, sketch), _SPAN_OR_SEGMENT_SCHEMA
    )
    matches = map_groups(
        segments, ["bucket"], finder.sort_bucket, _SPAN_OR_WINDOWS_SCHEMA
    )
    spans = map_groups(matches, ["bucket"], finder.match_parts, _SPAN_SCHEMA)
    return blocks.apply_with(spans, finder.cut, _RESULT_SCHEMA)


def _concat_texts(block: Block) -> tuple[bytes, np.ndarray]:
    """Concatenate a block's distinct texts and return the buffer and each row's offset.

    Spans index into this buffer. A separator byte after each text prevents spans from different
    rows from merging.
    """
    texts = block.originals()
    return b"\0".join([*texts, b""]), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _concat_tables(*tables: pa.Table | Columns) -> pa.Table:
    """Union tables by column name, filling missing columns with nulls."""
    return pa.concat_tables(map(pa.table, tables), promote_options="permissive")


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    """Stages of the duplicate search, in order. Each passes through the spans found earlier."""

    length: int
    group_size: int
    buckets: int

    @property
    def gram_length(self) -> int:
        return max(self.length // 3, 1)

    @property
    def grams_per_window(self) -> int:
        return self.length - self.gram_length + 1

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimizer hash and (start, anchor, end) per run of windows sharing an anchor."""
        text, offsets = _concat_texts(block)
        sizes = np.diff(offsets)
        window_counts = np.maximum(sizes - self.length, 0)
        mask_pattern = np.tile([False, True], len(sizes))
        crosses_boundary = np.repeat(
            mask_pattern,
            np.column_stack([window_counts, sizes - window_counts]).ravel(),
        )
        minimizers = [np.empty(0, np.uint64)]
        positions = [np.empty((0, 3), np.int64)]
        for chunk_start in range(0, len(text) - self.length, _SCAN_BYTES):
            data = np.frombuffer(
                text[chunk_start : chunk_start + _SCAN_BYTES + self.length - 1],
                np.uint8,
            )
            hashes = window_hashes(data, self.gram_length)
            rank_keys = hashes.view(np.int64) & ~_POSITION_MASK | np.arange(len(hashes))
            window_anchors = (
                _sliding_minima(rank_keys, self.grams_per_window) & _POSITION_MASK
            )
            window_anchors[
                crosses_boundary[chunk_start : chunk_start + len(window_anchors)]
            ] = -1
            runs = run_offsets(window_anchors)
            chunk_positions = np.column_stack(
                [runs[:-1], window_anchors[runs[:-1]], runs[1:] + self.length - 1]
            )
            chunk_positions = chunk_positions[chunk_positions[:, 1] >= 0]
            minimizers.append(hashes[chunk_positions[:, 1]])
            positions.append(chunk_positions + chunk_start)
        return np.concatenate(minimizers), np.concatenate(positions)

    def stretches(self, sketch: CountMin, block: Block, counters: pa.Table) -> Columns:
        """Extract the text segment around each anchor whose minimizer may be repeated.

        Identical segments within the block are deduplicated before the shuffle, and all their
        occurrences are emitted directly as repeated spans.
        """
        text, _ = _concat_texts(block)
        minimizers, positions = self.anchors(block)
        counts = sketch.estimate(minimizers, counters)
        minimizers, (starts, anchors, ends) = (
            minimizers[counts > 1],
            positions[counts > 1].T,
        )
        num_salts = -(-counts[counts > 1] // self.group_size)

        first_index_by_text: dict[bytes, int] = {}
        spans = enumerate(zip(starts, ends))
        first_indices = (
            first_index_by_text.setdefault(text[start:end], index)
            for index, (start, end) in spans
        )
        is_duplicate = count_occurrences(np.fromiter(first_indices, np.int64))[0] > 1
        duplicate_starts, duplicate_ends = merge_spans(
            starts[is_duplicate], ends[is_duplicate]
        )

        distinct_indices = np.fromiter(first_index_by_text.values(), np.int64)
        salts = mix(starts[distinct_indices] + (block.number << 32)) % num_salts[
            distinct_indices
        ].astype(np.uint64)
        segments = {
            "bucket": (mix(minimizers[distinct_indices] + salts) % self.buckets).astype(
                np.int64
            ),
            "start": starts[distinct_indices],
            "end": ends[distinct_indices],
            "gram": minimizers[distinct_indices].view(np.int64),
            "lead": (anchors - starts)[distinct_indices],
            "is_split": num_salts[distinct_indices] > 1,
            "text": pa.array(list(first_index_by_text), pa.binary()),
        }
        span_buckets = np.full(len(duplicate_starts), block.number)
        rows = _concat_tables(
            segments,
            {"bucket": span_buckets, "start": duplicate_starts, "end": duplicate_ends},
        )
        return rows.append_column("block", pa.repeat(block.number, len(rows)))

    def sort_bucket(self, rows: pa.Table) -> Columns:
        """Sort a bucket's suffixes to find the span covered by repeated windows in each segment.

        Every window of a segment contains its anchor, so they form a single span. For salted
        groups, each distinct window is also emitted once for matching against the other subgroups.
        """
        known_spans = rows.filter(rows["text"].is_null()).select(
            ["bucket", "block", "start", "end"]
        )
        segments = rows.filter(rows["text"].is_valid()).sort_by("gram")
        texts = segments["text"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = sizes_to_offsets(list(map(len, texts)))
        leads = segments["lead"].to_numpy().astype(np.int64)
        anchors = offsets[:-1] + leads
        tails = np.diff(offsets) - leads
        group_sizes = np.diff(run_offsets(segments["gram"].to_numpy()))
        forward_order, forward_lcp = Suffixes(data, anchors, tails).sort(group_sizes)
        backward_order, backward_lcp = Suffixes(
            data[::-1], len(data) - anchors, leads
        ).sort(group_sizes)

        is_split = segments["is_split"].to_numpy()
        class_ids = np.empty(len(texts), np.int64)
        left_extents = np.zeros_like(class_ids)
        right_extents = np.zeros_like(class_ids)
        rows_by_lead: list[np.ndarray] = []
        # A window has ``lead`` bytes before its anchor and ``tail`` bytes starting at it. Equal
        # windows fall in the same LCP interval in both suffix arrays.
        for lead in range(leads.max(initial=-1) + 1):
            tail = self.length - lead
            class_ids[forward_order] = np.cumsum(forward_lcp < tail) << 32
            class_ids[backward_order] += np.cumsum(backward_lcp < lead)
            counts, distinct_indices = count_occurrences(class_ids)
            left_extents[counts > 1] = lead
            right_extents[(counts > 1) & (right_extents == 0)] = tail
            rows_by_lead.append(
                distinct_indices[
                    (is_split & (leads >= lead) & (tails >= tail))[distinct_indices]
                ]
            )

        anchor_offsets = segments["start"].to_numpy() + leads
        new_spans = segments.select(["bucket", "block"]).append_column(
            "start", [anchor_offsets - left_extents]
        )
        new_spans = new_spans.append_column("end", [anchor_offsets + right_extents])
        windows = self._digested(segments, texts, rows_by_lead)
        return _concat_tables(windows, known_spans, new_spans.filter(right_extents > 0))

    def _digested(
        self, segments: pa.Table, texts: list[bytes], rows_by_lead: list[np.ndarray]
    ) -> Columns:
        """Hash the selected windows and pack them into one row per digest bucket.

        ``rows_by_lead[lead]`` lists the segments whose window starts ``lead`` bytes before the anchor.
        """
        rows = np.concatenate([np.empty(0, np.int64), *rows_by_lead])
        leads = np.repeat(np.arange(len(rows_by_lead)), list(map(len, rows_by_lead)))
        window_offsets = segments["lead"].to_numpy()[rows] - leads
        windows = np.empty(len(rows), _WINDOW_DTYPE)
        windows["block"] = segments["block"].to_numpy()[rows]
        windows["start"] = segments["start"].to_numpy()[rows] + window_offsets
        window_texts = (
            texts[row][offset : offset + self.length]
            for row, offset in zip(rows, window_offsets)
        )
        digests = np.fromiter(
            (blake2b(text, digest_size=16).digest() for text in window_texts), "S16"
        )
        windows["digest"] = digests
        buckets = digests.view(np.int64)[::2] % self.buckets
        order = np.argsort(buckets)
        runs = run_offsets(buckets[order])
        packed = [windows[order[start:end]].tobytes() for start, end in pairwise(runs)]
        return {
            "bucket": buckets[order[runs[:-1]]],
            "windows": pa.array(packed, pa.binary()),
        }

    def match_parts(self, rows: pa.Table) -> Columns:
        """Add spans for windows that occur in more than one subgroup of a salted group."""
        known_spans = rows.filter(rows["windows"].is_null()).select(
            ["block", "start", "end"]
        )
        windows = np.frombuffer(
            b"".join(rows["windows"].drop_null().to_pylist()), _WINDOW_DTYPE
        )
        windows = windows[count_occurrences(windows["digest"])[0] > 1]
        blocks = windows["block"].copy()
        starts = windows["start"].copy()
        return _concat_tables(
            known_spans, {"block": blocks, "start": starts, "end": starts + self.length}
        )

    def cut(self, block: Block, spans: pa.Table) -> Columns:
        _, offsets = _concat_texts(block)
        merged_spans = np.column_stack(
            merge_spans(spans["start"].to_numpy(), spans["end"].to_numpy())
        )
        span_offsets = np.searchsorted(merged_spans[:, 0], offsets)
        removed_spans, kept_texts = [], []
        for row, (text, num_copies) in enumerate(
            zip(block.texts, block.rows["copies"].to_pylist())
        ):
            bounds = (
                (merged_spans[span_offsets[row] : span_offsets[row + 1]] - offsets[row])
                .ravel()
                .tolist()
            )
            if num_copies > 1 and len(text) >= self.length:
                bounds = [0, len(text)]
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            kept_spans = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
            kept_texts.append(b"".join(text[start:end] for start, end in kept_spans))
        return {
            "doc_id": block.rows["doc_id"],
            "n_bytes": list(map(len, block.texts)),
            "n_removed": [
                len(text) - len(kept_text)
                for text, kept_text in zip(block.texts, kept_texts)
            ],
            "removed": removed_spans,
            "kept": kept_texts,
        }
