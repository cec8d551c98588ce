"""Cross-document passage deduplication, using a count-min sketch to find candidate repeats."""

from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import merge_spans, segment_ids, run_offsets, window_hashes
from millrace.llm.blocks import BLOCK_BYTES, Block, partition_into_blocks
from millrace.llm.count_min import CountMin
from millrace.llm.tasks import Columns
from millrace.llm.texts import Words

_TYPICAL_WORD_BYTES = 6
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_CANDIDATE_SCHEMA = (
    "digest binary, block long, place long, first_id long, is_shared boolean"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_windows(
    documents: DataFrame, width: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs under a smaller ``doc_id``.

    The first pass builds a count-min sketch of all windows. The second groups only the candidate
    repeats from the merged sketch by a 128-bit BLAKE2 digest of their words, to find the first
    document containing each. The sketch never underestimates, so no repeat is missed. Each block
    emits a distinct window only once. The third pass removes the spans; matching is always based on
    the original input.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (spans of
    word indices) and ``kept_text`` (the remaining words joined by single spaces). Words are split on
    ASCII whitespace, and null text is treated as empty. Rows with the same ID are not deduplicated
    against each other, and null IDs sort last. Other columns are ignored.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = partition_into_blocks(documents, block_bytes)
    sketch = CountMin.sized(blocks.total_bytes // _TYPICAL_WORD_BYTES)
    counters = sketch.count(blocks, lambda block: _Windows(block, width).hashes)
    repeats = (
        blocks.apply_with(
            counters, partial(_find_candidate_windows, sketch, width), _CANDIDATE_SCHEMA
        )
        .withColumn("owner", F.min("first_id").over(Window.partitionBy("digest")))
        .where(F.col("is_shared") | (F.col("owner") < F.col("first_id")))
        .select("block", "place", "owner")
    )
    return blocks.apply_with(repeats, partial(_remove_spans, width), _RESULT_SCHEMA)


class _Windows:
    """Sliding word windows over a block's distinct texts. The ``place`` column indexes these arrays."""

    def __init__(self, block: Block, width: int):
        self._width = width
        self._words = Words(block.originals())
        self._starts = self._words.window_starts(width)
        self.hashes = window_hashes(self._words.hashes(), width)[self._starts]
        self.rows = segment_ids(self._words.windows_per_text(width))
        self.ids = _ids_nulls_last(block, "doc_id")[self.rows]

    def digests(self, indices: np.ndarray) -> pa.Array:
        text, offsets = self._words.spelled_out()
        starts = self._starts[indices]
        spans = zip(offsets[starts].tolist(), offsets[starts + self._width].tolist())
        digests = [
            blake2b(text[start:end], digest_size=16).digest() for start, end in spans
        ]
        return pa.array(digests, pa.binary())

    def spans_by_row(self, indices: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Return merged, row-relative word spans for the windows at the ascending ``indices``."""
        rows = self.rows[indices]
        starts = self._starts[indices] - self._words.offsets[rows]
        runs = run_offsets(rows)
        return {
            rows[first]: list(
                zip(*merge_spans(starts[first:end], starts[first:end] + self._width))
            )
            for first, end in pairwise(runs)
        }


def _ids_nulls_last(block: Block, id_column: str) -> np.ndarray:
    return block.rows[id_column].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _find_candidate_windows(
    sketch: CountMin, width: int, block: Block, counters: pa.Table
) -> Columns:
    windows = _Windows(block, width)
    indices = np.flatnonzero(sketch.estimate(windows.hashes, counters) > 1)
    candidates = (
        pa.table(
            {
                "digest": windows.digests(indices),
                "place": indices,
                "id": windows.ids[indices],
            }
        )
        .group_by("digest", use_threads=False)
        .aggregate([("place", "min"), ("id", "min"), ("id", "max")])
    )
    return {
        "digest": candidates["digest"],
        "block": np.full(len(candidates), block.number),
        "place": candidates["place_min"],
        "first_id": candidates["id_min"],
        "is_shared": pc.less(candidates["id_min"], candidates["id_max"]),
    }


def _remove_spans(width: int, block: Block, repeats: pa.Table) -> Columns:
    windows = _Windows(block, width)
    repeat_indices = repeats["place"].to_numpy()
    is_hash_match = pc.is_in(windows.hashes, pa.array(windows.hashes[repeat_indices]))
    candidate_indices = np.flatnonzero(is_hash_match.to_numpy(zero_copy_only=False))
    repeat_rows = pc.index_in(
        windows.digests(candidate_indices), windows.digests(repeat_indices)
    )
    owner_ids = (
        repeats["owner"].take(repeat_rows).fill_null(_NULL_ID_SENTINEL).to_numpy()
    )
    spans_by_row = windows.spans_by_row(
        candidate_indices[owner_ids < windows.ids[candidate_indices]]
    )

    # A duplicate with the same ID as its original is in this block and has the same spans removed.
    digests = block.rows["digest"].to_pylist()
    spans_by_digest = {digests[row]: spans for row, spans in spans_by_row.items()}
    later_duplicate_mask = _ids_nulls_last(block, "first_id") < _ids_nulls_last(
        block, "doc_id"
    )
    word_counts = []
    removed_spans = []
    kept_texts = []
    for text, digest, is_later_duplicate in zip(
        block.texts, digests, later_duplicate_mask
    ):
        words = text.split()
        word_counts.append(len(words))
        is_fully_repeated = is_later_duplicate and len(words) >= width
        removed_spans.append(
            [(0, len(words))] if is_fully_repeated else spans_by_digest.get(digest, [])
        )
        for start, end in reversed(removed_spans[-1]):
            del words[start:end]
        kept_texts.append(b" ".join(words))
    return {
        "doc_id": block.rows["doc_id"],
        "n_words": word_counts,
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "kept_text": kept_texts,
    }
