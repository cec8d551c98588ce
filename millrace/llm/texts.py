"""Texts as columns of bytes, and inside a task as words."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.arrays import HASH_BASE, mix, sizes_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def utf8_bytes(text: Column | str) -> Column:
    """A string column as valid UTF-8. Null becomes empty, and a bad byte U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")


def text_digest(text: Column | str) -> Column:
    """The SHA-256 of :func:`utf8_bytes`, which stands for a text wherever copies are sought."""
    return F.unhex(F.sha2(utf8_bytes(text), 256))


class Words:
    """The words of several texts: the maximal runs of bytes that are not ``separators``.

    Words are numbered through all texts. Those of text ``i`` begin at ``offsets[i]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        self._buffer = b" ".join([b"", *texts, b" " * 8]).translate(to_spaces)
        in_word = np.frombuffer(self._buffer, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = edges[::2].copy()
        self._sizes = edges[1::2] - self._starts
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        eight_bytes_at = np.ndarray(
            len(self._buffer) - 7, "<u8", self._buffer, strides=(1,)
        )

        def hashed(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            chunks = eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return mix(chunks + left.astype(np.uint64) * HASH_BASE)

        hashes = hashed(self._starts, self._sizes)
        long = np.flatnonzero(self._sizes > 8)
        further = (self._sizes[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(1, further)
        tails = hashed(self._starts[word] + skipped, self._sizes[word] - skipped)
        hashes[long] += np.add.reduceat(tails, sizes_to_offsets(further)[:-1])
        return hashes

    def windows_per_text(self, width: int) -> np.ndarray:
        """How many runs of ``width`` words each text has."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """The first word of every run of ``width`` words that lies within one text."""
        return concat_ranges(self.offsets[:-1], self.windows_per_text(width))

    def spelled_out(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and the offsets of the words in that text."""
        data = np.frombuffer(self._buffer, np.uint8)
        in_word = data != ord(" ")
        return data[1:][in_word[1:] | in_word[:-1]].tobytes(), sizes_to_offsets(
            self._sizes + 1
        )
