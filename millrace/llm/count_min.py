"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) sized to the corpus.

Distinguishing unique keys from duplicates takes several counters per key, too many for one machine.
Each block builds a sparse sketch of its own keys. The counters are sharded, each task sums one
shard across many sketches, and each block receives the totals for its own counters that exceed one.
A key's estimate is the minimum of its counters and is never below the true count.

Large numbers of blocks are merged by tree aggregation, with more blocks and narrower shards at each
level. At any scale, a task holds about one block's worth of counters and a shuffled row thousands.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import mix, odd_multipliers, sizes_to_offsets, run_offsets
from millrace.llm.blocks import Block, PartitionedCorpus
from millrace.llm.tasks import Columns, map_groups, map_cogroups

_DEPTH = 2
_WIDTH_PER_KEY = 32
_SHARD_SCHEMA = "block long, shard long, first_cell long, counters binary"
_MERGE_KEYS = ["group", "shard"]


@dataclass(frozen=True)
class CountMin:
    """A sketch with ``width`` counters per row, merged from up to ``fan_in`` partials at a time."""

    width: int
    fan_in: int = 512

    @classmethod
    def sized(cls, num_keys: int) -> "CountMin":
        """Size a sketch so about 0.1% of ``num_keys`` unique keys are misreported as duplicates."""
        return cls(max(num_keys, 1) * _WIDTH_PER_KEY)

    def count(
        self, corpus: PartitionedCorpus, get_keys: Callable[[Block], np.ndarray]
    ) -> DataFrame:
        """Sketch the 64-bit keys of all blocks and return the side input for :meth:`estimate`."""
        levels = next(
            levels for levels in count(1) if self.fan_in**levels >= corpus.count
        )
        fan_in = next(fan_in for fan_in in count(1) if fan_in**levels >= corpus.count)
        min_size = math.ceil(_DEPTH * self.width / fan_in**levels)
        max_size, *shard_sizes = (
            min_size * fan_in**power for power in reversed(range(levels))
        )

        def sketch_block(block: Block) -> Columns:
            keys = get_keys(block)
            cells = np.concatenate([self._cells(keys, row) for row in range(_DEPTH)])
            return _split_into_shards(
                block.number, *np.unique(cells, return_counts=True), max_size
            )

        return _with_totals(
            corpus.apply(sketch_block, _SHARD_SCHEMA), fan_in, shard_sizes
        )

    def estimate(self, keys: np.ndarray, shards: pa.Table) -> np.ndarray:
        """Return an upper bound on the count of each key. The block must have sketched the keys."""
        lookup_totals = _build_count_lookup(shards)
        estimates = lookup_totals(self._cells(keys, 0))
        for row in range(1, _DEPTH):
            repeated = np.flatnonzero(estimates > 1)
            totals = lookup_totals(self._cells(keys[repeated], row))
            estimates[repeated] = np.minimum(estimates[repeated], totals)
        return estimates

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        hashes = mix(keys + odd_multipliers(_DEPTH)[row])
        return (hashes % self.width).astype(np.int64) + row * self.width


def _with_totals(partials: DataFrame, fan_in: int, shard_sizes: list[int]) -> DataFrame:
    """Replace partial counts with totals across all blocks, dropping counters that total one.

    Each group of ``fan_in`` blocks acts as one block at the next level. ``shard_sizes`` gives the
    shard size of each remaining level.
    """

    def get_parent_id(name: str) -> Column:
        return F.call_function("div", name, F.lit(fan_in))

    def compute_totals(shards: pa.Table) -> Columns:
        cells, counts, offsets = _unpack(shards)
        _, inverse = np.unique(cells, return_inverse=True)
        return _pack_totals(
            shards, cells, np.bincount(inverse, counts)[inverse], offsets
        )

    def merge_shards(shards: pa.Table) -> Columns:
        cells, counts, _ = _unpack(shards)
        distinct, inverse = np.unique(cells, return_inverse=True)
        group = shards["group"][0].as_py()
        return _split_into_shards(
            group, distinct, np.bincount(inverse, counts), shard_sizes[0]
        )

    def propagate_totals(shards: pa.Table, totals: pa.Table) -> Columns:
        cells, _, offsets = _unpack(shards)
        return _pack_totals(shards, cells, _build_count_lookup(totals)(cells), offsets)

    partials = partials.withColumn("group", get_parent_id("block"))
    if not shard_sizes:
        return map_groups(partials, _MERGE_KEYS, compute_totals, _SHARD_SCHEMA)
    totals = _with_totals(
        map_groups(partials, _MERGE_KEYS, merge_shards, _SHARD_SCHEMA),
        fan_in,
        shard_sizes[1:],
    )
    totals = totals.withColumns(
        {"group": F.col("block"), "shard": get_parent_id("shard")}
    )
    return map_cogroups(partials, totals, _MERGE_KEYS, propagate_totals, _SHARD_SCHEMA)


def _split_into_shards(
    block: int, cells: np.ndarray, counts: np.ndarray, shard_size: int
) -> Columns:
    offsets = run_offsets(cells // shard_size)
    shards = cells[offsets[:-1]] // shard_size
    return {
        "block": np.full(len(shards), block),
        "shard": shards,
        **_pack(cells, counts, offsets),
    }


def _pack_totals(
    shards: pa.Table, cells: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> Columns:
    repeated = np.flatnonzero(totals > 1)
    sizes = np.diff(np.searchsorted(repeated, offsets))
    key_columns = {name: shards[name].filter(sizes > 0) for name in ("block", "shard")}
    return {
        **key_columns,
        **_pack(cells[repeated], totals[repeated], sizes_to_offsets(sizes[sizes > 0])),
    }


def _build_count_lookup(shards: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup from cells to totals, defaulting to 1 for cells missing from ``shards``."""
    if not len(shards):
        return np.ones_like
    cells, totals, _ = _unpack(shards.sort_by("first_cell"))

    def lookup_totals(query_cells: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(cells[:-1], query_cells)
        return np.where(cells[indices] == query_cells, totals[indices], 1)

    return lookup_totals


def _pack(cells: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> Columns:
    """Compress sorted runs of counters as byte planes of deltas and counts, about 2 bytes each."""

    def to_byte_planes(values: np.ndarray) -> np.ndarray:
        num_bytes = (int(values.max(initial=1)).bit_length() + 7) // 8
        return values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:num_bytes]

    deltas = np.diff(cells, prepend=0)
    deltas[offsets[:-1]] = 0
    planes = to_byte_planes(deltas), to_byte_planes(counts)
    header = bytes(map(len, planes))
    compress = zstandard.ZstdCompressor(1).compress
    runs = (
        b"".join(p[:, start:end].tobytes() for p in planes)
        for start, end in pairwise(offsets)
    )
    return {
        "first_cell": cells[offsets[:-1]],
        "counters": [header + compress(r) for r in runs],
    }


def _unpack(shards: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode shards into concatenated cells and counts, plus the offset of each shard."""

    def from_byte_planes(planes: np.ndarray) -> np.ndarray:
        return sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))

    cells = []
    counts = []
    decompress = zstandard.ZstdDecompressor().decompress
    for first, packed in zip(
        shards["first_cell"].to_pylist(), shards["counters"].to_pylist()
    ):
        num_delta_planes, num_count_planes = packed[:2]
        planes = np.frombuffer(decompress(packed[2:]), np.uint8)
        planes = planes.reshape(num_delta_planes + num_count_planes, -1)
        cells.append(first + np.cumsum(from_byte_planes(planes[:num_delta_planes])))
        counts.append(from_byte_planes(planes[num_delta_planes:]))
    return (
        np.concatenate(cells),
        np.concatenate(counts),
        sizes_to_offsets(list(map(len, cells))),
    )
