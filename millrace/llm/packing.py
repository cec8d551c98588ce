"""Pack tokenized documents into training sequences with an island-model genetic algorithm."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.llm.arrays import sizes_to_offsets
from millrace.llm.bin_evolution import Island
from millrace.llm.tasks import Columns, map_rows, map_groups
from millrace.llm.texts import utf8_bytes
from millrace.llm.tokens import Encoder, get_vocabulary_path
from millrace.operators.execution import materialize
from millrace.operators.windows import with_row_number
from millrace.session import get_shuffle_parallelism

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKING_SCHEMA = "island long, sizes binary, bins binary"
_PLACEMENT_SCHEMA = "number long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each pool of ``pool_size`` pieces is packed by ``islands`` populations.

    In each of the ``epochs``, an island generates ``children`` offspring, keeps the top ``population``
    solutions, and migrates its best solution to the next island in the pool.
    """

    pool_size: int = 16_384
    islands: int = 3
    population: int = 3
    epochs: int = 3
    children: int = 16
    seed: int = 0


def tokenize_and_split(
    documents: DataFrame,
    end_id: int,
    capacity: int = 1024,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Every piece except a document's first is full. Each piece has ``doc_id``, its index ``piece``, the
    ``start`` and ``length`` of its tokens in the document, and the token ``ids`` as little-endian
    uint32. Null text is treated as empty and yields only ``end_id``. Rows with null or duplicate ids
    are still processed. Other columns are ignored. ``vocabulary_path`` points to a tokenizer file.
    """
    shared_encoder = Encoder.load(vocabulary_path or get_vocabulary_path()).shared(
        documents.sparkSession
    )

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = shared_encoder()
        for doc_id, text in rows:
            ids = np.append(encoder.encode(text.decode()), np.uint32(end_id)).astype(
                "<u4"
            )
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
                yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()

    return map_rows(
        documents.select("doc_id", utf8_bytes("text")), split_documents, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    A full piece gets its own sequence. The rest are ranked by ``length`` and assigned round-robin to
    bounded pools, so each pool mirrors the corpus length distribution and can be packed independently
    with little loss. Islands are Spark groups, and their elites migrate through a shuffle. The result
    is deterministic, and each pool's packing is at least as good as best-fit decreasing.

    All columns are preserved, except that existing ``sequence_id`` and ``offset`` are overwritten.
    Duplicate rows are placed separately. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    """
    length = F.col("length")
    observation = Observation()
    is_valid_length = length.between(1, capacity)
    is_short = length.between(1, capacity - 1)
    materialized = materialize(
        pieces.select(
            length.cast("long"),
            F.xxhash64("*").alias("tie_break"),
            F.monotonically_increasing_id().alias("row_id"),
            F.struct("*").alias("row"),
        ).observe(observation, F.count_if(is_short).alias("short"))
    )
    pools = max(-(-observation.get["short"] // evolution.pool_size), 1)
    order_by = ["length", "tie_break", "row_id"]
    ranked = materialize(
        with_row_number(
            materialized.where(is_valid_length).select(*order_by),
            [],
            order_by,
            "number",
        )
    )

    short_pieces = ranked.where(is_short)
    short_placements = short_pieces.join(
        _place(short_pieces, pools, capacity, evolution), "number"
    )
    full_placements = ranked.where(~is_short).select(
        "row_id", F.col("number") - 1, F.lit(0)
    )
    placements = short_placements.select("row_id", "sequence_id", "offset").union(
        full_placements
    )
    result = F.col("row").withField("sequence_id", F.col("sequence_id"))
    result = result.withField("offset", F.col("offset"))
    return (
        materialized.join(placements, "row_id", "left")
        .select(result.alias("row"))
        .select("row.*")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.where(F.isnotnull("sequence_id")).groupBy("sequence_id")
    return grouped.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _place(
    short_pieces: DataFrame, pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return each piece's placement, keyed by ``number``. Sequence ids are derived from piece numbers."""
    first_island = F.col("pool") * evolution.islands
    island_ids = F.sequence(first_island, first_island + evolution.islands - 1)
    packings = (
        short_pieces.groupBy(((F.col("number") - 1) % pools).alias("pool"))
        .agg(F.sort_array(F.collect_list("length")).alias("lengths"))
        .withColumn("island", F.explode(island_ids))
    )
    # Islands are small but CPU-intensive, so adaptive execution must not coalesce their partitions.
    num_partitions = min(
        get_shuffle_parallelism(short_pieces.sparkSession), pools * evolution.islands
    )
    for epoch in range(evolution.epochs):
        run_epoch = partial(_run_epoch, capacity, evolution, epoch)
        packings = map_groups(
            packings.repartition(num_partitions, "island"),
            ["island"],
            run_epoch,
            _PACKING_SCHEMA,
        )
    pool = F.call_function("div", "island", F.lit(evolution.islands))
    assign_placements = partial(_assign_best_placements, capacity, pools)
    return map_groups(
        packings.withColumn("pool", pool),
        ["pool"],
        assign_placements,
        _PLACEMENT_SCHEMA,
    )


def _decode_sorted_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Decode binary int32 arrays, sorting them so the result does not depend on shuffle order."""
    return [
        np.frombuffer(encoded, "<i4").astype(np.int64)
        for encoded in sorted(column.to_pylist())
    ]


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, rows: pa.Table
) -> Columns:
    island_id = rows["island"][0].as_py()
    sizes = (
        _decode_sorted_arrays(rows["sizes"])[0]
        if epoch
        else rows["lengths"][0].values.to_numpy()
    )
    island = Island(
        sizes, capacity, np.random.default_rng([evolution.seed, island_id, epoch])
    )
    population = (
        _decode_sorted_arrays(rows["bins"])
        if epoch
        else island.founders(evolution.population)
    )
    population = island.evolve(population, evolution.population, evolution.children)
    next_island_id = (
        island_id - island_id % evolution.islands + (island_id + 1) % evolution.islands
    )
    return {
        "island": [next_island_id, *[island_id] * len(population)],
        "sizes": [sizes.astype("<i4").tobytes()] * (len(population) + 1),
        "bins": [
            packing.astype("<i4").tobytes() for packing in [population[0], *population]
        ],
    }


def _assign_best_placements(capacity: int, pools: int, rows: pa.Table) -> Columns:
    pool = rows["pool"][0].as_py()
    sizes = _decode_sorted_arrays(rows["sizes"])[0]
    island = Island(sizes, capacity, np.random.default_rng(0))
    bins = min(_decode_sorted_arrays(rows["bins"]), key=island.cost)
    items = np.argsort(bins, kind="stable")
    return {
        "number": items * pools + pool + 1,
        "sequence_id": bins[items] * pools + pool,
        "offset": sizes_to_offsets(sizes[items])[:-1]
        - sizes_to_offsets(island.fills(bins))[bins[items]],
    }
