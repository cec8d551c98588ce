"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import EDGE_CASE_TEXTS, table

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMN_NAMES = [
    *[
        "block",
        "digest",
        "first_id",
        "copies",
        "row",
        "identity",
        "place",
        "node",
        "group",
        "kept",
    ],
    *[
        "number",
        "length",
        "part",
        "key",
        "bytes",
        "content",
        "owner",
        "payload",
        "side",
        "a.b",
    ],
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words of varying length, some of them non-ASCII."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        f"{'wé'[word_id % 7 == 0]}{word_id}{'x' * (word_id % 11)}"
        for word_id in word_ids
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    words, rng = words_of(text), random.Random(seed)
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_deleted] = [f"new{seed}n{i}"] * num_inserted
    return " ".join(words)


def edge_case_documents(first_id: int = 10_000) -> list[Document]:
    """Return null, empty, irregular and very long texts, plus a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        None,
        *EDGE_CASE_TEXTS,
        "y" * 70_000,
        generate_text(9001, 30_000),
        "ab " * 3_000,
    ]
    duplicate_text = generate_text(9002, 90)
    shared_text = generate_text(9003, 90)
    id_edge_cases = [
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-6, generate_text(9004, 90)),
        (-6, shared_text),
        (None, shared_text),
    ]
    return [
        *enumerate(texts, first_id),
        *id_edge_cases,
        (None, generate_text(9005, 90)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})
