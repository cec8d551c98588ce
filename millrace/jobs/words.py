"""Tokenization and word counts. Case, punctuation, tabs and Unicode form are not normalized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import lines, split_tokens, words
from millrace.operators.grouping import count_by, top_n_per_group
from millrace.operators.views import sql
from millrace.sources.files import read_lines

# The sketch error is at most 3.5 / (items tracked) of all words, about a third of the threshold.
_SKETCH_SIZE_FACTOR = 10
_MERGE_TASKS = 256


def explode_lines(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per line, in the column ``value``."""
    return documents.select(F.explode(lines(F.col("text"))).alias("value"))


def count_tokens(text_lines: DataFrame) -> DataFrame:
    """Count each space-separated token in ``value``, including the empty token."""
    tokens = text_lines.select(F.explode(split_tokens(F.col("value"))).alias("word"))
    return count_by(tokens, "word", name="word_count")


def count_tokens_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Run :func:`count_tokens` on the text files at ``path``."""
    return count_tokens(read_lines(spark, path))


def repeated(counts: DataFrame, more_than: int = 1) -> DataFrame:
    """Return words with a count above ``more_than``, queried through the ``word_counts`` view."""
    query = """
        SELECT Word AS word, `Word-Count` AS word_count
        FROM word_counts
        WHERE `Word-Count` > :more_than
    """
    return sql(
        query, {"more_than": more_than}, word_counts=counts.toDF("Word", "Word-Count")
    )


def tokenize(documents: DataFrame) -> DataFrame:
    """Return one row per word, with its 1-based ``line_no`` and ``word_no`` within the line."""
    return (
        documents.select(
            "doc_id", F.posexplode(lines(F.col("text"))).alias("line_no", "line")
        )
        .select(
            "doc_id",
            "line_no",
            F.posexplode(words(F.col("line"))).alias("word_no", "word"),
        )
        .withColumns({column: F.col(column) + 1 for column in ("line_no", "word_no")})
    )


def top_per_language(documents: DataFrame, count: int = 20) -> DataFrame:
    """Return the most frequent words for each ``lang``, breaking ties by word, ascending."""
    tokens = documents.select("lang", F.explode(words(F.col("text"))).alias("word"))
    counts = count_by(tokens, "lang", "word", name="word_count")
    ranked = top_n_per_group(counts, ["lang"], [F.desc("word_count"), "word"], count)
    return ranked.select("lang", "place", "word", "word_count")


def find_frequent_words(documents: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return words with a relative frequency of at least ``1 / one_in``, with estimated counts.

    Each task keeps a fixed-size frequent-items sketch, so the vocabulary is never shuffled.
    The sketch never underestimates a count, so there are no false negatives.
    """
    max_items_tracked = F.lit(one_in * _SKETCH_SIZE_FACTOR)
    tokens = documents.select(
        (F.spark_partition_id() % _MERGE_TASKS).alias("merger"),
        F.explode(words(F.col("text"))).alias("word"),
    )
    partial_sketches = tokens.groupBy("merger").agg(
        F.call_function("approx_top_k_accumulate", "word", max_items_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("words"),
    )
    # Group by a constant to handle empty input: combining zero sketches raises an error.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("words").alias("total_words"),
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(2 * one_in))
    estimates = merged.select(
        F.inline(top_k).alias("word", "estimated_count"), "total_words"
    )
    return estimates.where(F.col("estimated_count") * one_in >= F.col("total_words"))
