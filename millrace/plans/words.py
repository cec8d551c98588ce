"""Tokenization and word count plans for the documents table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import words
from millrace.operators.execution import repartition_if_needed
from millrace.plans.sql_parts import text_lines, token_counts
from millrace.sources.files import read_table
from millrace.sources.replay import stage_text_files


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents as text files and count every space-separated word."""
    input_dir = stage_text_files(read_table(spark, data_dir, "documents"), "text")
    return words.count_tokens_in_files(spark, input_dir)


WORD_COUNTS_SQL = token_counts("documents")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur more than once."""
    return words.repeated(
        words.count_tokens(words.explode_lines(_read_documents(spark, data_dir)))
    )


REPEATED_WORDS_SQL = f"{WORD_COUNTS_SQL} HAVING count(*) > 1"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word, with its document id, line number and position in the line."""
    return words.tokenize(_read_documents(spark, data_dir))


WORD_POSITIONS_SQL = f"""
SELECT doc_id, line_no, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
FROM (SELECT doc_id, generate_subscripts(lines, 1)::INTEGER AS line_no,
             regexp_extract_all(unnest(lines), '[^ ]+') AS words
      FROM (SELECT doc_id, {text_lines("text")} AS lines FROM documents))
"""


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per language."""
    return words.top_per_language(_read_documents(spark, data_dir))


TOP_WORDS_SQL = r"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INTEGER AS place,
       word, count(*) AS word_count
FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \r\n]+')) AS word FROM documents)
GROUP BY lang, word
QUALIFY place <= 20
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of all tokens, with approximate counts."""
    return words.find_frequent_words(_read_documents(spark, data_dir))
