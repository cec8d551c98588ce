"""Plans that run the corpus operators on a directory of tables with production parameters.

Each plan takes ``(spark, data_dir)`` and returns results for every row, using digests for large
outputs. Where a result can be expressed in SQL, the equivalent DuckDB query follows the plan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm import packing, quality, warc
from millrace.llm.decontamination import find_leaks
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.near_duplicates import group_near_duplicates
from millrace.llm.repeated_bytes import remove_repeated_bytes
from millrace.llm.repeated_windows import remove_repeated_windows
from millrace.llm.secret_scan import PATTERN_KINDS, find_secrets
from millrace.llm.sharding import assign_shards
from millrace.llm.texts import utf8_bytes
from millrace.operators.execution import repartition_if_needed
from millrace.sources.files import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARDS = 24

_ID_BYTES = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def build_checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split ``documents`` into pieces for packing, each with token ``ids`` and an ``ids_crc32`` checksum."""
    pieces = packing.tokenize_and_split(
        repartition_if_needed(documents), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement."""
    pieces = build_checksummed_pieces(_read_documents(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    matches = filter_by_kind(*PATTERN_KINDS)
    return find_secrets(repartition_if_needed(_read_documents(spark, data_dir))).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(matches)).cast("long").alias("n_confirmed"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on four-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the closest match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    closest_match = F.get("leaks", 0)
    return find_leaks(
        repartition_if_needed(_read_documents(spark, data_dir)), benchmark
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["edit_distance"].alias("edit_distance"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage, then read the records back via the index."""
    folder = storage.create_scratch_folder(spark, "warc")
    index = warc.write_archives(
        repartition_if_needed(read_table(spark, data_dir, "pages")), folder
    )
    records = warc.read_records(index, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS owner
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda digit: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           ('0b' || substr(bits, 5 * digit + 1, 5))::INT + 1, 1
       )), '') AS payload_digest,
       if(page_id = owner, 'response', 'revisit') AS record_type,
       nullif(owner, page_id) AS refers_to
FROM hashed
"""


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality`` to ``documents``, scored against the documents that ``labels`` marks as good."""
    documents = repartition_if_needed(documents)
    log_ratios = quality.fit_log_ratios(
        quality.filter_trusted_documents(documents, labels), documents
    )
    return quality.assess_quality(documents, log_ratios)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, likelihood-ratio score and filtering decision."""
    labels = read_table(spark, data_dir, "labels")
    return score_documents(_read_documents(spark, data_dir), labels).select(
        "doc_id", "quality.*"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, in id order, into 24 shards of nearly equal byte size."""
    document_sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return assign_shards(document_sizes, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


SHARD_SLOTS_SQL = f"""
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + {_ID_BYTES} AS size FROM documents
), cut AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * {SHARDS} // (2 * sum(size) OVER ())
              AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
"""


def cut_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that appear in an earlier document and summarize the remaining text."""
    deduplicated = remove_repeated_windows(_read_documents(spark, data_dir), width=50)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def cut_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize the remaining text."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
