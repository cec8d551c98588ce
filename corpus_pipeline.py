"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns rows of ``docs`` and
preserves its columns, regardless of their names. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import plans
from millrace.llm.decontamination import find_leaks
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.packing import pack_pieces, build_sequences
from millrace.llm.secret_scan import redact_secrets
from millrace.operators.execution import materialize, repartition_if_needed
from millrace.session import build_session
from millrace.sources.files import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or unlike those labelled as good."""
    scored_df = plans.score_documents(
        _wrap_row(docs), read_table(spark, sf_dir, "labels")
    )
    return _unwrap_row(scored_df.where("quality.kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near benchmark match. Null and empty texts are kept."""
    scanned_df = find_leaks(
        repartition_if_needed(_wrap_row(docs)), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_row(scanned_df.where(F.size("leaks") == 0))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    row, text = F.col("row"), F.col("text")
    updated_row = row.withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    redacted_df = redact_secrets(repartition_if_needed(_wrap_row(docs)))
    return _unwrap_row(
        redacted_df, F.when(text != row["text"], updated_row).otherwise(row)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a packed sequence.

    :func:`build_sequences` concatenates the pieces. A null text yields only its end token.
    """
    packed_df = pack_pieces(plans.build_checksummed_pieces(docs), plans.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", blank_out_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build a Parquet table of training sequences from a directory of input tables."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="where documents, labels and benchmark lie")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    build_sequences(run(build_session("corpus pipeline"), args.folder)).write.parquet(
        args.output
    )


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so its columns cannot collide with those an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_row(docs: DataFrame, row: Column | None = None) -> DataFrame:
    return (docs if row is None else docs.select(row.alias("row"))).select("row.*")


if __name__ == "__main__":
    main()
