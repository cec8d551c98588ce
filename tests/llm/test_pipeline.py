import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.operators.execution import materialize
from millrace.session import settings
from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import to_multiset, table

BENCHMARK_TEXT = generate_text(500, 30, vocabulary=300)
CLEAN_DOCUMENTS = [
    (number, generate_text(number + 20, 200, vocabulary=300)) for number in range(40)
]
LABELS = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCUMENTS[::2]]
# The password is a fake test value.
INJECTED_DOCUMENTS = {
    100: generate_text(100, 200, vocabulary=300).replace(" ", "$$$ "),
    101: apply_random_edits(CLEAN_DOCUMENTS[0][1], 1, 0),
    102: f"{generate_text(102, 100, vocabulary=300)} {BENCHMARK_TEXT}",
    103: f"{generate_text(103, 200, vocabulary=300)} password=notARealPassword1",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = create_documents_df(
        spark, [*CLEAN_DOCUMENTS, *INJECTED_DOCUMENTS.items()]
    )
    tables = {
        "documents": documents.withColumn("n_chars", F.length("text").cast("long")),
        "labels": table(spark, "doc_id long, quality int, toxic int", LABELS),
        "benchmark": table(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_injected_document(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), target_id in zip(corpus_pipeline.STAGES, INJECTED_DOCUMENTS):
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes
        assert [row[0] for row in to_multiset(previous_df) - to_multiset(docs_df)] == [
            target_id
        ]
    (redacted,) = docs_df.where("doc_id >= 100").collect()
    assert redacted.text == INJECTED_DOCUMENTS[103].rpartition(" ")[0] + " [SECRET]"
    assert redacted.n_chars == len(redacted.text)


def test_pipeline_packs_documents_that_pass_filters(spark, data_dir, tmp_path):
    # main() sets the session time zone to UTC; restore the original afterwards.
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        corpus_pipeline.main([data_dir, f"{tmp_path}/out"])
    sequences = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        *dict(CLEAN_DOCUMENTS),
        103,
    }
    assert all(0 < len(row.ids) <= 4 * 1024 for row in sequences)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, stage):
    rows = edge_case_documents()
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: F.lit(1) for name in ("quality", "leaks")}
    )
    result = stage(spark, docs_df, data_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert to_multiset(result.where("piece = 0").select("doc_id")) == to_multiset(
            row[:1] for row in rows
        )
    elif stage in (
        corpus_pipeline.drop_benchmark_leaks,
        corpus_pipeline.blank_out_secrets,
    ):
        assert result.columns == docs_df.columns and to_multiset(result) == to_multiset(
            docs_df
        )
    else:
        assert result.columns == docs_df.columns and to_multiset([]) < to_multiset(
            result
        ) < to_multiset(docs_df)
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
