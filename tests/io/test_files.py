from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from millrace.formats import FILE_FORMATS
from millrace.schemas import DOUBLE, INT, STRING, TIMESTAMP, record
from millrace.sinks.files import append, append_table, export, export_csv
from millrace.sources import files
from tests.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    list_data_files,
    write_text_file,
    edge_case_text_strategy,
    table,
    values,
)

SCHEMA = record(first=STRING, amount=DOUBLE, ts=TIMESTAMP, last=STRING)
MICROSECOND_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)
TEXTS = [None, *EDGE_CASE_TEXTS]
EDGE_CASE_ROWS = [
    (None,) * 4,
    *[(a, 0.1 + 0.2, MICROSECOND_TIMESTAMP, b) for a in TEXTS for b in TEXTS],
]

texts = st.none() | edge_case_text_strategy
timestamp_strategy = st.datetimes(min_value=datetime(1900, 1, 1))
rows = st.lists(
    st.tuples(texts, st.floats(allow_nan=False), timestamp_strategy, texts), min_size=60
)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@given(rows=rows)
@example(rows=EDGE_CASE_ROWS)
def test_export_round_trips_rows(spark, tmp_path_factory, file_format, rows):
    path = tmp_path_factory.mktemp("export") / "out"
    export(table(spark, SCHEMA, rows), str(path), file_format)
    assert len(list_data_files(path)) == 1
    assert to_multiset(
        files.read_back(spark, str(path), file_format, SCHEMA)
    ) == to_multiset(rows)


@pytest.mark.parametrize("first", ["\ufeffmark", "#comment", "", None, " ", "\r"])
def test_csv_round_trip_preserves_first_cell(spark, tmp_path, first):
    rows = [(first, None, None, None)]
    export_csv(table(spark, SCHEMA, rows), f"{tmp_path}/out")
    assert to_multiset(
        files.read_back(spark, f"{tmp_path}/out", "csv", SCHEMA)
    ) == to_multiset(rows)


def test_single_column_csv_preserves_blank_values(spark, tmp_path):
    schema = record(only=STRING)
    rows = [(text,) for text in TEXTS]
    export_csv(table(spark, schema, rows), f"{tmp_path}/out")
    assert to_multiset(
        files.read_back(spark, f"{tmp_path}/out", "csv", schema)
    ) == to_multiset(rows)


def test_export_csv_supports_delimiter_and_header(spark, tmp_path):
    df = table(spark, "a string, b string, c string", [('x;"y"', None, "")])
    export_csv(df, f"{tmp_path}/out", sep=";", header=True)
    assert list_data_files(tmp_path)[0].read_text() == 'a;b;c\n"x;""y""";;""\n'


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    export(spark.range(3), f"{tmp_path}/out", "json")
    original_contents = {path: path.read_bytes() for path in list_data_files(tmp_path)}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export(spark.range(9), f"{tmp_path}/out", "json")
    assert {
        path: path.read_bytes() for path in list_data_files(tmp_path)
    } == original_contents


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_append_accumulates_rows(spark, tmp_path, file_format):
    for batch_rows in (EDGE_CASE_ROWS[:50], EDGE_CASE_ROWS[:80]):
        append(table(spark, SCHEMA, batch_rows), str(tmp_path), file_format, files=1)
    assert len(list_data_files(tmp_path)) == 2
    actual_df = files.read_back(spark, str(tmp_path), file_format, SCHEMA)
    assert to_multiset(actual_df) == to_multiset(
        EDGE_CASE_ROWS[:50] + EDGE_CASE_ROWS[:80]
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_new_table_preserves_existing_files_at_location(spark, tmp_path, file_format):
    df = table(spark, SCHEMA, EDGE_CASE_ROWS[:99])
    table_name = f"appended_{file_format}"
    append(df, str(tmp_path), file_format)
    append_table(df, table_name, file_format, path=str(tmp_path))
    append_table(df, table_name, file_format, path=str(tmp_path))
    assert to_multiset(spark.table(table_name)) == to_multiset(EDGE_CASE_ROWS[:99] * 3)


def test_read_csv_returns_strings_unless_schema_is_inferred(spark, tmp_path):
    write_text_file(
        tmp_path, "a.csv", 'id,note,total\r\n"007","say ""hi""",41.5\r\n8,,3\r\n'
    )
    raw_df = files.read_csv(spark, str(tmp_path))
    assert to_multiset(raw_df) == to_multiset(
        [("007", 'say "hi"', "41.5"), ("8", None, "3")]
    )
    inferred_df = files.read_csv(spark, str(tmp_path), infer=True)
    assert inferred_df.schema == record(id=INT, note=STRING, total=DOUBLE)


def test_reads_multiline_json(spark, tmp_path):
    text = '[\n {"array": [1, 2],\n  "dict": {"key": "v"}},\n {"array": []}\n]'
    write_text_file(tmp_path, "a.json", text)
    df = files.read_json(spark, str(tmp_path))
    assert df.dtypes == [("array", "array<bigint>"), ("dict", "struct<key:string>")]
    assert values(df) == [[1, 2], []]
    assert values(files.read_documents(spark, str(tmp_path)).select("body")) == [text]
    assert files.read_lines(spark, str(tmp_path)).count() == 5
