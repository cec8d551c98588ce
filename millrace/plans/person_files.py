"""Plans that read or generate person files."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import person_files
from millrace.operators.execution import repartition_if_needed
from millrace.plans.sql_parts import PERSON_FROM_ITEM, WITH_FILE_PEOPLE, json_items
from millrace.sources.files import read_back, read_parquet, read_table
from millrace.sources.replay import stage_text_files
from millrace.sources.synthetic import synthetic_people, write_person_files
from millrace.storage import create_scratch_folder
from millrace.streaming.files import query_person_files
from millrace.streaming.runner import AVAILABLE_NOW, append_to_folder


def load_person_files_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all person files, including multiline JSON that a line-based reader would miss."""
    return person_files.parse_person_files(
        repartition_if_needed(read_table(spark, data_dir, "person_files"))
    )


PEOPLE_OF_ANY_LAYOUT_SQL = f"""{WITH_FILE_PEOPLE}, arrays AS (
    SELECT file_id, {json_items("document")} AS items
    FROM (SELECT file_id, TRY_CAST(body AS JSON) AS document FROM person_files)
    WHERE json_type(document) = 'ARRAY' AND items IS NOT NULL
)
SELECT file_id, record_no::INTEGER AS record_no, {PERSON_FROM_ITEM}
FROM (SELECT file_id, generate_subscripts(items, 1) AS record_no, unnest(items) AS item FROM arrays
      UNION ALL
      SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no), document
      FROM file_lines ANTI JOIN arrays USING (file_id)
      WHERE json_type(document) = 'OBJECT')
"""


def quarantine_person_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed lines that would be published as empty messages."""
    quarantine_path = f"{create_scratch_folder(spark, 'bad-lines')}/quarantine"
    files_df = repartition_if_needed(read_table(spark, data_dir, "person_files"))
    person_files.quarantine_malformed_lines(files_df, quarantine_path)
    return read_parquet(spark, quarantine_path)


MALFORMED_LINES_SQL = f"""{WITH_FILE_PEOPLE}
SELECT file_id, line_no, line AS line_text FROM file_lines WHERE {json_items("document")} IS NULL
"""


def find_duplicate_person_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person files whose content duplicates a file that arrived earlier."""
    return person_files.find_duplicate_files(
        read_table(spark, data_dir, "person_files")
    )


DUPLICATE_FILES_SQL = r"""
SELECT file_id,
       first(file_id) OVER (PARTITION BY body ORDER BY arrived_at, file_id) AS original_file_id
FROM person_files
WHERE body NOT SIMILAR TO '[ \t\r\n]*'
QUALIFY file_id <> original_file_id
"""


def stream_sql_over_person_files(
    spark: SparkSession, data_dir: str, query: str = "SELECT * FROM people"
) -> DataFrame:
    """Run a streaming SQL query over the person files and return its output."""
    scratch_dir = create_scratch_folder(spark, "stream-sql")
    input_dir = stage_text_files(read_table(spark, data_dir, "person_files"), "body")
    stream_df = query_person_files(spark, input_dir, query)
    append_to_folder(
        stream_df, f"{scratch_dir}/rows", f"{scratch_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return read_back(spark, f"{scratch_dir}/rows", "parquet", stream_df.schema)


STREAMED_PEOPLE_SQL = f"{WITH_FILE_PEOPLE} SELECT * FROM file_people"


def synthesize_people(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write one synthetic record per resident to person files and return the records."""
    resident_count = read_table(spark, data_dir, "residents").count()
    people_df = synthetic_people(spark, resident_count, seed)
    write_person_files(people_df, f"{create_scratch_folder(spark, 'synthetic')}/people")
    return people_df
