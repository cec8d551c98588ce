"""Plans over the stored multi-line JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import nested
from millrace.operators.execution import repartition_if_needed
from millrace.plans.sql_parts import json_integer, json_items
from millrace.sources.files import read_table
from millrace.sources.replay import round_trip_documents
from millrace.storage import create_scratch_folder

_WITH_RECORDS = rf"""
WITH items AS (
    SELECT file_id, generate_subscripts(items, 1)::INTEGER AS record_no, unnest(items) AS item
    FROM (SELECT file_id, TRY_CAST(body AS JSON) AS document,
                 coalesce({json_items("document")}, [NULL]) AS items
          FROM nested_files
          WHERE body NOT SIMILAR TO '[ \t\r\n]*')
), records AS (
    SELECT file_id, record_no,
           item ->> '$.string' AS string_value,
           {json_integer("item", "int", "BIGINT")} AS int_value,
           item ->> '$.dict.key' AS dict_key,
           CASE WHEN json_type(item, '$.array') = 'ARRAY'
                 AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(item, '$.array[*]'))
                THEN TRY((item -> '$.array')::BIGINT[]) END AS elements
    FROM items
)"""


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "nested_files"))


def load_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nested records and flatten their array and struct fields into columns."""
    return nested.flatten_records(nested.load_records(_files(spark, data_dir)))


NESTED_VALUES_SQL = f"""{_WITH_RECORDS}
SELECT string_value, int_value, dict_key, to_json(elements)::VARCHAR AS array_text FROM records
"""


def nested_array_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested records into one flat row per array element."""
    return nested.explode_array_elements(nested.load_records(_files(spark, data_dir)))


ARRAY_ELEMENTS_SQL = f"""{_WITH_RECORDS}
SELECT file_id, record_no, generate_subscripts(elements, 1)::INTEGER AS pos,
       unnest(elements) AS element, string_value, dict_key
FROM records
"""


def infer_nested_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema across all documents and return its leaf fields."""
    return nested.describe_fields(_files(spark, data_dir))


def convert_json_files_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a folder of JSON documents to one nested Parquet table and return its leaf values."""
    table_path = f"{create_scratch_folder(spark, 'converted')}/table"
    nested.convert_to_parquet(round_trip_documents(_files(spark, data_dir)), table_path)
    return nested.read_leaf_values(spark, table_path)
