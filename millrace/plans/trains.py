"""Plans for the trains and train cars tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import train_direction, trains
from millrace.plans.sql_parts import cast_integer
from millrace.schemas import CAR_SCHEMA
from millrace.sinks.files import export
from millrace.sources.files import read_back, read_csv, read_lines, read_table
from millrace.sources.replay import (
    DEFAULT_BATCHES,
    stage_csv_files,
    batch_limit_options,
)
from millrace.storage import create_scratch_folder
from millrace.streaming.files import load_totals_table, aggregate_car_loads
from millrace.streaming.runner import AVAILABLE_NOW

log = logging.getLogger(__name__)

_WITH_CSV_CELLS = """
WITH cars AS (SELECT nullif(COLUMNS(*), '') FROM train_cars),
     directions AS (SELECT nullif(id, '') AS matched_id, nullif(direction, '') AS direction
                    FROM trains)"""


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_cars"), read_table(
        spark, data_dir, "trains"
    )


def join_cars_and_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cars and trains from CSV as strings, and join once per car key (id and train_id)."""
    input_dirs = [stage_csv_files(df) for df in _tables(spark, data_dir)]
    return trains.join_on_each_key(
        *(read_csv(spark, path, multiline=True) for path in input_dirs)
    )


CARS_WITH_TRAINS_SQL = f"""{_WITH_CSV_CELLS}
SELECT 'id' AS join_key, * FROM cars JOIN directions ON id IS NOT DISTINCT FROM matched_id
UNION ALL
SELECT 'train_id', * FROM cars JOIN directions ON train_id IS NOT DISTINCT FROM matched_id
"""


def conform_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the car columns to their schema types and flag values that fail to cast."""
    return trains.cast_car_columns(read_table(spark, data_dir, "train_cars"))


TYPED_CARS_SQL = f"""
SELECT * EXCLUDE (cells), concat_ws(',',
           CASE WHEN cells.id <> '' AND id IS NULL THEN 'id' END,
           CASE WHEN cells.train_id <> '' AND train_id IS NULL THEN 'train_id' END,
           CASE WHEN cells.car_position <> '' AND car_position IS NULL THEN 'car_position' END,
           CASE WHEN cells.wheels <> '' AND wheels IS NULL THEN 'wheels' END,
           CASE WHEN cells.load_num <> '' AND load_num IS NULL THEN 'load_num' END) AS misfits
FROM (SELECT train_cars AS cells, * REPLACE (
                 {cast_integer("id", "BIGINT")} AS id,
                 {cast_integer("train_id", "BIGINT")} AS train_id,
                 {cast_integer("car_position", "INTEGER")} AS car_position,
                 {cast_integer("wheels", "INTEGER")} AS wheels,
                 {cast_integer("load_num", "INTEGER")} AS load_num)
      FROM train_cars)
"""


def audit_car_train_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that drop or duplicate rows when cars are joined to trains."""
    return trains.audit_join_keys(*_tables(spark, data_dir))


JOIN_KEY_AUDIT_SQL = """
SELECT coalesce(car_key, id) AS train_id, coalesce(cars, 0) AS car_rows,
       coalesce(copies, 0) AS train_rows, car_rows * train_rows AS joined_rows,
       CASE WHEN train_rows = 0 THEN 'no_train'
            WHEN car_rows = 0 THEN 'no_cars'
            WHEN train_rows > 1 THEN 'repeated_train' END AS problem
FROM (SELECT train_id AS car_key, count(*) AS cars FROM train_cars GROUP BY ALL)
FULL JOIN (SELECT id, count(*) AS copies FROM trains GROUP BY ALL)
       ON car_key IS NOT DISTINCT FROM id
WHERE problem IS NOT NULL
"""


def nest_cars_under_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each train as JSON with nested cars, and return its car shapes ordered by position."""
    output_path = f"{create_scratch_folder(spark, 'trains')}/records"
    export(
        trains.nest_cars_by_train(*_tables(spark, data_dir)),
        output_path,
        "json",
        files=None,
    )
    return trains.summarize_car_shapes(
        read_back(spark, output_path, "json", trains.NESTED_TRAIN_SCHEMA)
    )


ORDERED_SHAPES_SQL = f"""
SELECT train_id, coalesce(cars, 0) AS car_count, coalesce(listed, '') AS shapes
FROM (SELECT DISTINCT id AS train_id FROM trains WHERE id IS NOT NULL)
LEFT JOIN (
    SELECT train_id, count(*) AS cars,
           string_agg(coalesce(shape, '?'), '|' ORDER BY
                      {cast_integer("car_position", "INTEGER", "[0-9]{1,9}")} NULLS LAST,
                      id NULLS LAST, shape NULLS LAST) AS listed
    FROM train_cars GROUP BY train_id
) USING (train_id)
"""


def car_traits_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each car attribute (shape, roof, load, etc.) by direction."""
    return trains.count_attributes_by_direction(*_tables(spark, data_dir))


TRAIT_SHARES_SQL = """
SELECT direction, trait, trait_value, count(*) AS car_count,
       count(*) / sum(count(*)) OVER (PARTITION BY direction, trait) AS share
FROM (SELECT direction, shape, len, sides, roof, wheels, load_shape, load_num
      FROM train_cars JOIN trains ON train_id IS NOT DISTINCT FROM trains.id)
UNPIVOT INCLUDE NULLS (
    trait_value FOR trait IN (shape, len, sides, roof, wheels, load_shape, load_num))
GROUP BY direction, trait, trait_value
"""


def stream_enrich_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a CSV stream of cars to the static trains table and return the final load totals."""
    scratch_dir = create_scratch_folder(spark, "car-loads")
    cars_df, trains_df = _tables(spark, data_dir)
    input_dir = stage_csv_files(
        cars_df.select(*CAR_SCHEMA.names), header=False, batches=DEFAULT_BATCHES
    )
    query = aggregate_car_loads(
        input_dir,
        trains_df,
        table=f"{scratch_dir}/totals",
        checkpoint=f"{scratch_dir}/checkpoint",
        trigger=AVAILABLE_NOW,
        lineSep="\n",
        **batch_limit_options(read_lines(spark, input_dir), DEFAULT_BATCHES),
    )
    query.awaitTermination()
    return load_totals_table(f"{scratch_dir}/totals").read_last(spark)


LOAD_TOTALS_SQL = f"""{_WITH_CSV_CELLS}
SELECT direction, load_shape, count(*) AS car_count,
       coalesce(sum({cast_integer("load_num", "INTEGER", "[0-9]{1,9}")}), 0)::BIGINT AS load_total
FROM cars JOIN directions ON train_id IS NOT DISTINCT FROM matched_id
GROUP BY direction, load_shape
"""


def predict_train_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each train's direction from its cars and log the test accuracy."""
    predictions_df = train_direction.predict(*_tables(spark, data_dir))
    accuracy_df = train_direction.compute_test_accuracy(predictions_df)
    log.info("Train directions: %s", accuracy_df.first().asDict())
    return predictions_df
