"""Process trains and cars read from CSV as string columns. Ids are compared as exact strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions import cells
from millrace.operators.conforming import cast_string_columns
from millrace.operators.grouping import count_by
from millrace.operators.joins import join_lookup
from millrace.operators.nesting import nest_children
from millrace.operators.views import sql
from millrace.schemas import CAR_SCHEMA, STRING, to_string_schema, record

CAR_ATTRIBUTES = ("shape", "len", "sides", "roof", "wheels", "load_shape", "load_num")

NESTED_TRAIN_SCHEMA = record(
    train_id=STRING, cars=ArrayType(to_string_schema(CAR_SCHEMA))
)


def join_on_each_key(cars: DataFrame, trains: DataFrame) -> DataFrame:
    """Join the ``cars`` and ``trains`` views on each car's ``id`` and separately on ``train_id``.

    ``join_key`` records which key matched. Cars are scanned once for both keys.
    """
    keyed_cars = sql(
        "SELECT stack(2, 'id', id, 'train_id', train_id) AS (join_key, wanted_id), * FROM cars",
        cars=cars,
    )
    directions = sql("SELECT id AS matched_id, direction FROM trains", trains=trains)
    return join_lookup(keyed_cars, directions, "wanted_id", "matched_id").drop(
        "wanted_id"
    )


def cast_car_columns(cars: DataFrame) -> DataFrame:
    """Cast the numeric car columns; ``misfits`` lists the columns that failed to cast."""
    return cast_string_columns(cars, CAR_SCHEMA).withColumn(
        "misfits", F.array_join("misfits", ",")
    )


def audit_join_keys(cars: DataFrame, trains: DataFrame) -> DataFrame:
    """Return the train ids for which joining cars to trains drops or duplicates rows."""
    join_keys = cars.select("train_id", F.lit(True).alias("is_car")).union(
        trains.select("id", F.lit(False))
    )
    counts = join_keys.groupBy("train_id").agg(
        F.count_if("is_car").alias("car_rows"),
        F.count_if(~F.col("is_car")).alias("train_rows"),
    )
    problem = (
        F.when(F.col("train_rows") == 0, "no_train")
        .when(F.col("car_rows") == 0, "no_cars")
        .when(F.col("train_rows") > 1, "repeated_train")
    )
    audit_columns = {
        "joined_rows": F.col("car_rows") * F.col("train_rows"),
        "problem": problem,
    }
    return counts.withColumns(audit_columns).where(F.col("problem").isNotNull())


def nest_cars_by_train(cars: DataFrame, trains: DataFrame) -> DataFrame:
    """Return one row per train id with a sorted array of its full car records.

    Cars are sorted by numeric position, then id, then shape, with unparseable and null values last.
    """
    position = cells.parse_count(F.col("car_position"))
    sort_keys = {
        "_unplaced": position.isNull(),
        "_position": position,
        "_no_id": F.col("id").isNull(),
        "id": F.col("id"),
        "_no_shape": F.col("shape").isNull(),
        "shape": F.col("shape"),
    }
    return nest_children(
        trains.select(F.col("id").alias("train_id")).dropna().distinct(),
        cars.withColumns(sort_keys),
        on="train_id",
        order=list(sort_keys),
        child=F.struct(*CAR_SCHEMA.names),
        name="cars",
    )


def summarize_car_shapes(nested_trains: DataFrame) -> DataFrame:
    """Return each train's car count and ``|``-delimited car shapes, with nulls shown as ``?``."""
    return nested_trains.select(
        "train_id",
        F.size("cars").cast("long").alias("car_count"),
        F.array_join("cars.shape", "|", "?").alias("shapes"),
    )


def count_attributes_by_direction(cars: DataFrame, trains: DataFrame) -> DataFrame:
    """Return the count and share of cars with each attribute value, per direction."""
    combination_counts = (
        join_lookup(
            cars.select("train_id", *CAR_ATTRIBUTES),
            build_direction_lookup(trains),
            "train_id",
            "id",
        )
        .groupBy("direction", *CAR_ATTRIBUTES)
        .agg(F.sum("pairs").alias("pairs"))
    )
    counts = (
        combination_counts.unpivot(
            ["direction", "pairs"], list(CAR_ATTRIBUTES), "trait", "trait_value"
        )
        .groupBy("direction", "trait", "trait_value")
        .agg(F.sum("pairs").alias("car_count"))
    )
    totals = combination_counts.groupBy(F.col("direction").alias("of")).agg(
        F.sum("pairs").alias("total")
    )
    return counts.join(totals, F.col("direction").eqNullSafe(F.col("of"))).select(
        *counts.columns, (F.col("car_count") / F.col("total")).alias("share")
    )


def build_direction_lookup(trains: DataFrame) -> DataFrame:
    """Deduplicate trains by id and direction, keeping the row count as the weight ``pairs``."""
    return count_by(trains, "id", "direction", name="pairs")


def loads_per_train(cars: DataFrame) -> DataFrame:
    """Count ``cars`` and sum their load quantities as ``pieces``, per train id and load shape."""
    load_quantity = F.coalesce(cells.parse_count(F.col("load_num")), F.lit(0))
    grouped = cars.groupBy("train_id", "load_shape")
    return grouped.agg(F.count("*").alias("cars"), F.sum(load_quantity).alias("pieces"))


def aggregate_loads_by_direction(loads: DataFrame, directions: DataFrame) -> DataFrame:
    """Sum :func:`loads_per_train` output by direction and load shape.

    ``directions`` is the output of :func:`build_direction_lookup`.
    """
    car_count, load_total = (
        F.sum(F.col(name) * F.col("pairs")) for name in ("cars", "pieces")
    )
    return (
        loads.join(directions, F.col("train_id").eqNullSafe(F.col("id")))
        .groupBy("direction", "load_shape")
        .agg(car_count.alias("car_count"), load_total.alias("load_total"))
    )
