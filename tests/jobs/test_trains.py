from pyspark.sql import functions as F

from millrace.jobs import trains
from millrace.schemas import CAR_SCHEMA, to_string_schema
from tests.support import to_multiset, table, values


def cars(spark, *rows: dict):
    return table(
        spark,
        to_string_schema(CAR_SCHEMA),
        [tuple(map(row.get, CAR_SCHEMA.names)) for row in rows],
    )


def create_directions_df(spark, *rows: tuple):
    return table(spark, "id string, direction string", rows)


def test_both_joins_are_null_safe_and_compare_ids_as_strings(spark):
    joined_df = trains.join_on_each_key(
        cars(spark, {"id": "7", "train_id": "007"}, {"train_id": "7"}),
        create_directions_df(spark, ("7", "east"), (None, "west")),
    )
    assert to_multiset(
        joined_df.select("join_key", "id", "matched_id", "direction")
    ) == to_multiset(
        [
            ("id", "7", "7", "east"),
            ("id", None, None, "west"),
            ("train_id", None, "7", "east"),
        ]
    )


def test_join_key_audit_reports_first_issue_per_key(spark):
    audit_df = trains.audit_join_keys(
        cars(spark, *[{"train_id": key} for key in ("fine", "lost", None, None, None)]),
        create_directions_df(
            spark, *[(key, None) for key in ("fine", "idle", "idle", None, None)]
        ),
    )
    assert to_multiset(audit_df) == to_multiset(
        [
            ("lost", 1, 0, 0, "no_train"),
            ("idle", 0, 2, 0, "no_cars"),
            (None, 3, 2, 6, "repeated_train"),
        ]
    )


def test_cars_are_sorted_by_numeric_position_with_invalid_positions_last(spark):
    positioned_cars = [("2", "b", "A"), ("02", None, "B"), ("10", "a", "C")]
    ordered_cars = [*positioned_cars, ("rear", "a", "D"), (None, "a", None)]
    rows = [
        dict(zip(("car_position", "id", "shape"), car), train_id="1")
        for car in ordered_cars[::-1]
    ]
    nested_df = trains.nest_cars_by_train(
        cars(spark, *rows),
        create_directions_df(spark, ("1", "east"), ("1", "west"), ("2", None)),
    )
    assert to_multiset(trains.summarize_car_shapes(nested_df)) == to_multiset(
        [("1", 5, "A|B|C|D|?"), ("2", 0, "")]
    )


def test_long_train_is_written_as_single_record(spark, tmp_path):
    copies = F.explode(F.array_repeat("id", 100_001))
    cars_df = cars(spark, {"train_id": "0"}).withColumn("copy", copies)
    trains.nest_cars_by_train(
        cars_df, create_directions_df(spark, ("0", None))
    ).write.json(f"{tmp_path}/out")
    assert values(spark.read.json(f"{tmp_path}/out").select(F.size("cars"))) == [
        100_001
    ]


def test_cars_are_counted_once_per_duplicate_train_row(spark):
    counts_df = trains.count_attributes_by_direction(
        cars(spark, {"train_id": "1", "roof": "open"}, {"train_id": "2"}),
        create_directions_df(spark, *[("1", None)] * 3, ("2", None)),
    )
    assert to_multiset(counts_df.where("trait = 'roof'")) == to_multiset(
        [(None, "roof", "open", 3, 0.75), (None, "roof", None, 1, 0.25)]
    )
