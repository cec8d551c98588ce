import math

import pytest
from pyspark.sql import functions as F

from millrace.jobs import salary_model, train_direction
from millrace.schemas import CAR_SCHEMA, to_string_schema
from millrace.sources.files import read_table
from tests.support import to_multiset, table

USER_SCHEMA = "id long, title string, country string, salary double"


def test_direction_model_beats_majority_baseline_without_label_leakage(
    spark, data_root
):
    cars_df = read_table(spark, f"{data_root}/sf0.01", "train_cars")
    trains_df = read_table(spark, f"{data_root}/sf0.01", "trains")
    predictions_df = train_direction.predict(cars_df, trains_df)
    metrics = train_direction.compute_test_accuracy(predictions_df).first()
    assert metrics.test_trains >= 150
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.2

    altered_labels = F.when(F.col("id").rlike("[05]$"), "east").otherwise(
        F.col("direction")
    )
    rerun_df = train_direction.predict(
        cars_df.repartition(5), trains_df.withColumn("direction", altered_labels)
    )
    assert to_multiset(rerun_df.drop("split", "label")) == to_multiset(
        predictions_df.drop("split", "label")
    )


@pytest.mark.parametrize(("known", "guess"), [([], "east"), ([("1", "west")], "west")])
def test_predicts_direction_for_every_train_with_few_or_no_labels(spark, known, guess):
    conflicting_rows = [("2", "east"), ("2", "west"), ("4", "east"), ("4", None)]
    invalid_rows = [*conflicting_rows, ("3", "East"), (None, "east")]
    trains_df = table(
        spark, "id string, direction string", [*known, *invalid_rows, ("15", "east")]
    )
    predictions_df = train_direction.predict(
        table(spark, to_string_schema(CAR_SCHEMA), [("2",) * 10]), trains_df
    )
    assert to_multiset(predictions_df) == to_multiset(
        [
            *[(train_id, "train", label, guess) for train_id, label in known],
            *[(train_id, "unlabelled", None, guess) for train_id in "234"],
            ("15", "test", "east", guess),
        ]
    )


def test_salary_model_beats_mean_baseline_on_test_split(spark, data_root):
    estimates_df = salary_model.estimate(
        read_table(spark, f"{data_root}/sf0.01", "user_profiles")
    )
    rows = estimates_df.collect()
    training_salaries = [row.salary for row in rows if row.split == "train"]
    test_rows = [row for row in rows if row.split == "test"]
    mean_salary = sum(training_salaries) / len(training_salaries)
    model_error = math.dist(
        [r.salary for r in test_rows], [r.estimated_salary for r in test_rows]
    )
    baseline_error = math.dist(
        [r.salary for r in test_rows], [mean_salary] * len(test_rows)
    )
    assert model_error <= 0.5 * baseline_error
    assert tuple(salary_model.compute_test_rmse(estimates_df).first()) == pytest.approx(
        (
            len(test_rows),
            model_error / len(test_rows) ** 0.5,
            baseline_error / len(test_rows) ** 0.5,
        )
    )


@pytest.mark.parametrize("salaries", [[], [0.0], [-5.0, 1e308, 1e308]])
def test_estimates_are_finite_for_empty_or_extreme_training_data(spark, salaries):
    unlabelled_rows = [
        (11, None, "", None),
        (12, "new", None, math.nan),
        (13, "a", "b", -math.inf),
    ]
    training_rows = [
        (user_id, "a", "b", salary) for user_id, salary in enumerate(salaries, 1)
    ]
    estimates_df = salary_model.estimate(
        table(
            spark, USER_SCHEMA, [*training_rows, *unlabelled_rows, (-5, "a", "b", 1.0)]
        )
    )
    rows_by_id = {row.id: row for row in estimates_df.collect()}
    assert [rows_by_id[user_id].split for user_id in (11, 12, 13, -5)] == [
        *["unlabelled"] * 3,
        "test",
    ]
    assert all(math.isfinite(row.estimated_salary) for row in rows_by_id.values())
    assert rows_by_id[13].estimated_salary == rows_by_id[-5].estimated_salary


def test_salary_model_fits_negative_salaries(spark):
    base_salaries = {"fined": -100.0, "ruined": -900.0, "paid": 500.0}
    country_factors = {"here": 1.0, "there": 2.0}
    # Use unbalanced groups so that the factors do not converge in a single iteration.
    groups = [
        (title, country) for title in base_salaries for country in country_factors
    ] + [("ruined", "there")] * 5
    users = [(user_id, *groups[user_id % 11]) for user_id in range(2200)]
    users_df = table(
        spark,
        USER_SCHEMA,
        [(*user, base_salaries[user[1]] * country_factors[user[2]]) for user in users],
    )
    for row in salary_model.estimate(users_df).collect():
        assert row.estimated_salary == pytest.approx(row.salary, rel=0.02)
