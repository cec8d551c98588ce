"""Predict a user's salary from job title and country.

The prediction is the product of a title factor and a country factor. Both are fitted by alternating
least squares on one aggregated row per title and country. The factors remain DataFrames
throughout, so the model scales to any number of titles.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.execution import materialize
from millrace.operators.joins import join_lookup

# Stop when an iteration reduces the loss by at most this fraction of the total sum of squares.
_TOLERANCE = 1e-3

# Regularization: shrink each factor towards its prior by this many pseudo-users of mean salary.
_PRIOR_USERS = 0.3


def split() -> Column:
    """Assign unlabelled if there is no finite salary, test for ids divisible by 5, else train."""
    is_finite = F.abs("salary") < float("inf")
    train_or_test = F.when(F.col("id") % 5 == 0, "test").otherwise("train")
    return F.when(is_finite, train_or_test).otherwise("unlabelled").alias("split")


def estimate(users: DataFrame) -> DataFrame:
    """Return each user's ``split`` and ``estimated_salary``. Unseen categories use the prior."""
    users = users.select("id", split(), "salary", "title", "country")
    train = users.where(F.col("split") == "train")
    # Scale by the maximum absolute salary so that sums and squares cannot overflow.
    scale = train.agg(F.max(F.abs("salary"))).first()[0] or 1.0
    scaled_salary = F.col("salary") / scale
    metrics = Observation()
    group_stats = materialize(
        train.groupBy("title", "country")
        .agg(
            F.count("*").alias("users"),
            F.sum(scaled_salary).alias("paid"),
            F.sum(scaled_salary**2).alias("squares"),
        )
        .observe(
            metrics, *[F.sum(name).alias(name) for name in ("users", "paid", "squares")]
        )
    )
    user_count, salary_sum, sum_squares = (
        total or 0.0 for total in metrics.get.values()
    )
    mean = salary_sum / max(user_count, 1)
    title_factors, country_factors = _fit(
        group_stats, max(user_count, 1), mean, sum_squares
    )

    with_factors = join_lookup(users, title_factors, "title", keep_unmatched=True)
    with_factors = join_lookup(
        with_factors, country_factors, "country", keep_unmatched=True
    )
    product = F.coalesce("title_factor", F.lit(mean)) * F.coalesce(
        "country_factor", F.lit(1.0)
    )
    clamped = F.signum(product) * F.least(
        F.abs(product) * scale, F.lit(sys.float_info.max)
    )
    return with_factors.select(
        "id", "split", "salary", clamped.alias("estimated_salary")
    )


def compute_test_rmse(estimates: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a mean-training-salary baseline."""
    test_salary = F.when(F.col("split") == "test", F.col("salary"))
    train_mean = F.avg(F.when(F.col("split") == "train", F.col("salary")))
    return estimates.agg(
        F.count(test_salary).alias("test_users"),
        F.sqrt(F.avg((test_salary - F.col("estimated_salary")) ** 2)).alias("error"),
        F.sqrt(F.var_pop(test_salary) + (F.avg(test_salary) - train_mean) ** 2).alias(
            "baseline_error"
        ),
    )


def _fit(
    group_stats: DataFrame, user_count: int, mean: float, sum_squares: float
) -> tuple[DataFrame, DataFrame]:
    """Run alternating least squares to convergence. Steps are exact, so loss never increases."""
    mean_square = sum_squares / user_count or 1.0
    total_sum_squares = max(sum_squares - user_count * mean**2, 0.0)
    with_countries = group_stats.withColumn("country_factor", F.lit(1.0))
    previous_loss = math.inf
    while True:
        title_factors, _, title_penalty = _update_factors(
            with_countries, "title", "country", mean, _PRIOR_USERS
        )
        with_titles = join_lookup(group_stats, title_factors, "title")
        country_factors, error_reduction, country_penalty = _update_factors(
            with_titles, "country", "title", 1.0, _PRIOR_USERS * mean_square
        )
        loss = sum_squares - error_reduction + title_penalty + country_penalty
        if previous_loss - loss <= _TOLERANCE * total_sum_squares:
            return title_factors, country_factors
        with_countries = join_lookup(group_stats, country_factors, "country")
        previous_loss = loss


def _update_factors(
    group_stats: DataFrame,
    feature: str,
    fixed_feature: str,
    prior: float,
    reg_param: float,
) -> tuple[DataFrame, float, float]:
    """Solve for the factors of ``feature``, holding those of ``fixed_feature`` constant.

    Return the factors, the reduction in squared error and the regularization penalty.
    """
    fixed_factor = F.col(f"{fixed_feature}_factor")
    factor = F.col(f"{feature}_factor")
    metrics = Observation()
    dot_product = F.col("agreement")
    weight = F.col("weight")
    factors = materialize(
        group_stats.groupBy(feature)
        .agg(
            F.sum(fixed_factor * F.col("paid")).alias("agreement"),
            F.sum(fixed_factor**2 * F.col("users")).alias("weight"),
        )
        .withColumn(
            f"{feature}_factor",
            (dot_product + reg_param * prior) / (weight + reg_param),
        )
        .observe(
            metrics,
            F.sum(factor * (2 * dot_product - factor * weight)).alias("explained"),
            F.sum(reg_param * (factor - prior) ** 2).alias("penalty"),
        )
        .select(feature, factor)
    )
    return factors, metrics.get["explained"] or 0.0, metrics.get["penalty"] or 0.0
