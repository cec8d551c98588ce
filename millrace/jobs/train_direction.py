"""Classify trains as eastbound or westbound from the attributes of their cars.

Binary features indicate which attribute values, and which pairs of body attributes, occur in any
car of a train, such as "a long car with a tarp roof". The model is a ridge classifier. Its normal
equations are sums of small integers, so fitting takes one pass and is independent of partitioning.
"""

from itertools import combinations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.jobs.trains import CAR_ATTRIBUTES
from millrace.operators.execution import materialize

EAST, WEST = "east", "west"

_BODY_ATTRIBUTES = ("shape", "len", "roof", "load_shape")

# Feature hashing bounds the size of the feature set, even for a train with millions of cars.
_FEATURE_HASH_BUCKETS = 1 << 16
_NUM_FEATURES = 512
_L2_PENALTY = 0.1


def label_and_split_trains(trains: DataFrame) -> DataFrame:
    """Return each train id's ``split`` and ``label``; the label is null unless all its rows agree.

    Labelled ids that end in 0 or 5 are held out for testing.
    """
    label = F.coalesce(
        *[
            F.when(F.every(F.col("direction").eqNullSafe(direction)), direction)
            for direction in (EAST, WEST)
        ]
    )
    labels = trains.dropna(subset="id").groupBy("id").agg(label.alias("label"))
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.right("id", F.lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    return labels.select(F.col("id").alias("train_id"), split.alias("split"), "label")


def predict(cars: DataFrame, trains: DataFrame) -> DataFrame:
    """Fit on the training split and add ``predicted`` to :func:`label_and_split_trains` output."""
    dataset = label_and_split_trains(trains).join(
        _extract_features(cars), "train_id", "left"
    )
    dataset = materialize(dataset.withColumn("clues", F.coalesce("clues", F.array())))
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    featurized = hashing_tf.transform(dataset)

    target = F.when(F.col("label") == EAST, 1.0).otherwise(-1.0).alias("eastness")
    training = featurized.where(F.col("split") == "train").select("features", target)
    if training.isEmpty():
        scored = featurized.withColumn("prediction", F.lit(0.0))
    else:
        ridge = LinearRegression(
            labelCol="eastness", solver="normal", regParam=_L2_PENALTY
        )
        scored = ridge.fit(training).transform(featurized)
    predicted = F.when(F.col("prediction") >= 0, EAST).otherwise(WEST)
    return materialize(
        scored.select("train_id", "split", "label", predicted.alias("predicted"))
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    is_test = F.col("split") == "test"
    is_east = (F.col("label") == EAST).cast("int")
    is_correct = (F.col("label") == F.col("predicted")).cast("int")
    test_east_rate = F.avg(F.when(is_test, is_east))
    is_east_majority = F.avg(F.when(F.col("split") == "train", is_east)) >= 0.5
    return predictions.agg(
        F.count_if(is_test).alias("test_trains"),
        F.avg(F.when(is_test, is_correct)).alias("accuracy"),
        F.when(is_east_majority, test_east_rate)
        .otherwise(1 - test_east_rate)
        .alias("baseline_accuracy"),
    )


def _extract_features(cars: DataFrame) -> DataFrame:
    attribute_sets = [
        *combinations(CAR_ATTRIBUTES, 1),
        *combinations(_BODY_ATTRIBUTES, 2),
    ]
    feature_hashes = [
        F.pmod(F.hash(F.lit(index), *attributes), F.lit(_FEATURE_HASH_BUCKETS))
        for index, attributes in enumerate(attribute_sets)
    ]
    filled = cars.fillna("", list(CAR_ATTRIBUTES))
    car_features = filled.select(
        "train_id", F.explode(F.array(*feature_hashes)).alias("clue")
    )
    return car_features.groupBy("train_id").agg(F.collect_set("clue").alias("clues"))
