import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from millrace.operators.joins import BROADCAST_BYTES_SETTING
from millrace.operators.sampling import MIN_SLICE_ROWS_SETTING
from millrace.session import build_session, settings

pytest.register_assert_rewrite("tests.support")

# Each example runs a Spark job, so use few examples with many values in each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving to expose any UTC assumptions."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so a group of a few dozen rows is split across tasks."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins."""
    thresholds = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield
