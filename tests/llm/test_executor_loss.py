"""Stages that are run again after a loss must fit those that were not."""

import pytest
from pyspark.sql import functions as F

from millrace.llm import plans
from tests.support import collect_with_shuffle_loss, values


@pytest.mark.parametrize(
    "plan",
    [
        plans.cut_repeated_windows,
        plans.cut_repeated_bytes,
        plans.pack_documents,
        plans.shard_documents,
    ],
    ids=lambda plan: plan.__name__,
)
def test_results_survive_the_loss_of_all_shuffle_output(
    spark, data_root, no_broadcast, plan
):
    def whole_rows():
        return plan(spark, f"{data_root}/sf0.001").select(F.to_json(F.struct("*")))

    assert collect_with_shuffle_loss(whole_rows()) == sorted(values(whole_rows()))
