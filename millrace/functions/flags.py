"""Flag rows with the names of the conditions they satisfy."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    flags = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    # Unlike array_compact, array_remove preserves whole-stage codegen.
    return F.array_remove(F.array(*flags).cast("array<string>"), "")
