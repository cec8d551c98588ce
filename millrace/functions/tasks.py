"""Row indexing within a Spark task."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row index within a task in its lower 33 bits.
_MAX_ROWS_PER_TASK = 1 << 33


def row_index_in_task() -> Column:
    """Return the zero-based index among the rows for which the task evaluates this column."""
    return F.monotonically_increasing_id() % _MAX_ROWS_PER_TASK
