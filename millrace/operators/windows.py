"""Window functions that stay parallel on skewed data.

A standard window sends an entire group to one task. Here, a large group is split into contiguous
slices by sort key. The window is evaluated within each slice, and each row's partial result is
then merged with a summary of the group's other slices. There are at most two summaries per slice
boundary, so they are broadcast and the input rows are shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.execution import materialize
from millrace.operators.sampling import (
    SliceBoundaries,
    sample_slice_boundaries,
    group_hash,
)

_POSITION_COL = "_place"
_SLICE_COL = "_slice"
_TIE_BREAK_COL = "_tie_break"

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Measure:
    """A window function that can be computed per slice and then merged.

    ``within`` computes the partial result within one slice. ``summary`` aggregates a slice, given
    its sort key. ``across`` combines a group's summaries into an adjustment for each slice.
    ``merge`` applies that adjustment, which is null for an unsliced group, to the partial result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def row_number() -> Measure:
    """Return a measure for the 1-based row number within the group, as a 64-bit integer."""
    return Measure(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda sort_key: F.count("*"),
        across=lambda sizes, window: F.sum(sizes).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=lambda row_num, offset: row_num + F.coalesce(offset, F.lit(0)),
    )


def group_size() -> Measure:
    """Return a measure for the number of rows in the group."""
    return _group_aggregate(F.count("*"), F.sum)


def group_max(column: str) -> Measure:
    """Return a measure for the maximum non-null value in the group."""
    return _group_aggregate(F.max(column), F.max)


def group_min(column: str) -> Measure:
    """Return a measure for the minimum non-null value in the group."""
    return _group_aggregate(F.min(column), F.min)


def _group_aggregate(aggregate: Column, combine: Callable[[Column], Column]) -> Measure:
    return Measure(
        within=lambda window: aggregate.over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: aggregate,
        across=lambda partials, window: combine(partials).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=lambda slice_value, group_value: F.coalesce(group_value, slice_value),
    )


def running_max(column: str) -> Measure:
    """Return a measure for the maximum non-null value up to and including the current row."""
    return Measure(
        within=lambda window: F.max(column).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda sort_key: F.max(column),
        across=lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=F.greatest,
    )


def lag_row(*columns: str) -> Measure:
    """Return a measure for the previous row as a struct, or null for the group's first row."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def lead_row(*columns: str) -> Measure:
    """Return a measure for the next row as a struct, or null for the group's last row."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


def _adjacent_row(
    row: Column,
    shift: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> Measure:
    return Measure(
        within=lambda window: shift(row).over(window),
        summary=lambda sort_key: boundary_agg(row, sort_key),
        across=lambda boundary_rows, window: shift(boundary_rows).over(window),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered DataFrame for computing measures. Created by :func:`ordered_groups`."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _points: SliceBoundaries
    _is_dealt: bool = False

    def add(self, **measures: Measure) -> "OrderedGroups":
        """Add one column per measure."""
        if not self._points:
            return replace(self, _rows=self._within(self._rows, self._by, measures))

        # Assign slices round-robin. Hash partitioning would put several of them on one task.
        df = self._rows
        partitioned = (
            df if self._is_dealt else df.repartitionById(self._points.tasks, _SLICE_COL)
        )
        slice_keys = [*self._by, _SLICE_COL]
        adjustments = F.col("_others")
        join_condition = [
            F.col(name).eqNullSafe(adjustments[name]) for name in slice_keys
        ]
        result = (
            self._within(partitioned, slice_keys, measures)
            .join(F.broadcast(self._summaries(measures)), join_condition, "left")
            .withColumns(
                {
                    name: m.merge(F.col(name), adjustments[name])
                    for name, m in measures.items()
                }
            )
            .drop("_others")
        )
        return replace(self, _rows=result, _is_dealt=True)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Later measures see only the matching rows and need no further shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the measures added so far, without internal columns."""
        return self._rows.drop(_SLICE_COL, _TIE_BREAK_COL)

    def _within(
        self, df: DataFrame, partition_by: Sequence[str], measures: Measures
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self._order)
        return df.withColumns({name: m.within(window) for name, m in measures.items()})

    def _summaries(self, measures: Measures) -> DataFrame:
        """Return an ``_others`` struct of key and adjustments for each slice of a sliced group."""
        sort_key = F.struct(*self._order)
        window = Window.partitionBy(*self._by).orderBy(_SLICE_COL)
        return (
            self._rows.where(_is_sliced_group(self._by, self._points))
            .groupBy(*self._by, _SLICE_COL)
            .agg(*[m.summary(sort_key).alias(name) for name, m in measures.items()])
            .withColumns(
                {name: m.across(F.col(name), window) for name, m in measures.items()}
            )
            .select(F.struct("*").alias("_others"))
        )


def ordered_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` and order each group ascending, nulls first. An empty ``group_by`` is one group.

    ``df`` is sampled eagerly and read again for the summaries, so it should be a scan or a
    materialized table rather than the result of an expensive computation.
    """
    boundaries = sample_slice_boundaries(df, group_by, order_by)
    if boundaries.has_repeats():
        df = materialize(df.withColumn(_TIE_BREAK_COL, F.monotonically_increasing_id()))
        order_by = [*order_by, _TIE_BREAK_COL]
        boundaries = sample_slice_boundaries(df, group_by, order_by)
    if boundaries:
        df = _with_slice_id(df, group_by, order_by, boundaries)
    return OrderedGroups(df, group_by, order_by, boundaries)


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return ordered_groups(df, group_by, order_by).add(**{name: row_number()}).rows()


def with_group_min_max(
    df: DataFrame, group_by: Sequence[str], column: str, cut_along: Sequence[str]
) -> DataFrame:
    """Add the group's ``max_<column>`` and ``min_<column>`` to each of its rows.

    ``cut_along`` names columns that distinguish rows within a group, used to slice large groups.
    """
    measures = {f"max_{column}": group_max(column), f"min_{column}": group_min(column)}
    return ordered_groups(df, group_by, cut_along).add(**measures).rows()


def _is_sliced_group(group_by: Sequence[str], boundaries: SliceBoundaries) -> Column:
    return group_hash(group_by).isin(*boundaries.slices_by_group())


def _with_slice_id(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    boundaries: SliceBoundaries,
) -> DataFrame:
    """Add a slice ID: the number of boundaries at or before the row, or a group hash if unsliced.

    The binary search is unrolled into one projection per bit. A higher-order function would be
    shorter, but is interpreted instead of compiled and about twenty times slower.
    """
    boundary_array = boundaries.array()
    slice_id = F.col(_SLICE_COL)
    df = df.withColumns(
        {
            _POSITION_COL: F.struct(*group_by, *order_by),
            _SLICE_COL: F.when(_is_sliced_group(group_by, boundaries), 0),
        }
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_id = slice_id + (1 << bit)
        boundary_reached = F.try_element_at(boundary_array, candidate_id) <= F.col(
            _POSITION_COL
        )
        df = df.withColumn(
            _SLICE_COL, F.when(boundary_reached, candidate_id).otherwise(slice_id)
        )
    return df.drop(_POSITION_COL).withColumn(
        _SLICE_COL, F.coalesce(slice_id, F.hash(group_hash(group_by)))
    )
