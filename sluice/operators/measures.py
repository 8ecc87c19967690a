"""Window functions and the steps needed to compute them when a key is split into slices."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class Measure:
    """A window function over the ordered rows of one key."""

    within: Callable[[WindowSpec], Column]
    """Compute the local result over the rows in a single task."""


@dataclass(frozen=True)
class CarryOverMeasure(Measure):
    """A measure where each slice needs one summary value from each other slice of the same key."""

    summary: Callable[[Column], Column]
    """Aggregate a slice to its summary value, given the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the summaries of the other slices."""
    combine: Callable[[Column, Column], Column]
    """Merge the ``within`` and ``carry`` results, either of which may be null."""


@dataclass(frozen=True)
class TrailingMeasure(Measure):
    """A measure over at most ``depth`` preceding rows."""

    depth: int


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def running_sum(value: Column) -> Measure:
    """Return the cumulative sum of ``value`` through the current row, ignoring nulls."""
    return CarryOverMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(_FIRST, -1)
        ),
        combine=_null_safe_add,
    )


def row_number() -> Measure:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> Measure:
    """Return the cumulative maximum of ``value`` through the current row, ignoring nulls."""
    return CarryOverMeasure(
        within=lambda window: F.max(value).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda _: F.max(value),
        carry=lambda maxima, slice_window: F.max(maxima).over(
            slice_window.rowsBetween(_FIRST, -1)
        ),
        combine=F.greatest,
    )


def total(value: Column) -> Measure:
    """Return the sum of ``value`` over all rows of the key. ``value`` must be non-null."""
    return CarryOverMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(_FIRST, _LAST)
        )
        - sums,
        combine=_null_safe_add,
    )


def lag(value: Column) -> Measure:
    """Return the previous ``value``, or null for a key's first row. ``value`` must be non-null."""
    return CarryOverMeasure(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda last_values, slice_window: F.lag(last_values).over(slice_window),
        combine=F.coalesce,
    )


def lead(value: Column) -> Measure:
    """Return the next ``value``, or null for a key's last row. ``value`` must be non-null."""
    return CarryOverMeasure(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first_values, slice_window: F.lead(first_values).over(
            slice_window
        ),
        combine=F.coalesce,
    )


def trailing_sum(value: Column, depth: int) -> Measure:
    """Return the sum of ``value`` over up to ``depth`` preceding rows, or null if none exist."""
    return TrailingMeasure(
        lambda window: F.sum(value).over(window.rowsBetween(-depth, -1)), depth
    )
