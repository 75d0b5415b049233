"""Skew-tolerant running aggregates over ordered groups.

A standard window sorts each group in a single task. Here, hot groups are first range-partitioned
into slices. Each slice is windowed independently, then combined with the partial aggregates of the
other slices, which take one small row per slice. Other groups form a single slice and cost the same
as a standard window: one shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from bookwright.operators.skew import GroupSample, group_hash, sample_groups

SLICE = "_slice"

_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class Frame(Enum):
    """The window frame of a measure, relative to the current row."""

    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Measure:
    """A window aggregate of ``value``, with a function to combine two partial results."""

    value: Column
    frame: Frame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the measure as a standard window expression."""
        # Spark evaluates a frame that ends at the last row in quadratic time; reverse the order.
        direction = desc if self.frame is Frame.AFTER else asc
        end = Window.unboundedFollowing if self.frame is Frame.WHOLE else -1
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def max_before(value: Column) -> Measure:
    """Return the maximum non-null value in the group's preceding rows, or null if there is none."""
    return Measure(value, Frame.BEFORE, F.max, greatest)


def min_before(value: Column) -> Measure:
    """Return the minimum non-null value in the group's preceding rows, or null if there is none."""
    return Measure(value, Frame.BEFORE, F.min, least)


def min_after(value: Column) -> Measure:
    """Return the minimum non-null value in the group's following rows, or null if there is none."""
    return Measure(value, Frame.AFTER, F.min, least)


def sum_before(value: Column) -> Measure:
    """Return the sum over the group's preceding rows, or null for its first row."""
    return Measure(value, Frame.BEFORE, F.sum, _add)


def max_overall(value: Column) -> Measure:
    """Return the maximum non-null value in the entire group."""
    return Measure(value, Frame.WHOLE, F.max, greatest)


def sum_overall(value: Column) -> Measure:
    """Return the sum over the entire group."""
    return Measure(value, Frame.WHOLE, F.sum, _add)


def _find_slice_boundaries(
    sample: GroupSample, order: Sequence[str]
) -> tuple[Column, list[int]]:
    """Return evenly spaced hot group boundaries as a sorted constant array, and each one's group.

    Boundaries are collected once so that they are identical across tasks and retries.
    """
    window = Window.partitionBy("group")
    numbered = sample.rows.select(
        struct("group", *order).alias("position"),
        row_number().over(window.orderBy(*order)).alias("number"),
        count("*").over(window).alias("sampled"),
    )
    is_bound = (col("sampled") >= sample.hot_from) & (
        col("number") % sample.per_slice == 0
    )
    bounds = numbered.filter(is_bound).select(
        "position.group", to_json("position", _EXACT_TIMES)
    )
    boundary_rows = bounds.collect()
    as_json = lit(f"[{','.join(position for _, position in boundary_rows)}]")
    positions = from_json(
        as_json, ArrayType(numbered.schema["position"].dataType), _EXACT_TIMES
    )
    return sort_array(positions), [row["group"] for row in boundary_rows]


class SlicedWindow:
    """A window partitioned by ``keys`` in ascending ``order``, with hot groups split into slices.

    ``df`` is sampled once at construction to find the slice boundaries. :meth:`scan` accepts any
    DataFrame with the same key and order columns. Rows that tie on ``order`` cannot be split across
    slices, so ``order`` should end with a unique column. Null is a valid key and sorts first.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        sample = sample_groups(df, keys, order, row_count)
        self._cuts, self._cut_groups = (
            _find_slice_boundaries(sample, order) if sample else (None, [])
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any group was large enough to be split."""
        return bool(self._cut_groups)

    @property
    def _is_hot(self) -> Column:
        return group_hash(self._keys).isin(sorted(set(self._cut_groups)))

    def scan(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure to ``df`` as a column named after its keyword.

        The result may include the internal ``_slice`` column, which lets a subsequent scan reuse
        this scan's shuffle.
        """
        if not self.is_sliced:
            return self._scan_groups(df, self._keys, measures)
        if SLICE not in df.columns:
            df = df.withColumn(SLICE, self._slice_number())
        partials = self._scan_groups(df, [*self._keys, SLICE], measures)
        # Safe to broadcast: one row per hot group slice, bounded by the sample size.
        other_slices = broadcast(self._other_slices(df, measures))
        joined = partials.join(
            other_slices, struct(*self._keys, SLICE) == col("_of"), "left"
        )
        combined = {
            name: measure.combine(col(name), col("_others")[name])
            for name, measure in measures.items()
        }
        return joined.withColumns(combined).drop("_of", "_others")

    def _scan_groups(
        self, df: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
    ) -> DataFrame:
        return df.withColumns(
            {
                name: measure.over(keys, self._order)
                for name, measure in measures.items()
            }
        )

    def _slice_number(self) -> Column:
        """Count the boundaries at or before each row by binary search; 0 outside hot groups."""
        position = struct(group_hash(self._keys).alias("group"), *self._order)
        strides = [
            1 << bit for bit in reversed(range(len(self._cut_groups).bit_length()))
        ]

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                can_advance = try_element_at(self._cuts, index + stride) <= target
                return when(can_advance, index + stride).otherwise(index)

            return F.aggregate(lit(strides), lit(0), advance)

        # Pass the position as a lambda argument so it is built once per row, not once per stride.
        return when(
            self._is_hot, transform(array(position), binary_search)[0]
        ).otherwise(0)

    def _other_slices(self, df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """For each hot group slice, compute the other slices' contribution to each measure."""
        hot_slices = df.filter(self._is_hot).groupBy(*self._keys, SLICE)
        slice_aggs = hot_slices.agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )

        def agg_other_slices(name: str, measure: Measure) -> Column:
            def agg_over(frame: Frame) -> Column:
                return replace(measure, value=col(name), frame=frame).over(
                    self._keys, [SLICE]
                )

            if measure.frame is Frame.WHOLE:
                return measure.combine(
                    agg_over(Frame.BEFORE), agg_over(Frame.AFTER)
                ).alias(name)
            return agg_over(measure.frame).alias(name)

        return slice_aggs.select(
            struct(*self._keys, SLICE).alias("_of"),
            struct(*[agg_other_slices(*item) for item in measures.items()]).alias(
                "_others"
            ),
        )
