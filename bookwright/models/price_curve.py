"""Least absolute deviations (LAD) regression of price on tenor for each instrument.

LAD is robust to outliers such as mistyped prices, but has no closed-form solution. Following
Park and Klabjan, "An aggregate and iterative disaggregate algorithm" (2016), Spark aggregates an
instrument's trades into grid cells around a candidate line, and the line is refitted to the cell
centroids. The centroid error is a lower bound for any line, and the cell extents give an upper
bound for the fitted one. Until the bounds converge, the grid is rebuilt around the fitted line. Its
resolution is fixed; only cells crossed by an earlier line are split along that line. This makes the
lower bound exact at every previous candidate, so none is repeated and the bounds must converge.
"""

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    datediff,
    first,
    lit,
    log2,
    percentile_approx,
    signum,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from bookwright.functions.amounts import has_valid_price
from bookwright.operators.skew import salted_join
from bookwright.session import materialize, scratch_tables

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The mean error may exceed the optimum by the relative tolerance plus the absolute tolerance.
RELATIVE_TOLERANCE = 0.008
ABSOLUTE_TOLERANCE = 5e-7

# Grid cells per doubling of the distance from the candidate line.
_RESOLUTION = 8

# Only rounding error can prevent convergence. Stop and use the best line found after this many
# consecutive passes in which the gap between the bounds stays above this ratio of its minimum.
_MAX_STALLED_PASSES = 8
_IMPROVEMENT_RATIO = 0.999

_FIT_SCHEMA = """instrument string, base double, slope double, middle double, settled boolean,
    tried array<struct<base: double, slope: double, error: double>>, gap double, idle int"""


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]]


def fit_weighted_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of the weighted LAD fit, using golden-section search."""

    def compute_error(slope: float) -> float:
        residuals = y - slope * x
        return (
            weights * np.abs(residuals - _weighted_median(residuals, weights))
        ).sum()

    x_spread = (weights * np.abs(x - _weighted_median(x, weights))).sum()
    # Any steeper line has a higher error than the best horizontal line.
    max_slope = 2 * compute_error(0.0) / x_spread if x_spread else 0.0
    near = -max_slope
    far = max_slope
    inv_phi = (np.sqrt(5) - 1) / 2
    best_slope = far + inv_phi * (near - far)
    best_error = compute_error(best_slope)
    for _ in range(60):
        candidate = best_slope + (1 - inv_phi) * (far - best_slope)
        if (candidate_error := compute_error(candidate)) < best_error:
            near = best_slope
            best_slope = candidate
            best_error = candidate_error
        else:
            near, far = candidate, near
    return _weighted_median(y - best_slope * x, weights), best_slope


def _refit(cells: pa.Table, fits: pa.Table) -> pa.Table:
    """Update one instrument's candidate line and check the error bounds for convergence."""
    stats = {
        name: cells[name].to_numpy()
        for name in cells.column_names
        if name != "instrument"
    }
    weights = stats["trades"] / stats["trades"].sum()
    base_delta, slope_delta = fit_weighted_line(
        stats["tenor"], stats["residual"], weights
    )

    delta = base_delta + slope_delta * np.stack(
        [stats["min_tenor"], stats["max_tenor"]]
    )
    low = stats["min_residual"] - delta.max(axis=0)
    high = stats["max_residual"] - delta.min(axis=0)
    mean = stats["residual"] - base_delta - slope_delta * stats["tenor"]
    # In a cell crossed by the line, the worst case has all trades at the two residual extremes.
    max_error = np.abs(mean)
    crossed = (low < 0) & (high > 0)
    high_fraction = (mean[crossed] - low[crossed]) / (high[crossed] - low[crossed])
    max_error[crossed] = (
        high_fraction * high[crossed] - (1 - high_fraction) * low[crossed]
    )

    search_error = 1e-11 * (weights * np.abs(stats["residual"])).sum()
    lower_bound = (weights * np.abs(mean)).sum() - search_error
    upper_bound = (weights * max_error).sum()

    (fit,) = fits.to_pylist()
    line = {
        "base": fit["base"] + base_delta,
        "slope": fit["slope"] + slope_delta,
        "error": upper_bound,
    }
    history = [*fit["tried"], line]
    stalled_passes = (
        0
        if upper_bound - lower_bound < _IMPROVEMENT_RATIO * fit["gap"]
        else fit["idle"] + 1
    )
    has_converged = (
        upper_bound <= lower_bound * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
    )
    is_finished = bool(has_converged or stalled_passes >= _MAX_STALLED_PASSES)
    selected = (
        min(history, key=lambda candidate: candidate["error"]) if is_finished else line
    )
    fit |= {
        "base": selected["base"],
        "slope": selected["slope"],
        "middle": _weighted_median(stats["tenor"], weights),
        "settled": is_finished,
        "tried": history,
        "gap": min(fit["gap"], upper_bound - lower_bound),
        "idle": stalled_passes,
    }
    return pa.Table.from_pylist([fit], fits.schema)


def _residual(line: Column | None = None) -> Column:
    """Return the price residual against ``line``, by default the row's ``base`` and ``slope``."""
    line = struct("base", "slope") if line is None else line
    return col("price") - (line["base"] + line["slope"] * col("tenor"))


def _bin_points(points: DataFrame) -> DataFrame:
    """Aggregate points into a log-log grid whose size is independent of the number of trades."""

    def to_log_bin(distance: Column, min_scale: float) -> Column:
        log_distance = log2(F.abs(distance) + min_scale) - log2(lit(min_scale))
        return signum(distance) * ceil(log_distance * _RESOLUTION)

    cells = points.withColumn("residual", _residual()).groupBy(
        "instrument",
        to_log_bin(col("tenor") - col("middle"), 1.0).alias("across"),
        to_log_bin(col("residual"), ABSOLUTE_TOLERANCE).alias("up"),
        transform("tried", lambda line: _residual(line) > 0).alias("sides"),
    )
    cell_stats = [
        aggregate(name).alias(f"{prefix}{name}")
        for name in ("tenor", "residual")
        for prefix, aggregate in (("", avg), ("min_", F.min), ("max_", F.max))
    ]
    return cells.agg(count("*").alias("trades"), *cell_stats).drop(
        "across", "up", "sides"
    )


def fit_price_curves(book: DataFrame, min_trades: int = 10) -> DataFrame:
    """Fit a line for each instrument with at least ``min_trades`` valid trades.

    The mean absolute error of each line is within 1% of the optimum.
    """
    tenor = datediff("maturity_date", "trade_date").cast("double")
    points = book.filter(
        col("instrument").isNotNull() & has_valid_price() & (tenor >= 0)
    ).select("trade_id", "instrument", "price", tenor.alias("tenor"))
    point_count = points.count()

    def join_points(fits: DataFrame) -> DataFrame:
        return salted_join(
            points, fits, ["instrument"], "trade_id", row_count=point_count
        )

    initial_fits = points.groupBy("instrument").agg(
        percentile_approx("price", 0.5, 100).alias("base"),
        lit(0.0).alias("slope"),
        percentile_approx("tenor", 0.5, 100).alias("middle"),
        count("*").alias("trades"),
    )
    pending = initial_fits.filter(col("trades") >= min_trades).withColumns(
        {
            "tried": array(),
            "gap": lit(float("inf")),
            "idle": lit(0),
            "settled": lit(False),
        }
    )
    schema = StructType.fromDDL(_FIT_SCHEMA)
    pending = pending.select(
        *[col(field.name).cast(field.dataType) for field in schema]
    )
    with scratch_tables(book.sparkSession, "price-lines") as checkpoint:
        pending = checkpoint(pending)
        finished = [pending.filter("settled")]
        while not pending.isEmpty():
            cells = _bin_points(join_points(pending)).groupBy("instrument")
            fits = checkpoint(
                cells.cogroup(pending.groupBy("instrument")).applyInArrow(
                    _refit, schema
                )
            )
            finished.append(fits.filter("settled"))
            pending = fits.filter(~col("settled"))
        fits = materialize(reduce(DataFrame.unionByName, finished), "price-lines")

    by_instrument = join_points(fits).groupBy("instrument")
    return by_instrument.agg(
        count("*").alias("trades"),
        first("base").alias("base_price"),
        first("slope").alias("price_per_day"),
        avg(F.abs(_residual())).alias("mean_abs_error"),
    )
