"""Trade counts and gross notional for dashboards. A trade is live until it has matured."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    desc,
    greatest,
    grouping,
    least,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from bookwright.functions.amounts import exposure_totals, notional
from bookwright.functions.rules import all_present, has_matured
from bookwright.functions.times import EPOCH
from bookwright.operators.reconcile import reconcile_daily, run_dates
from bookwright.operators.spans import exposure_by_day
from bookwright.schema import DIMENSION_FIELDS

# Maturity ladder bands, mapped to their inclusive upper bound in days to maturity.
MATURITY_BANDS = {"MATURED": -1, "WEEK": 7, "MONTH": 30, "YEAR": 365}


def _to_epoch_day(day: date) -> int:
    return (day - EPOCH.date()).days


def live_exposure(book: DataFrame, run_date: date) -> DataFrame:
    """Return the live trade count and notional per portfolio."""
    return (
        book.filter(~has_matured(run_date)).groupBy("portfolio").agg(*exposure_totals())
    )


def live_exposure_cube(book: DataFrame, run_date: date) -> DataFrame:
    """Aggregate live exposure by every combination of portfolio, counterparty and instrument.

    Pre-aggregates at the finest grain so that the cube's 8x row expansion applies to totals, not trades.
    """
    base_totals = (
        book.filter(~has_matured(run_date))
        .groupBy(*DIMENSION_FIELDS)
        .agg(*exposure_totals())
    )
    flags = [f"by_{name}" for name in DIMENSION_FIELDS]
    cube = base_totals.cube(*DIMENSION_FIELDS).agg(
        *[
            (grouping(name) == 0).alias(flag)
            for name, flag in zip(DIMENSION_FIELDS, flags, strict=True)
        ],
        F.sum("trades").alias("trades"),
        F.sum("notional").alias("notional"),
    )
    return cube.select(*flags, *DIMENSION_FIELDS, "trades", "notional")


def exposure_by_maturity_band(book: DataFrame, run_date: date) -> DataFrame:
    """Return trade count, notional and share of portfolio notional per portfolio and maturity band."""
    days_to_maturity = datediff("maturity_date", lit(run_date))
    band = when(days_to_maturity.isNull(), "UNKNOWN")
    for name, max_days in MATURITY_BANDS.items():
        band = band.when(days_to_maturity <= max_days, name)
    band_totals = book.groupBy("portfolio", band.otherwise("LATER").alias("band")).agg(
        *exposure_totals()
    )
    portfolio_total = F.sum("notional").over(Window.partitionBy("portfolio"))
    return band_totals.withColumn(
        "portfolio_share", try_divide("notional", portfolio_total)
    )


def largest_counterparties(
    book: DataFrame, run_date: date, top_n: int = 5
) -> DataFrame:
    """Return each portfolio's ``top_n`` counterparties by live notional, with their share of the total."""
    live_trades = book.filter(
        ~has_matured(run_date) & all_present("portfolio", "counterparty")
    )
    counterparty_totals = live_trades.groupBy("portfolio", "counterparty").agg(
        *exposure_totals()
    )
    # Spark applies this limit in every task before the shuffle, so no task has to hold a full portfolio.
    rank_window = Window.partitionBy("portfolio").orderBy(
        desc("notional"), "counterparty"
    )
    ranked = counterparty_totals.withColumn("place", row_number().over(rank_window))
    top_counterparties = ranked.filter(col("place") <= top_n)
    portfolio_totals = live_trades.groupBy("portfolio").agg(
        F.sum(notional()).alias("whole")
    )
    share = try_divide("notional", "whole").alias("portfolio_share")
    return top_counterparties.join(portfolio_totals, "portfolio").select(
        "portfolio", "place", "counterparty", "trades", "notional", share
    )


def daily_open_trades(book: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Aggregate open trades (traded and not yet matured) per portfolio for each day in a date range."""
    open_trades = book.filter(col("trade_date") <= end_date).filter(
        col("maturity_date") >= start_date
    )
    clipped_bounds = {
        "first_day": unix_date(greatest("trade_date", lit(start_date))),
        # Clip to one day past the range so that a clipped trade is not counted as maturing.
        "last_day": least(unix_date("maturity_date"), lit(_to_epoch_day(end_date) + 1)),
    }
    daily_exposure = exposure_by_day(open_trades.withColumns(clipped_bounds))
    return daily_exposure.filter(col("day") <= _to_epoch_day(end_date)).select(
        "portfolio",
        date_from_unix_date("day").alias("open_on"),
        "trades",
        "notional",
        col("ending").alias("maturing"),
    )


def exposure_after_daily_runs(events: DataFrame, book: DataFrame) -> DataFrame:
    """Return live exposure per portfolio after each sequential daily run.

    The book is not rebuilt per day. Each state of a trade counts from the run that accepted it
    until it is replaced or matures.
    """
    run_days = [_to_epoch_day(day) for day in run_dates(events)]
    daily_runs = reconcile_daily(events, book).carrying(
        "portfolio", "quantity", "price"
    )
    bounds = {
        "first_day": coalesce(unix_date("accepted_on"), lit(min(run_days, default=0))),
        "last_day": least(
            unix_date("replaced_on") - 1,
            unix_date("maturity_date"),
            lit(max(run_days, default=0)),
        ),
    }

    def filter_run_days(start: Column, end: Column) -> Column:
        return F.filter(
            lit(run_days).cast("array<int>"), lambda day: day.between(start, end)
        )

    return exposure_by_day(
        daily_runs.daily_states().withColumns(bounds), filter_run_days
    ).select(
        date_from_unix_date("day").alias("run_date"), "portfolio", "trades", "notional"
    )
