"""Per-event outcomes of the business rules, and summary reports built on them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from bookwright.functions import rules
from bookwright.functions.times import seconds_between, utc_date
from bookwright.operators.merge import with_book_row_count
from bookwright.operators.ranking import with_rank
from bookwright.operators.reconcile import (
    PROCESSING_ORDER,
    is_accepted,
    reconcile,
    reconcile_daily,
)
from bookwright.operators.skew import salted_join
from bookwright.operators.sliced_window import (
    SlicedWindow,
    max_before,
    min_after,
    sum_before,
)
from bookwright.schema import LOWER_VERSION
from bookwright.session import materialize


def _event_number() -> Column:
    return (coalesce("events_before", lit(0)) + 1).alias("event_no")


def join_stored_trades(events: DataFrame, book: DataFrame) -> DataFrame:
    """Left join events to their stored trades and compare versions before any rule is applied."""
    stored_cols = ("version", "maturity_date", "status")
    stored = book.select("trade_id", struct(*stored_cols).alias("stored"))
    version = col("version")
    stored_version = col("stored.version")
    version_comparison = (
        when(col("stored").isNull(), "NEW")
        .when(version < stored_version, "LOWER")
        .when(version == stored_version, "SAME")
        .when(version > stored_version, "HIGHER")
        .otherwise("UNKNOWN")
    )
    return salted_join(events, stored, ["trade_id"], "seq", "left").select(
        "seq",
        "trade_id",
        version,
        *[col("stored")[name].alias(f"stored_{name}") for name in stored_cols],
        version_comparison.alias("standing"),
    )


def number_events(events: DataFrame) -> DataFrame:
    """Number each trade's complete events in processing order, starting at 1."""
    complete_events = events.filter(rules.is_complete())
    with_counts = SlicedWindow(complete_events, ["trade_id"], PROCESSING_ORDER).scan(
        complete_events, events_before=sum_before(lit(1))
    )
    return with_counts.select("trade_id", *PROCESSING_ORDER, _event_number())


def event_outcomes(
    events: DataFrame, book: DataFrame | None, run_date: date
) -> DataFrame:
    """Return each event's number within its trade, the version it was checked against and its outcome."""
    classified = reconcile(events, book, run_date=run_date).events(
        events_before=sum_before(col("is_event").cast("bigint"))
    )
    return classified.select(
        "seq",
        "trade_id",
        "version",
        _event_number(),
        "current_version",
        rules.outcome().alias("outcome"),
    )


def resolution_times(events: DataFrame, book: DataFrame, run_date: date) -> DataFrame:
    """Return each rejection with its trade's next accepted event, if any, and the time to resolution."""
    run = reconcile(events, book, run_date=run_date)
    with_next_accepted = run.window.scan(
        run.events(), resolver=min_after(when(is_accepted(), struct(*run.order)))
    )
    return with_next_accepted.filter(col("reason").isNotNull()).select(
        "seq",
        "trade_id",
        "reason",
        col("resolver.seq").alias("resolved_by_seq"),
        col("resolver.version").alias("resolved_version"),
        seconds_between("updated_at", "resolver.updated_at").alias(
            "seconds_to_resolve"
        ),
    )


def compute_ordering_impact(
    events: DataFrame, book: DataFrame, run_date: date
) -> DataFrame:
    """Compare each trade's lower-version rejection counts in time order and in version order.

    In version order no event has a lower version than an earlier one, so only the stored version
    can cause a rejection and no second sort is needed.
    """
    classified = reconcile(events, book, run_date=run_date).events(
        stored_version=max_before(when(~col("is_event"), col("version")))
    )
    is_lower_version = col("reason") == LOWER_VERSION
    is_below_stored = is_lower_version & (col("version") < col("stored_version"))
    per_trade = classified.groupBy("trade_id").agg(
        count("*").alias("event_count"),
        count_if(is_lower_version).alias("time_order_rejections"),
        count_if(is_below_stored).alias("version_order_rejections"),
    )
    return per_trade.filter(col("time_order_rejections") > 0)


def counterparty_scorecard(
    events: DataFrame, book: DataFrame, run_date: date
) -> DataFrame:
    """Count each counterparty's rejected events by reason and rank by total rejections."""
    classified = reconcile(events, book, run_date=run_date).events()
    rejection_stats = classified.groupBy("counterparty").agg(
        count("*").alias("event_count"),
        *rules.rejection_counts(),
        (count("reason") / count("*")).alias("rejection_rate"),
        count("reason").alias("rejections"),
    )
    # The ranking column has low cardinality: counts that sum to n have at most sqrt(2n) + 1 distinct values.
    ranked = with_rank(
        materialize(rejection_stats, "scorecard"), "rejections", "rejection_rank"
    )
    return ranked.drop("rejections")


def control_totals(events: DataFrame, book: DataFrame) -> DataFrame:
    """Return event counts by outcome and the book's row count for each sequential daily run."""
    daily_runs = reconcile_daily(events, book)
    outcome = (
        when(col("reason") == LOWER_VERSION, "lower_version")
        .when(col("reason").isNotNull(), "invalid_maturity")
        .when(col("has_current").isNull(), "inserted")
        .when(col("version") == col("current_version"), "replaced")
        .otherwise("upgraded")
    )
    classified = daily_runs.events(
        has_current=max_before(when(daily_runs.eligible, True))
    )
    outcome_names = (
        "invalid_maturity",
        "lower_version",
        "inserted",
        "replaced",
        "upgraded",
    )
    outcome_counts = classified.groupBy("run_date").agg(
        *[count_if(outcome == name).alias(name) for name in outcome_names]
    )
    # Count from the input rather than the outcomes so that the totals are an independent check.
    input_counts = events.groupBy(utc_date("received_at").alias("run_date")).agg(
        count("*").alias("received"), count_if(~rules.is_complete()).alias("skipped")
    )
    return with_book_row_count(
        input_counts.join(outcome_counts, "run_date", "left").fillna(0),
        book,
        "run_date",
    )
