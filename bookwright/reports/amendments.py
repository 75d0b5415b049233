"""Trade amendment reports: version history, point-in-time books and amendments that need review."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, lit, struct, when

from bookwright.functions import rules
from bookwright.functions.times import as_utc
from bookwright.operators.reconcile import PROCESSING_ORDER, is_accepted, reconcile
from bookwright.operators.skew import salted_join
from bookwright.operators.sliced_window import max_before, min_after
from bookwright.schema import TERM_FIELDS, TRADE_FIELDS

_NUMERIC_TERMS = ("quantity", "price")


def version_history(events: DataFrame, book: DataFrame, run_date: date) -> DataFrame:
    """Return each accepted event with its validity interval (SCD Type 2 history)."""
    run = reconcile(events, book, run_date=run_date)
    accepted = run.classified().filter(is_accepted())
    return run.window.scan(accepted, valid_to=min_after(col("updated_at"))).select(
        "seq",
        "trade_id",
        "version",
        *TERM_FIELDS,
        col("updated_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def get_book_as_of(events: DataFrame, book: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the book that a run at ``as_of`` would produce from the events received by then."""
    as_of = as_utc(as_of)
    run = reconcile(
        events.filter(col("received_at") <= as_of), book, run_date=as_of.date()
    )
    return run.whole_book().select(*TRADE_FIELDS, col("seq").alias("source_seq"))


def _build_change_struct(name: str) -> Column:
    """Build a struct of a field's old and new values, or null if the field is unchanged."""
    old, new = col("replaced")[name], col(name)
    nulls = (lit(None), lit(None))
    text_pair, numeric_pair = (
        (nulls, (old, new)) if name in _NUMERIC_TERMS else ((old, new), nulls)
    )
    change = struct(
        lit(name).alias("field_name"),
        text_pair[0].cast("string").alias("old_text"),
        text_pair[1].cast("string").alias("new_text"),
        numeric_pair[0].cast("double").alias("old_number"),
        numeric_pair[1].cast("double").alias("new_number"),
    )
    return when(~old.eqNullSafe(new), change)


def get_field_changes(events: DataFrame, book: DataFrame, run_date: date) -> DataFrame:
    """Return one row per trade term that differs between an accepted event and the row it replaces."""
    run = reconcile(events, book, run_date=run_date)
    return (
        run.classified(replaced=max_before(run.contender(*TERM_FIELDS)))
        .filter(is_accepted() & col("replaced").isNotNull())
        .withColumn("change", explode(array(*map(_build_change_struct, TERM_FIELDS))))
        .filter(col("change").isNotNull())
        .select("seq", "trade_id", "version", "change.*")
    )


def find_stale_overwrites(
    events: DataFrame, book: DataFrame, run_date: date
) -> DataFrame:
    """Find stored trades that end up overwritten by an older event with the same version."""
    run = reconcile(events, book, run_date=run_date).carrying("price")
    stored_row = when(~col("is_event"), struct("version", "updated_at", "price"))
    return (
        run.current(stored=F.max(stored_row))
        .filter(col("version") == col("stored.version"))
        .filter(col("updated_at") < col("stored.updated_at"))
        .select(
            "trade_id",
            "version",
            col("seq").alias("event_seq"),
            col("stored.updated_at").alias("stored_updated_at"),
            col("updated_at").alias("event_updated_at"),
            col("stored.price").alias("stored_price"),
            col("price").alias("event_price"),
        )
    )


def find_reactivated_trades(
    events: DataFrame, book: DataFrame, run_date: date
) -> DataFrame:
    """Find matured stored trades that are reactivated by an accepted event.

    Events are checked against the stored version until one is accepted, so both the first and the
    last accepted event can be found by aggregation, without sorting a trade's events.
    """
    matured_trades = book.filter(rules.has_matured(run_date)).select(
        "trade_id",
        col("version").alias("stored_version"),
        col("maturity_date").alias("stored_maturity_date"),
    )
    live_events = events.filter(rules.is_complete() & ~rules.has_matured(run_date))
    stored_version = col("stored_version")
    return (
        salted_join(live_events, matured_trades, ["trade_id"], "seq")
        .filter(stored_version.isNull() | (col("version") >= stored_version))
        .groupBy(*matured_trades.columns)
        .agg(
            F.min(struct(*PROCESSING_ORDER)).alias("first"),
            F.max(struct("version", "updated_at", "seq", "maturity_date")).alias(
                "final"
            ),
        )
        .select(
            "trade_id",
            col("first.seq").alias("revived_by_seq"),
            stored_version,
            "stored_maturity_date",
            col("final.version").alias("new_version"),
            col("final.maturity_date").alias("new_maturity_date"),
            datediff("final.maturity_date", "stored_maturity_date").alias(
                "days_extended"
            ),
        )
    )
