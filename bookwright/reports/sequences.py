"""Per-trade event sequence reports: duplicates, conflicts, version gaps and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    try_add,
    when,
)

from bookwright.functions.rules import all_present
from bookwright.functions.times import seconds_between
from bookwright.operators.reconcile import PROCESSING_ORDER
from bookwright.operators.sliced_window import SlicedWindow, max_before, max_overall
from bookwright.schema import TERM_FIELDS, TRADE_FIELDS


def _aggregate_group_bounds(
    events: DataFrame, keys: list[str], order_by: tuple[str, ...]
) -> DataFrame:
    """Return each group's ``event_count`` and its ``first`` and ``last`` ``order_by`` values."""
    sort_key = struct(*order_by)
    return events.groupBy(*keys).agg(
        count("*").alias("event_count"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )


def summarize_trades(events: DataFrame) -> DataFrame:
    """Return one row per trade, listing its distinct versions in processing order.

    Events are pre-aggregated by version, so ``collect_list`` holds only one entry per version.
    """
    complete_events = events.filter(all_present("trade_id", "version", "updated_at"))
    versions = _aggregate_group_bounds(
        complete_events, ["trade_id", "version"], PROCESSING_ORDER
    )
    first, last = F.min("first"), F.max("last")
    version_path = sort_array(collect_list("first"))["version"].cast("array<string>")
    return versions.groupBy("trade_id").agg(
        F.sum("event_count").alias("event_count"),
        first["seq"].alias("first_seq"),
        last["seq"].alias("last_seq"),
        first["updated_at"].alias("first_updated_at"),
        last["updated_at"].alias("last_updated_at"),
        F.max("version").alias("max_version"),
        array_join(version_path, ",").alias("version_path"),
    )


def find_version_conflicts(events: DataFrame) -> DataFrame:
    """Find trade versions received with conflicting terms, where one silently overrides another."""
    keys = ["trade_id", "version"]
    variants = _aggregate_group_bounds(
        events.filter(all_present(*keys)), [*keys, *TERM_FIELDS], ("updated_at", "seq")
    )
    version_stats = variants.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        count("*").alias("variant_count"),
        F.min("first")["seq"].alias("first_seq"),
        F.max("last")["seq"].alias("last_seq"),
    )
    return version_stats.filter(col("variant_count") > 1)


def find_missing_versions(events: DataFrame, book: DataFrame) -> DataFrame:
    """Find ranges of missing versions per trade, ignoring gaps below its stored version."""
    has_keys = all_present("trade_id", "version")
    event_versions = events.filter(has_keys).select("trade_id", "version", "seq")
    book_versions = book.filter(has_keys).select("trade_id", "version")
    version = col("version")
    previous = col("previous")
    stored_version = col("stored_version")
    windowed_df = SlicedWindow(event_versions, ["trade_id"], ["version", "seq"]).scan(
        event_versions.unionByName(book_versions, allowMissingColumns=True),
        previous=max_before(version),
        stored_version=max_overall(when(col("seq").isNull(), version)),
    )
    first_missing = try_add(previous, lit(1))
    return windowed_df.filter(
        (first_missing < version)
        & (stored_version.isNull() | (previous >= stored_version))
    ).select(
        "trade_id",
        first_missing.alias("first_missing"),
        (version - 1).alias("last_missing"),
    )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Find events that arrived after a newer update to the same trade, with the lag in seconds."""
    timestamped_events = events.filter(all_present("trade_id", "updated_at"))
    windowed_df = SlicedWindow(timestamped_events, ["trade_id"], ["seq"]).scan(
        timestamped_events, newest_before=max_before(col("updated_at"))
    )
    return windowed_df.filter(col("updated_at") < col("newest_before")).select(
        "seq",
        "trade_id",
        "version",
        "updated_at",
        "newest_before",
        seconds_between("updated_at", "newest_before").alias("seconds_behind"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its delivery count and ``seq`` range."""
    delivery_stats = events.groupBy(*TRADE_FIELDS).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("received_at").alias("first_received_at"),
        count("*").alias("copies"),
    )
    return delivery_stats.select(
        "first_seq", *TRADE_FIELDS, "last_seq", "first_received_at", "copies"
    )
