"""Reports on the rejection audit table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    trunc,
    try_element_at,
    when,
    xxhash64,
)

from bookwright.functions import rules
from bookwright.functions.times import HOUR, utc_date
from bookwright.operators.sessions import partial_sessions
from bookwright.operators.skew import salted_join
from bookwright.schema import INVALID_MATURITY_DATE, LOWER_VERSION

WEEK_DAYS = 7


def _filter_timestamped(audit: DataFrame) -> DataFrame:
    return audit.filter(col("rejected_at").isNotNull())


def compute_daily_trend(audit: DataFrame) -> DataFrame:
    """Count rejections and distinct rejected trades per day and reason, with rolling 7-day counts.

    To count a trade once per window, each of its rejection dates covers only the days until its
    next one (``reach``). Counts are pre-aggregated by ``reach``, so only the aggregates are
    exploded across the following days.
    """
    per_trade = _filter_timestamped(audit).groupBy(
        "reason", "trade_id", utc_date("rejected_at").alias("day")
    )
    next_day = lead("day").over(Window.partitionBy("reason", "trade_id").orderBy("day"))
    counts_by_reach = (
        per_trade.count()
        .withColumn("reach", least(datediff(next_day, "day"), lit(WEEK_DAYS)))
        .groupBy("reason", "day", "reach")
        .agg(F.sum("count").alias("rejections"), count("*").alias("trades"))
    )
    day_offset = col("age")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    return (
        counts_by_reach.withColumn("age", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(date_add("day", day_offset).alias("rejected_on"), "reason")
        .agg(
            sum_if("rejections", day_offset == 0).alias("rejections"),
            sum_if("trades", day_offset == 0).alias("trades"),
            F.sum("rejections").alias("rejections_7d"),
            sum_if("trades", day_offset < col("reach")).alias("trades_7d"),
        )
        .filter(col("rejections").isNotNull())
    )


def find_retry_bursts(
    audit: DataFrame, gap: timedelta = HOUR, min_rejections: int = 3
) -> DataFrame:
    """Find sessions of repeated rejections per trade, with at most ``gap`` between consecutive ones."""
    ts = col("rejected_at")
    aggregations = {
        "rejections": count("*"),
        "too_low": count_if(col("reason") == LOWER_VERSION),
    }
    partials = partial_sessions(
        _filter_timestamped(audit).withColumns({"start": ts, "end": ts}),
        "trade_id",
        gap,
        aggregations,
        ["version"],
    )
    sessions = partials.groupBy(
        "trade_id", col("session_start").alias("first_rejected_at")
    ).agg(
        F.max("end").alias("last_rejected_at"),
        F.sum("rejections").alias("rejections"),
        F.sum("too_low").alias("lower_version"),
        count_distinct("version").alias("version_count"),
    )
    return sessions.filter(col("rejections") >= min_rejections)


def check_audit_integrity(audit: DataFrame) -> DataFrame:
    """Count records that are incomplete or inconsistent with their payload, per trade and finding."""
    reason = col("reason")
    payload = col("payload")

    def has_payload_mismatch(name: str) -> Column:
        return payload.isNotNull() & ~payload[name].eqNullSafe(col(name))

    was_live = payload["maturity_date"] >= utc_date("rejected_at")
    checks = {
        "NO_TIME": col("rejected_at").isNull(),
        "UNKNOWN_REASON": reason.isNull()
        | ~reason.isin(LOWER_VERSION, INVALID_MATURITY_DATE),
        "NO_PAYLOAD": payload.isNull(),
        "KEY_MISMATCH": has_payload_mismatch("trade_id"),
        "VERSION_MISMATCH": has_payload_mismatch("version"),
        "NOT_MATURED": (reason == INVALID_MATURITY_DATE) & was_live,
    }
    findings = array(
        *[when(condition, finding) for finding, condition in checks.items()]
    )
    return (
        audit.select("trade_id", "rejected_at", explode(findings).alias("finding"))
        .filter(col("finding").isNotNull())
        .groupBy("trade_id", "finding")
        .agg(
            count("*").alias("record_count"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )


def simulate_resubmissions(
    audit: DataFrame, book: DataFrame, run_date: date
) -> DataFrame:
    """Return the outcome of resubmitting each distinct audited payload alone to the current book."""
    payloads = audit.select(*[f"payload.{name}" for name in rules.REQUIRED_FIELDS])
    payload_counts = (
        payloads.filter(rules.is_complete())
        .groupBy(*rules.REQUIRED_FIELDS)
        .agg(
            count("*").alias("times_logged"),
            xxhash64(*rules.REQUIRED_FIELDS).alias("digest"),
        )
    )
    stored = book.select("trade_id", col("version").alias("stored_version"))
    reason = rules.rejection_reason(rules.has_matured(run_date), col("stored_version"))
    joined = salted_join(
        payload_counts, stored, ["trade_id"], "digest", "left", shaped_like=payloads
    )
    return joined.withColumn("outcome", rules.outcome(reason)).drop("digest")


def _generate_sampling_keys(id_cols: list[str], sample_size: int) -> Column:
    """Generate up to ``sample_size`` of the smallest sampling keys for a record's ``count`` copies.

    Each copy has an exponentially distributed key. The gaps between the order statistics of n such
    keys are also exponential, with rates n, n - 1 and so on, so the larger keys are never generated.
    """

    def append_next_key(keys: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(*id_cols, index), 11) + 1) / 2**53
        previous_key = coalesce(try_element_at(keys, lit(-1)), lit(0.0))
        return array_append(keys, previous_key - log(uniform) / (col("count") - index))

    indexes = sequence(lit(0), least("count", lit(sample_size)).cast("int") - 1)
    return aggregate(indexes, array().cast("array<double>"), append_next_key)


def sample_rejections(audit: DataFrame, sample_size: int = 25) -> DataFrame:
    """Uniformly sample ``sample_size`` rejections per month and reason, independent of row order."""
    id_cols = ["reason", "trade_id", "version", "rejected_at"]
    stratum = col("stratum")
    month_start = trunc(utc_date("rejected_at"), "month").alias("month_start")
    records = _filter_timestamped(audit).withColumn(
        "stratum", struct(month_start, "reason")
    )
    candidates = (
        records.groupBy(stratum, *id_cols)
        .count()
        .withColumn("ticket", explode(_generate_sampling_keys(id_cols, sample_size)))
    )
    # Spark applies this limit in every task before the shuffle, so no task has to hold a full stratum.
    row_number = F.row_number().over(
        Window.partitionBy(stratum).orderBy("ticket", *id_cols)
    )
    sampled = candidates.withColumn("draw_no", row_number).filter(
        col("draw_no") <= sample_size
    )
    stratum_sizes = records.groupBy(stratum).agg(count("*").alias("stratum_rows"))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*", "draw_no", "stratum_rows", "trade_id", "version", "rejected_at"
    )
