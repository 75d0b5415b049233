"""Anomaly scoring and ranking of trades based on their amendments.

The baseline is the empirical distribution of four signals over all amended trades. Each trade is
counted once, so a heavily amended trade cannot dominate it. A trade's score is the sum of its
signals' negative log tail probabilities, as in Li et al., "ECOD" (2022).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log10,
    log2,
    posexplode,
    struct,
    try_divide,
    when,
)

from bookwright.functions.amounts import is_finite
from bookwright.functions.times import seconds_between
from bookwright.operators.ranking import with_rank
from bookwright.operators.reconcile import is_accepted, reconcile
from bookwright.operators.sliced_window import max_before
from bookwright.session import materialize

SIGNALS = ("price", "size", "counterparty", "timing")

_MONITORED_FIELDS = ("version", "price", "quantity", "counterparty")

# Resolution of the log-scale signal histogram. Gives at most about 17,000 bands over all doubles.
_BANDS_PER_DOUBLING = 8


def _relative_change(name: str) -> Column:
    """Return the change relative to the smaller value, so a 10x drop and a 10x rise are equal."""
    old = col("replaced")[name].cast("double")
    new = col(name).cast("double")
    smaller = least(F.abs(old), F.abs(new))
    larger = greatest(F.abs(old), F.abs(new))
    change = try_divide(F.abs(new - old), when(smaller > 0, smaller).otherwise(larger))
    return when(is_finite(change), change).otherwise(0.0)


def amendment_signals(events: DataFrame, book: DataFrame, run_date: date) -> DataFrame:
    """Return the most extreme changes per amended trade. Duplicate rows are not amendments."""
    run = reconcile(events, book, run_date=run_date)
    replaced = col("replaced")
    has_changes = struct(*_MONITORED_FIELDS) != struct(
        *[f"replaced.{name}" for name in _MONITORED_FIELDS]
    )
    counterparty_changed = ~replaced["counterparty"].eqNullSafe(col("counterparty"))
    gap_seconds = F.abs(seconds_between("replaced.updated_at", "updated_at"))
    return (
        run.classified(replaced=max_before(run.contender(*_MONITORED_FIELDS)))
        .filter(is_accepted() & replaced.isNotNull() & has_changes)
        .groupBy("trade_id")
        .agg(
            count("*").alias("amendments"),
            F.max(_relative_change("price")).alias("price_move"),
            F.max(_relative_change("quantity")).alias("size_move"),
            count_if(counterparty_changed).alias("counterparty_changes"),
            F.min(gap_seconds).alias("shortest_gap"),
        )
    )


def _with_signal_bands(trades: DataFrame) -> DataFrame:
    """Bin each signal into a log-scale ``<signal>_band`` column. Higher bands are more extreme."""
    signal_values = {
        "price": col("price_move"),
        "size": col("size_move"),
        "counterparty": col("counterparty_changes"),
        "timing": coalesce(1 / (1 + col("shortest_gap")), lit(0.0)),
    }
    return trades.withColumns(
        {
            f"{signal}_band": floor(
                log2(signal_values[signal] + 1e-12) * _BANDS_PER_DOUBLING
            )
            for signal in SIGNALS
        }
    )


def _compute_surprisal(banded: DataFrame) -> DataFrame:
    """For each signal and band, compute -log10 of the fraction of trades at or above that band."""
    bands = posexplode(array(*[f"{signal}_band" for signal in SIGNALS]))
    counts = (
        banded.select(bands.alias("signal_no", "band"))
        .groupBy("signal_no", "band")
        .count()
    )
    window = Window.partitionBy("signal_no")
    trade_count = F.sum("count")
    surprisal = log10(
        trade_count.over(window) / trade_count.over(window.orderBy(desc("band")))
    )
    return counts.select("signal_no", "band", surprisal.alias("surprise"))


def anomaly_scores(events: DataFrame, book: DataFrame, run_date: date) -> DataFrame:
    """Return :func:`amendment_signals` with ``score``, ``leading_signal`` and ``anomaly_rank``.

    A score of 3 is equivalent to a single signal in the top 0.1% of amended trades.
    """
    trades = materialize(amendment_signals(events, book, run_date), "amendment-signals")
    scored = _with_signal_bands(trades)
    model = materialize(_compute_surprisal(scored), "amendment-model")
    for signal_no, signal in enumerate(SIGNALS):
        surprisal_lookup = model.filter(col("signal_no") == signal_no).select(
            col("band").alias(f"{signal}_band"), col("surprise").alias(signal)
        )
        scored = scored.join(broadcast(surprisal_lookup), f"{signal}_band")
    max_surprisal = greatest(*SIGNALS)
    leading = [
        when((max_surprisal > 0) & (col(signal) == max_surprisal), signal)
        for signal in SIGNALS
    ]
    # Rounding to three decimals limits the distinct scores to rank to the thousands.
    score = F.round(sum(map(col, SIGNALS)), 3)
    trade_scores = scored.select(
        *trades.columns,
        score.alias("score"),
        coalesce(*leading).alias("leading_signal"),
    )
    return with_rank(trade_scores, "score", "anomaly_rank")
