"""Model queries. Results are approximate within error bounds, so there is no reference SQL."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from bookwright.models.amendment_risk import amendment_risks
from bookwright.models.anomalies import anomaly_scores
from bookwright.models.price_curve import fit_price_curves
from bookwright.models.segments import segment_counterparties
from bookwright.models.volume_forecast import forecast_volume
from bookwright.queries.sandbox import RUN_DATE, load_events_and_book
from bookwright.sources.dataset import read_table

SCORED_FROM = datetime(2026, 4, 29, tzinfo=UTC)
SCORED_UNTIL = datetime(2026, 5, 2, tzinfo=UTC)
FORECAST_FROM = datetime(2026, 4, 30, tzinfo=UTC)


def price_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on tenor per instrument, robust to mistyped prices."""
    return fit_price_curves(read_table(spark, data_dir, "trade_book"))


def amendment_risk_model(
    spark: SparkSession,
    data_dir: str,
    scored_from: datetime = SCORED_FROM,
    scored_until: datetime = SCORED_UNTIL,
) -> DataFrame:
    """Predict each new trade's probability of amendment within a day, to flag it as provisional."""
    return amendment_risks(
        read_table(spark, data_dir, "trade_events"), scored_from, scored_until
    )


def feed_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_FROM
) -> DataFrame:
    """Return 72 hourly forecast and actual event counts, for run sizing and feed monitoring."""
    return forecast_volume(read_table(spark, data_dir, "trade_events"), cutoff)


def counterparty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counterparties into four segments by arrival lag, data quality and resends."""
    return segment_counterparties(read_table(spark, data_dir, "trade_events"))


def amendment_anomaly_scores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank trades by anomaly score, based on price, quantity, counterparty and timing changes."""
    return anomaly_scores(*load_events_and_book(spark, data_dir), run_date)
