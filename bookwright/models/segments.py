"""K-means segmentation of counterparties by their event submission patterns."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    var_pop,
)

from bookwright.functions.rules import all_present, has_matured
from bookwright.functions.times import utc_date
from bookwright.operators.sliced_window import SlicedWindow, sum_before, sum_overall
from bookwright.reports.feed import is_late
from bookwright.session import materialize

SHARES = ("late_share", "matured_share", "repeat_share")

# Stop when another iteration would reduce the clustering cost by less than this fraction.
_TOLERANCE = 0.005


def counterparty_features(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Return the shares of late, matured and repeated events per counterparty.

    Counterparties with fewer than ``min_events`` valid events are excluded.
    """
    valid = events.filter(
        all_present("counterparty", "trade_id", "maturity_date", "updated_at")
    )
    count = F.count("*")
    features = valid.groupBy("counterparty").agg(
        count.alias("event_count"),
        (count_if(is_late()) / count).alias("late_share"),
        (count_if(has_matured(utc_date("received_at"))) / count).alias("matured_share"),
        (1 - count_distinct("trade_id") / count).alias("repeat_share"),
    )
    return features.filter(col("event_count") >= min_events)


def _init_segments_by_lateness(features: DataFrame, num_segments: int) -> DataFrame:
    """Assign an initial ``segment`` using equal-sized buckets in ascending ``late_share`` order."""
    ranked = SlicedWindow(features, [], ["late_share", "counterparty"]).scan(
        features, ahead=sum_before(lit(1)), everyone=sum_overall(lit(1))
    )
    segment = floor(num_segments * coalesce("ahead", lit(0)) / col("everyone")).cast(
        "int"
    )
    return ranked.select(*features.columns, segment.alias("segment"))


def _nearest_centroid(centroids: list[Row]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""

    def build_candidate(centroid: Row) -> Column:
        distance = sum(F.pow(col(name) - centroid[name], 2) for name in SHARES)
        return struct(
            distance.alias("distance"), lit(centroid.segment).alias("segment")
        )

    return array_min(array(*map(build_candidate, centroids)))


def _compute_centroids_and_cost(assignments: DataFrame) -> tuple[list[Row], float]:
    """Return the segment centroids and the total within-cluster sum of squares."""
    segment_stats = assignments.groupBy("segment").agg(
        # Round so that floating-point summation order across tasks cannot change the assignments.
        *[F.round(avg(name), 12).alias(name) for name in SHARES],
        (sum(var_pop(name) for name in SHARES) * F.count("*")).alias("cost"),
    )
    centroids = segment_stats.collect()
    return centroids, sum(centroid.cost for centroid in centroids)


def segment_counterparties(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return :func:`counterparty_features` with each row's k-means cluster as ``segment``.

    Lloyd's algorithm is initialized by bucketing on ``late_share`` alone. Unlike random
    initialization, this is deterministic and the result is never worse than that initial split.
    """
    features = materialize(counterparty_features(events), "sending-habits")
    assignments = _init_segments_by_lateness(features, num_segments)
    centroids, cost = _compute_centroids_and_cost(assignments)
    while centroids:
        new_assignments = features.withColumn(
            "segment", _nearest_centroid(centroids)["segment"]
        )
        new_centroids, new_cost = _compute_centroids_and_cost(new_assignments)
        if new_cost >= cost * (1 - _TOLERANCE):
            break
        assignments = new_assignments
        centroids = new_centroids
        cost = new_cost
    return assignments
