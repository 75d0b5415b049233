"""Tests that sketches, approximate quantiles and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, rand, when

from bookwright.functions.times import DAY
from bookwright.queries import audit, feed
from bookwright.reports.audit import sample_rejections
from bookwright.reports.feed import find_heavy_hitters
from bookwright.schema import AUDIT
from bookwright.sources.dataset import read_table
from tests.builders import NOON, frame
from tests.compare import assert_same_rows, records, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def test_approx_distinct_trades_are_within_five_percent(spark, data_dir):
    ids_by_group = defaultdict(list)
    for event in run_sql("FROM trade_events WHERE trade_id IS NOT NULL", data_dir):
        ids_by_group[event["portfolio"], event["received_at"].date()].append(
            event["trade_id"]
        )
    estimates = records(feed.approx_distinct_trades(spark, data_dir))
    assert len(estimates) == len(ids_by_group)
    assert {
        (row["portfolio"], row["received_on"]) for row in estimates
    } == ids_by_group.keys()
    for row in estimates:
        assert row["event_count"] == len(
            ids_by_group[row["portfolio"], row["received_on"]]
        )
        for column, days in (
            ("trades_day", 1),
            ("trades_7d", 7),
            ("trades_to_date", 99),
        ):
            window_keys = [
                (row["portfolio"], row["received_on"] - offset * DAY)
                for offset in range(days)
            ]
            exact_count = len(
                {
                    trade_id
                    for key in window_keys
                    for trade_id in ids_by_group.get(key, ())
                }
            )
            assert row[column] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags_by_counterparty = defaultdict(list)
    for event in run_sql("FROM trade_events WHERE updated_at IS NOT NULL", data_dir):
        lag = event["received_at"] - event["updated_at"]
        lags_by_counterparty[event["counterparty"]].append(lag.total_seconds())
    estimates = records(feed.approx_arrival_lag_quantiles(spark, data_dir))
    assert len(estimates) == len(lags_by_counterparty)
    for row in estimates:
        sorted_lags = sorted(lags_by_counterparty[row["counterparty"]])
        event_count = len(sorted_lags)
        assert (row["event_count"], row["max_lag"]) == (event_count, sorted_lags[-1])
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * event_count))
            max_rank = min(
                event_count, math.ceil((percentile + 0.5) / 100 * event_count + 1)
            )
            assert (
                sorted_lags[min_rank - 1]
                <= row[f"lag_p{percentile}"]
                <= sorted_lags[max_rank - 1]
            )


def test_heavy_hitter_sampling_finds_all_trades_at_threshold(spark):
    row_id, num_events = col("id"), 600_000
    trade_id = (
        when(row_id < num_events // 3, -1)
        .when(row_id < num_events // 3 + 100 * 600, row_id % 100)
        .when(row_id < num_events // 3 + 100 * 600 + 599, 100)
        .otherwise(row_id)
    )
    events_df = spark.range(num_events).select(
        trade_id.cast("string").alias("trade_id")
    )
    actual = {
        row["trade_id"]: row["estimated_events"]
        for row in records(find_heavy_hitters(events_df))
    }
    assert actual == {"-1": num_events // 3} | {
        str(hot_key): 600 for hot_key in range(100)
    }


def test_review_sample_is_stratified_and_independent_of_row_order(spark, data_dir):
    def get_record_key(row: dict) -> tuple:
        return row["rejected_at"], row["trade_id"], row["version"]

    strata = defaultdict(list)
    samples_by_stratum = defaultdict(list)
    for row in run_sql("FROM rejection_log WHERE rejected_at IS NOT NULL", data_dir):
        strata[row["rejected_at"].date().replace(day=1), row["reason"]].append(
            get_record_key(row)
        )
    sample = records(audit.audit_review_sample(spark, data_dir))
    for row in sample:
        samples_by_stratum[row["month_start"], row["reason"]].append(row)

    relative_ranks = []
    for stratum, population in strata.items():
        sampled_rows, stratum_size = samples_by_stratum[stratum], len(population)
        assert sorted(row["draw_no"] for row in sampled_rows) == list(
            range(1, min(25, stratum_size) + 1)
        )
        assert {row["stratum_rows"] for row in sampled_rows} == {stratum_size}
        assert Counter(map(get_record_key, sampled_rows)) <= Counter(population)
        for sampled_ts, _, _ in map(get_record_key, sampled_rows):
            midrank = sum(
                (ts < sampled_ts) + (ts == sampled_ts) / 2 for ts, _, _ in population
            )
            relative_ranks.append(midrank / stratum_size)
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )

    shuffled_df = (
        read_table(spark, data_dir, "rejection_log").orderBy(rand(1)).repartition(5)
    )
    assert_same_rows(sample_rejections(shuffled_df), sample)


def test_duplicate_records_are_sampled_in_proportion_to_frequency(spark):
    """A record duplicated in 30 of each stratum's 100 rows makes up about 30% of the sample."""
    audit_rows = [
        {
            "reason": reason,
            "trade_id": "copied" if i < 30 else str(i),
            "rejected_at": NOON,
        }
        for reason in map(str, range(60))
        for i in range(100)
    ]
    sample = records(sample_rejections(frame(spark, audit_rows, AUDIT)))
    duplicate_fraction = sum(row["trade_id"] == "copied" for row in sample) / len(
        sample
    )
    assert duplicate_fraction == pytest.approx(0.3, abs=0.04)
