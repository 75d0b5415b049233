"""Test the models against brute-force solutions or simple baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from bookwright.functions.times import DAY, HOUR
from bookwright.models.amendment_risk import amendment_risks
from bookwright.models.anomalies import anomaly_scores
from bookwright.models.price_curve import fit_price_curves
from bookwright.models.segments import SHARES
from bookwright.models.volume_forecast import forecast_volume
from bookwright.queries import models
from bookwright.queries.models import FORECAST_FROM, SCORED_FROM, SCORED_UNTIL
from bookwright.sources.dataset import read_table
from tests.builders import TODAY, at_minute, make_events_df, frame, trade
from tests.compare import assert_same_rows, records, run_sql


def min_mean_absolute_error(tenors: np.ndarray, prices: np.ndarray) -> float:
    """Return the exact minimum MAE, since some optimal line is flat or goes through two points."""
    min_error = np.abs(prices - np.median(prices)).mean()
    for tenor, price in zip(tenors, prices, strict=True):
        is_longer = tenors > tenor
        slopes = (prices[is_longer] - price) / (tenors[is_longer] - tenor)
        errors = np.abs(prices - price - np.outer(slopes, tenors - tenor)).mean(axis=1)
        min_error = errors.min(initial=min_error)
    return min_error


def test_price_curve_error_is_within_one_percent_of_optimal(slicing_spark):
    rng = random.Random(2)
    price_fns = {
        "noisy": lambda tenor: 100 + 0.01 * tenor + rng.gauss(0, 1),
        "steep": lambda tenor: 5 + 3e4 * tenor + rng.random() / 100,
        "slipped": lambda tenor: (50 + 0.1 * tenor) * rng.choice([1] * 8 + [0.01, 100]),
        "exact": lambda tenor: 7.25 + 0.3 * tenor,
        "constant": lambda tenor: 3.0,
        "two levels": lambda tenor: rng.choice([1.0, 1000.0]),
        "one giant": lambda tenor: 1e250 if tenor == 0 else 9.0,
    }
    points = {
        name: [
            (tenor, price_fn(tenor))
            for tenor in [0, 27_000, *rng.choices(range(900), k=150)]
        ]
        for name, price_fn in price_fns.items()
    }
    points["one tenor"] = [(30, 1.0 + i) for i in range(10)]
    invalid_points = [(5, 0.0), (5, float("nan")), (5, None), (-1, 4.0)]
    book = [
        trade(f"{name} {i}", instrument=name, price=price, trade_date=TODAY)
        | {"maturity_date": TODAY + timedelta(tenor)}
        for name, pairs in (points | {"too few": points["noisy"][:9]}).items()
        for i, (tenor, price) in enumerate(pairs + invalid_points)
    ]

    curves = records(fit_price_curves(frame(slicing_spark, book)))
    assert sorted(curve["instrument"] for curve in curves) == sorted(points)
    for curve in curves:
        tenors, prices = np.array(points[curve["instrument"]]).T
        error = np.abs(
            prices - curve["base_price"] - curve["price_per_day"] * tenors
        ).mean()
        assert curve["trades"] == len(prices)
        assert curve["mean_abs_error"] == pytest.approx(error, rel=1e-6, abs=1e-9)
        assert error <= 1.01 * min_mean_absolute_error(tenors, prices) + 1e-6, curve


def test_prices_beyond_double_precision_do_not_fail_other_instruments(spark):
    price_fns = {
        "huge": lambda tenor: 1e17 + 1e13 * tenor / 3,
        "plain": lambda tenor: 2.0 + tenor,
    }
    book = [
        trade(
            f"{name} {tenor}", instrument=name, price=price_fn(tenor), trade_date=TODAY
        )
        | {"maturity_date": TODAY + timedelta(tenor)}
        for name, price_fn in price_fns.items()
        for tenor in range(40)
    ]
    curves = {
        row["instrument"]: row for row in records(fit_price_curves(frame(spark, book)))
    }
    assert curves["plain"]["mean_abs_error"] <= 1e-6
    assert curves["huge"]["price_per_day"] == pytest.approx(1e13 / 3)


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    n_pos = sum(labels)
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(labels) - n_pos))


def test_amendment_risk_beats_counterparty_baseline_without_leakage(
    slicing_spark, data_root
):
    data_dir, first_events = f"{data_root}/sf0.01", {}
    events_sql = "FROM trade_events WHERE trade_id IS NOT NULL AND version IS NOT NULL"
    for event in run_sql(f"{events_sql} ORDER BY received_at, seq", data_dir):
        first = first_events.setdefault(event["trade_id"], event | {"amended": False})
        in_window = event["received_at"] - first["received_at"] <= DAY
        first["amended"] |= in_window and event["version"] > first["version"]
    held_out = [
        row
        for row in first_events.values()
        if SCORED_FROM <= row["received_at"] < SCORED_UNTIL
    ]
    history = defaultdict(list)
    for first in first_events.values():
        if first["received_at"] < SCORED_FROM - DAY:
            for group in {first["counterparty"], None}:
                history[group].append(first["amended"])

    result = models.amendment_risk_model(slicing_spark, data_dir)
    scored = {row["trade_id"]: row for row in records(result)}
    assert {key: (row["first_seq"], row["amended"]) for key, row in scored.items()} == {
        first["trade_id"]: (first["seq"], first["amended"]) for first in held_out
    }
    labels = [first["amended"] for first in held_out]
    risks = [scored[first["trade_id"]]["risk"] for first in held_out]
    baseline = [
        np.mean(history.get(first["counterparty"], history[None])) for first in held_out
    ]
    assert 0 <= min(risks) and max(risks) <= 1
    assert area_under_curve(risks, labels) > area_under_curve(baseline, labels)

    first_seqs = [first["seq"] for first in held_out]
    no_lookahead_df = read_table(slicing_spark, data_dir, "trade_events").where(
        (col("received_at") < SCORED_FROM) | expr(f"seq IN {tuple(first_seqs)}")
    )
    for row in records(amendment_risks(no_lookahead_df, SCORED_FROM, SCORED_UNTIL)):
        assert row["risk"] == pytest.approx(scored[row["trade_id"]]["risk"], abs=1e-6)


def test_amendment_risk_defaults_to_half_without_history(spark):
    scored = amendment_risks(
        make_events_df(spark, [trade(received_at=at_minute(0))]),
        at_minute(0),
        at_minute(1),
    )
    assert [row["risk"] for row in records(scored)] == [0.5]


def test_forecast_trains_on_full_history(spark):
    def forecast_total(days_ago: list[int]) -> float:
        events = [trade(received_at=FORECAST_FROM - days * DAY) for days in days_ago]
        forecast = forecast_volume(make_events_df(spark, events), FORECAST_FROM)
        return sum(row["forecast_events"] for row in records(forecast))

    recent = list(range(1, 29))
    old = list(range(29, 120))
    assert forecast_total(recent) == pytest.approx(3)
    assert 0 < forecast_total(old) < 3 < forecast_total(recent + 5 * old)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_weekly_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    hourly_sql = "SELECT date_trunc('hour', received_at) AS start, count(*) AS n FROM trade_events"
    counts = Counter(
        {
            row["start"]: row["n"]
            for row in run_sql(f"{hourly_sql} GROUP BY 1", data_dir)
        }
    )
    result = models.feed_volume_forecast(spark, data_dir)
    forecast = {row["hour_start"]: row for row in records(result)}
    hours = [FORECAST_FROM + i * HOUR for i in range(72)]
    assert {hour: row["actual_events"] for hour, row in forecast.items()} == {
        hour: counts[hour] for hour in hours
    }
    error = sum(abs(forecast[hour]["forecast_events"] - counts[hour]) for hour in hours)
    assert error < sum(abs(counts[hour - 7 * DAY] - counts[hour]) for hour in hours)


def test_forecast_ignores_outage_and_events_after_cutoff(spark):
    per_hour = dict.fromkeys(range(-240, 0), 2) | {-168: 0, -167: 0, -166: 6, 0: 50}
    events = [
        trade(received_at=at_minute(60 * hour))
        for hour, n in per_hour.items()
        for _ in range(n)
    ]
    forecast = records(forecast_volume(make_events_df(spark, events), at_minute(0)))
    assert {row["forecast_events"] for row in forecast} == {2.0}


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_segments_are_stable_and_cost_no_more_than_lateness_quartiles(
    slicing_spark, data_root, awkward_dir, dataset
):
    data_dir = awkward_dir if dataset == "awkward" else f"{data_root}/sf0.01"
    result = models.counterparty_segments(slicing_spark, data_dir)
    features_sql = """
        SELECT counterparty, count(*) AS event_count,
            avg((received_at > updated_at + INTERVAL 300 SECOND)::INT) AS late_share,
            avg((maturity_date < received_at::DATE)::INT) AS matured_share,
            1 - count(DISTINCT trade_id) / count(*) AS repeat_share
        FROM trade_events
        WHERE COLUMNS(['counterparty', 'trade_id', 'maturity_date', 'updated_at']) IS NOT NULL
        GROUP BY counterparty HAVING event_count >= 20"""
    assert_same_rows(result.drop("segment"), run_sql(features_sql, data_dir))

    rows = sorted(
        records(result), key=lambda row: (row["late_share"], row["counterparty"])
    )
    points = np.array([[row[name] for name in SHARES] for row in rows])

    def compute_costs(segments: np.ndarray) -> tuple[float, float]:
        centers = {
            label: points[segments == label].mean(axis=0) for label in set(segments)
        }
        inertia = ((points - [centers[label] for label in segments]) ** 2).sum()
        return (
            inertia,
            np.min(
                [((points - center) ** 2).sum(axis=1) for center in centers.values()], 0
            ).sum(),
        )

    cost, nearest_center_cost = compute_costs(
        np.array([row["segment"] for row in rows])
    )
    assert {row["segment"] for row in rows} <= {0, 1, 2, 3}
    assert nearest_center_cost >= 0.99 * cost
    assert cost <= compute_costs(4 * np.arange(len(rows)) // len(rows))[0]
    assert_same_rows(models.counterparty_segments(slicing_spark, data_dir), rows)


def test_injected_anomalies_rank_first_with_correct_leading_signal(slicing_spark):
    anomalies = {
        "price": {"price": 2.0},
        "size": {"quantity": 5000},
        "counterparty": {"counterparty": None},
        "timing": {"updated_at": at_minute(0.05)},
    }
    normal = {f"usual {i}": {} for i in range(200)}
    missing_values = {"unpriced": {"price": float("nan"), "quantity": None}}
    amendments = anomalies | normal | missing_values
    events = [
        trade(name, 2, price=20.1, updated_at=at_minute(600)) | change
        for name, change in amendments.items()
    ]
    book = [trade(name) for name in [*amendments, "repeated", "rejected"]]
    non_amendments = [trade("repeated"), trade("rejected", 0, price=1e6)]
    events_df = make_events_df(slicing_spark, events + non_amendments)

    scores = records(anomaly_scores(events_df, frame(slicing_spark, book), TODAY))
    assert {row["trade_id"] for row in scores} == amendments.keys()
    top = {
        row["trade_id"]: row["leading_signal"]
        for row in scores
        if row["anomaly_rank"] <= 4
    }
    assert top == {name: name for name in anomalies}
