"""Tests that skew handling splits hot keys evenly without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from bookwright.operators import skew
from bookwright.operators import sliced_window as sliced
from bookwright.operators.components import connected_components
from bookwright.operators.ranking import lower_medians
from bookwright.operators.reconcile import reconcile
from bookwright.schema import LONG, STRING, build_schema
from tests.builders import NOON, TODAY, frame
from tests.compare import assert_same_rows, records

SCHEMA = build_schema(key=STRING, major=LONG, minor=LONG, value=LONG)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    choice = random.Random(5).choice
    return [
        {
            "key": choice(["hot", None, f"cold {i % 60}"]),
            "major": choice([None, 1, 1, 1, 2]),
            "minor": i,
            "value": choice([None, None, choice(range(-999, 999))]),
        }
        for i in range(400)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_aggregates_match_python_reference(slicing_spark, rows, keys):
    def get_sort_key(row: dict) -> tuple:
        return row["major"] or 0, row["minor"]

    def add_aggregates(row: dict) -> dict:
        group = [other for other in rows if all(other[key] == row[key] for key in keys)]
        non_null_rows = [other for other in group if other["value"] is not None]
        preceding = [
            other["value"]
            for other in non_null_rows
            if get_sort_key(other) < get_sort_key(row)
        ]
        following = [
            other["value"]
            for other in non_null_rows
            if get_sort_key(other) > get_sort_key(row)
        ]
        all_values = [other["value"] for other in non_null_rows]
        return row | {
            "max_before": max(preceding, default=None),
            "min_before": min(preceding, default=None),
            "sum_before": sum(preceding) if preceding else None,
            "min_after": min(following, default=None),
            "max_overall": max(all_values, default=None),
            "sum_overall": sum(all_values) if all_values else None,
        }

    expected = [add_aggregates(row) for row in rows]
    agg_names = expected[0].keys() - SCHEMA.names
    df = frame(slicing_spark, rows, SCHEMA)
    window = sliced.SlicedWindow(df, keys, ["major", "minor"])
    result_df = window.scan(
        df, **{name: getattr(sliced, name)(col("value")) for name in agg_names}
    )
    assert window.is_sliced
    assert_same_rows(result_df.drop(sliced.SLICE), expected)


def test_duplicate_events_are_split_across_slices_with_default_config(spark):
    num_events = 240_000
    events_df = spark.range(num_events).select(
        col("id").alias("seq"),
        when(col("id") % 3 == 0, "hot")
        .otherwise(col("id").cast("string"))
        .alias("trade_id"),
        lit(1).alias("version"),
        lit(NOON).alias("updated_at"),
        lit(TODAY).alias("maturity_date"),
    )
    slices = (
        reconcile(events_df, run_date=TODAY).events().groupBy("trade_id", sliced.SLICE)
    )
    sizes_df = slices.agg(
        count("*").alias("size"), count("current_version").alias("followers")
    )
    max_slice_size, num_with_prior_version = sizes_df.agg(
        F.max("size"), F.sum("followers")
    ).first()
    assert max_slice_size < num_events / 16
    assert num_with_prior_version == num_events // 3 - 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(slicing_spark, rows, how):
    labels = [
        {"key": key, "label": f"<{key}>"} for key in ("hot", None, "cold 1", "absent")
    ]
    df = frame(slicing_spark, rows, SCHEMA)
    lookup_df = frame(slicing_spark, labels, build_schema(key=STRING, label=STRING))
    joined_df = skew.salted_join(df, lookup_df, ["key"], "minor", how)
    assert_same_rows(joined_df, records(df.join(lookup_df, "key", how)))


def test_prune_to_keys_applies_only_within_broadcast_threshold(spark, rows):
    df = frame(spark, rows, SCHEMA)
    keys_df = frame(spark, [{"key": "hot"}], build_schema(key=STRING))
    hot_rows = [row for row in rows if row["key"] == "hot"]
    assert_same_rows(skew.prune_to_keys(df, keys_df, ["key"], 1), hot_rows)
    assert (
        skew.prune_to_keys(df, keys_df, ["key"], skew.DEFAULT_BROADCAST_KEYS + 1) is df
    )


def test_lower_median_is_an_observed_value(slicing_spark, rows):
    non_null_rows = [row for row in rows if row["value"] is not None]
    expected = []
    for key, size in Counter(row["key"] for row in non_null_rows).items():
        values = sorted(row["value"] for row in non_null_rows if row["key"] == key)
        expected.append({"key": key, "median": values[(size - 1) // 2], "size": size})
    assert_same_rows(
        lower_medians(frame(slicing_spark, non_null_rows, SCHEMA), ["key"], "value"),
        expected,
    )


def test_connected_components_handles_long_chains_stars_and_cycles(slicing_spark):
    nodes = random.Random(3).sample(range(1000), 130)
    chain = nodes[:70]
    star = nodes[70:120]
    cycle = nodes[120:]
    pairs = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star[1:]],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges = [{"node": max(pair), "parent": min(pair)} for pair in pairs]
    assert_same_rows(
        connected_components(
            frame(slicing_spark, edges, build_schema(node=LONG, parent=LONG))
        ),
        [
            {"node": node, "component": min(component)}
            for component in (chain, star, cycle)
            for node in component
        ],
    )
