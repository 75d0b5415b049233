"""Test mixture targets against hand-computed values, and the schedule at word level."""

import math
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, repeat, when

from bookwright.llm.mixing import capped_targets, golden_ratio_step, mix_sources
from bookwright.llm.offsets import interval_index
from bookwright.llm.queries import golden_ratio_mixture, rotating_weights
from bookwright.session import create_literal_df
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    split_words,
)

WEIGHTS = {"big": 1, "small": 5, None: 2}
BLOCK_WORDS = 16
ROWS = [
    {
        "doc_id": doc_id,
        "source": source,
        "text": generate_text(doc_id, 10 + 20 * (doc_id % 5)),
    }
    for doc_id, source in enumerate(
        60 * ["big"] + 5 * ["small"] + 30 * [None] + 5 * ["unwanted"]
    )
]


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(
        documents(spark, ROWS + ROWS[:3]), WEIGHTS, block_words=BLOCK_WORDS
    )


@pytest.fixture(scope="module")
def schedule(mixture) -> list[dict]:
    return records(mixture.schedule.orderBy("slot", "place"))


def test_redistributes_excess_until_all_targets_are_within_caps(spark):
    def compute_targets(weights: list[float], caps: list[int]) -> list[float]:
        rows = [
            dict(zip(("weight", "cap"), pair))
            for pair in zip(weights, caps, strict=True)
        ]
        sources_df = create_literal_df(spark, rows, "weight double, cap bigint")
        return [row.target for row in capped_targets(sources_df, 100).collect()]

    assert compute_targets([5, 2, 1, 0], [30, 45, 900, 900]) == [30, 45, 25, 0]
    assert compute_targets([1, 1], [3, 0]) == [3, 0]
    assert compute_targets([], []) == []


def test_rejects_negative_weight(spark):
    with pytest.raises(SparkRuntimeException, match="not negative"):
        mix_sources(documents(spark, ROWS), {"big": -1})


def test_handles_high_cardinality_sources_with_hot_key(spark):
    num_domains, id_col = 210_000, col("id")
    docs = spark.range(num_domains * 3 // 2).select(
        id_col.alias("doc_id"),
        when(id_col < num_domains, format_string("%06d.example", id_col)).alias(
            "source"
        ),
        repeat(lit("a "), 16).alias("text"),
    )
    sampled_df = mix_sources(docs, rotating_weights).taken()
    weight_index = when(col("source").isNotNull(), col("doc_id") % 3).alias("turn")
    totals = (
        sampled_df.groupBy(weight_index, "target")
        .agg(F.sum("taken").alias("words"))
        .collect()
    )

    words_per_weight = 16 * (num_domains * 3 // 2) / (8 * num_domains // 3 + 5)
    targets = {
        0: 5 * words_per_weight,
        1: 2 * words_per_weight,
        2: words_per_weight,
        None: 5 * words_per_weight,
    }
    assert len(totals) == len(targets)
    for row in totals:
        assert row.target == pytest.approx(targets[row.turn], rel=1e-12)
        assert row.words == round(row.target) * (
            1 if row.turn is None else num_domains // 3
        )


@pytest.mark.parametrize("slots", [1, 2, 30030, 10**10, 2**40])
def test_step_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_step(slots), slots) == 1


def test_join_on_interval_index_evaluates_udf_once(spark):
    points_df = spark.range(4).withColumn(
        "number", interval_index(col("id"), [1, 0, 3])
    )
    joined_df = points_df.join(spark.range(3).toDF("number"), "number")
    assert (
        joined_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(row.number for row in joined_df.collect()) == [0, 2, 2, 2]


def test_sources_meet_targets_with_one_partial_block_each(schedule):
    words_by_source = Counter()
    words_by_slot = Counter()
    for segment in schedule:
        assert segment["place"] == words_by_slot[segment["slot"]]
        words_by_slot[segment["slot"]] += segment["n_words"]
        words_by_source[segment["source"]] += segment["n_words"]
    assert words_by_source == {"small": 750, "big": 1417, None: 2833}
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    assert sum(size != BLOCK_WORDS for size in words_by_slot.values()) == len(
        words_by_source
    )


def test_words_are_sampled_evenly_within_each_source(schedule):
    sample_counts = Counter(
        (segment["doc_id"], segment["first_word"] + offset)
        for segment in schedule
        for offset in range(segment["n_words"])
    )
    observed = {
        (row["source"], sample_counts.pop((row["doc_id"], word_index), 0))
        for row in ROWS
        for word_index in range(len(split_words(row["text"])))
    }
    assert not sample_counts
    assert observed == {
        ("small", 3),
        ("big", 0),
        ("big", 1),
        (None, 1),
        (None, 2),
        ("unwanted", 0),
    }


def test_every_prefix_approximates_final_proportions(schedule):
    sources = list(
        {segment["slot"]: segment["source"] for segment in schedule}.values()
    )
    for source, total in Counter(sources).items():
        for length in range(len(sources)):
            assert (
                abs(sources[:length].count(source) - total * length / len(sources)) < 3
            )


def test_schedule_is_independent_of_partitioning(spark, schedule):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    docs = documents(session, ROWS[::-1]).repartition(5)
    assert_same_rows(
        mix_sources(docs, WEIGHTS, block_words=BLOCK_WORDS).schedule, schedule
    )


def test_splitting_skewed_sources_preserves_schedule(slicing_spark, schedule):
    docs = documents(slicing_spark, ROWS)
    assert_same_rows(
        mix_sources(docs, WEIGHTS, block_words=BLOCK_WORDS).schedule, schedule
    )


def test_whole_documents_preserves_input_columns(spark, mixture):
    docs = documents(spark, ROWS + ROWS[60:62])
    mixed_df = mixture.whole_documents(docs)
    assert mixed_df.columns == docs.columns
    small_source_counts = Counter(
        row.doc_id for row in mixed_df.collect() if row.source == "small"
    )
    assert small_source_counts == dict.fromkeys(range(60, 65), 3)


def test_query_assigns_weights_in_code_point_order_with_nulls_last(spark, as_folder):
    rows = numbered([*EDGE_CASE_TEXTS, *4 * [LONG_TEXT]])
    sources = [*3 * ["Z"], *6 * ["a"], "a", "\uff21", "😀", None]
    rows = [row | {"source": source} for row, source in zip(rows, sources, strict=True)]
    mixed_rows = records(
        golden_ratio_mixture(spark, as_folder(documents=documents(spark, rows)))
    )
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in rows}
    assert {row["doc_id"]: row["size"] for row in mixed_rows} == sizes
    for source, tenths in {"Z": 0, "a": 2, "\uff21": 1, "😀": 5, None: 2}.items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        assert source_rows[0]["target"] == pytest.approx(
            sum(sizes.values()) * tenths / 10
        )
        assert sum(row["taken"] for row in source_rows) == round(
            source_rows[0]["target"]
        )
    assert all(row["taken"] <= 3 * row["size"] for row in mixed_rows)


def test_returns_empty_mixture_without_valid_rows(spark):
    for rows in ([], [{"doc_id": None, "text": "no id"}]):
        assert records(mix_sources(documents(spark, rows), WEIGHTS).taken()) == []
