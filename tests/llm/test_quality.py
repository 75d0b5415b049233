"""Test quality metrics against brute force, predictions against labels, and cascade rule order."""

from collections import Counter

import pyarrow.parquet as pq

from bookwright.llm.quality import (
    RULES,
    Rule,
    apply_cascade,
    evaluate_quality,
    plan_cascade,
)
from bookwright.llm.queries import quality_cascade
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    split_words,
)


def measures_by_brute_force(row: dict) -> dict:
    text = row["text"] or ""
    words, lines = split_words(text), text.split("\n")
    ngrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": sum(
            line in lines[:n] for n, line in enumerate(lines) if split_words(line)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_brute_force_on_edge_case_and_sample_texts(
    spark, sample, as_folder
):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        "a\n \n \na\r\na\n\u00a0\n\u00a0",
    ]
    rows = numbered(
        [*EDGE_CASE_TEXTS, *boundary_texts, LONG_TEXT, *[row["text"] for row in sample]]
    )
    rows += rows[:4]
    results = records(
        quality_cascade(spark, as_folder(documents=documents(spark, rows)))
    )
    assert not any([row.pop("kept") and row["base_failed"] for row in results])
    assert_same_rows(results, map(measures_by_brute_force, rows))


def test_predictions_match_labels(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    is_good = {row["doc_id"]: row["quality"] == 1 for row in labels}
    results = records(quality_cascade(spark, sample_dir).filter("NOT base_failed"))
    correct = [
        row["kept"] == is_good[row["doc_id"]]
        for row in results
        if row["doc_id"] in is_good
    ]
    assert sum(correct) >= 0.99 * len(correct) > 0


def test_each_rule_is_reported_for_its_failing_text(spark):
    valid_text = generate_text(3, 60)
    texts_by_rule = {
        None: valid_text,
        "too_short": generate_text(3, 49),
        "repetitive": f"{valid_text} {valid_text}",
        "odd_word_length": valid_text.replace("w", "w" * 20),
        "symbols": valid_text.replace(" ", "# "),
        "repeated_lines": valid_text.replace(" ", "\nreadmore\n"),
        "shouting": valid_text.upper(),
        "few_letters": valid_text.replace("w", ""),
    }
    result_df = apply_cascade(
        documents(spark, numbered(list(texts_by_rule.values()))), RULES
    )
    assert [row.failed_rule for row in result_df.orderBy("doc_id").collect()] == list(
        texts_by_rule
    )


def test_rules_are_ordered_by_rejections_per_second(spark):
    rules = [
        Rule("useless", lambda text: False),
        Rule("slow and strict", lambda text: sum(range(200_000)) > 0),
        Rule("also useless", lambda text: False),
        Rule("quick", lambda text: text.n_words % 2 == 0),
    ]
    plan = plan_cascade(
        documents(spark, numbered([generate_text(0, n) for n in range(40)])), rules
    )
    assert [(step.rule.name, step.selectivity) for step in plan] == [
        ("quick", 0.5),
        ("slow and strict", 1.0),
        ("useless", 0.0),
        ("also useless", 0.0),
    ]


def test_cascade_short_circuits_on_first_failed_rule(spark):
    rules = [
        Rule("empty", lambda text: not text.words),
        Rule("first", lambda text: text.words[0]),
    ]
    result_df = apply_cascade(documents(spark, numbered([None, "word"])), rules)
    assert sorted(row.failed_rule for row in result_df.collect()) == ["empty", "first"]


def test_empty_table(spark):
    assert records(evaluate_quality(documents(spark, []))) == []
