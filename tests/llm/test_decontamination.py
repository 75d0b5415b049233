"""Test the filtered decontamination join against a brute-force sliding-window search."""

from fractions import Fraction

import duckdb

from bookwright.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from bookwright.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    extract_terms,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def runs(words: list[str], length: int) -> list[tuple]:
    length = min(length, len(words))
    return [
        tuple(words[i : i + length]) for i in range(len(words) - length + 1) if words
    ]


def brute_force_report(row: dict, items: list[tuple]) -> dict:
    words = extract_terms(row["text"])
    hit_positions = set()
    matched_ids = set()
    for item_id, text in items:
        item_ngrams = set(runs(extract_terms(text), 10))
        length = min(10, len(extract_terms(text)))
        for start, ngram in enumerate(runs(words, length)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    counts = {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "contaminated": bool(hit_positions),
    }
    return counts | {"doc_id": row["doc_id"], "item_ids": sorted(matched_ids - {None})}


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = generate_text(1, 25)
    cyclic_text = "a b c a b d a b e a"
    texts = [
        question,
        question,
        "two, words",
        "中文",
        "É",
        cyclic_text,
        EDGE_CASE_TEXTS[-1],
        None,
        "",
        "?!",
    ]
    items = [*enumerate(texts), (0, question), (None, "nul")]
    injected_texts = [
        f"{LONG_TEXT}\n{question.upper().replace(' ', '-')}",
        " ".join(question.split()[3:12]),
        " ".join(question.split()[3:13]),
        "a b d a b c a b e a",
        "same " * 20_000,
        "é",
    ]
    rows = numbered([*EDGE_CASE_TEXTS, *injected_texts])
    rows += rows[3:5]
    docs = documents(spark, rows)
    overlaps = find_overlaps(docs, make_benchmark_df(spark, items))
    expected = [brute_force_report(row, items) for row in rows]
    assert_same_rows(contamination_report(docs, overlaps), expected)

    clean_df = drop_contaminated(docs, overlaps)
    assert clean_df.columns == docs.columns
    expected_clean = [
        {"doc_id": row["doc_id"]} for row in expected if not row["contaminated"]
    ]
    assert_same_rows(clean_df.select("doc_id"), expected_clean)


def test_filters_preserve_all_partial_matches_with_chunked_index(spark):
    items = [(i, generate_text(i, 2 + 2 * i, vocabulary=4)) for i in range(8)]
    rows = numbered([generate_text(100 + i, 6 * i, vocabulary=4) for i in range(25)])
    expected = []
    for _, probe in items:
        length = len(probe.split())
        probe_ngrams = set(runs(probe.split(), 3))
        for row in rows:
            for start, window in enumerate(runs(row["text"].split(), length)):
                containment = Fraction(
                    len(probe_ngrams & set(runs(list(window), 3))), len(probe_ngrams)
                )
                if len(window) == length and containment >= Fraction(2, 5):
                    match = {
                        "doc_id": row["doc_id"],
                        "probe": probe,
                        "first_word": start,
                    }
                    expected.append(match | {"containment": float(containment)})
    overlaps = find_overlaps(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        None,
        0.4,
        max_index_bytes=12_000,
    )
    assert len(expected) > 300
    assert_same_rows(overlaps.matches.select(*expected[0]), expected)


def test_salted_join_reports_all_items_for_hot_passage(slicing_spark):
    passage = generate_text(2, 12)
    items = [(1, passage), (2, f"{passage} and more"), (3, generate_text(3, 12))]
    rows = numbered(
        [f"{generate_text(10 + n, 5)} {passage if n % 3 else ''}" for n in range(90)]
    )
    docs = documents(slicing_spark, rows)
    report = contamination_report(
        docs, find_overlaps(docs, make_benchmark_df(slicing_spark, items))
    )
    assert "salt" in report._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(report, [brute_force_report(row, items) for row in rows])


def test_handles_empty_corpus_or_benchmark(spark):
    for rows, items in [([], [(1, "word")]), (numbered(["word"]), [])]:
        docs = documents(spark, rows)
        report = contamination_report(
            docs, find_overlaps(docs, make_benchmark_df(spark, items))
        )
        assert_same_rows(report, [brute_force_report(row, items) for row in rows])


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(BENCHMARK_CONTAMINATION_SQL).to_arrow_table().to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(records(benchmark_contamination(spark, sample_dir)), expected)
