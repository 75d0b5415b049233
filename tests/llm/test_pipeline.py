"""Test the pipeline on the sample corpus with injected documents, and each stage on edge cases."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from bookwright.llm.queries import read_corpus_table
from bookwright.session import materialize
from tests.compare import records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    split_words,
)

NO_LETTERS, COPY, LEAK, FIRST_ODD = range(10**6, 10**6 + 4)

# Synthetic rows: the edge-case texts, a long text, a duplicate row and a row with a null ID.
WORDLESS = (0, 1, 2)
REPEATED = 4
LONG = len(EDGE_CASE_TEXTS)
EDGE_CASE_ROWS = numbered([*EDGE_CASE_TEXTS, LONG_TEXT])
EDGE_CASE_ROWS += [
    EDGE_CASE_ROWS[REPEATED],
    {"doc_id": None, "text": generate_text(1, 40)},
]
EDGE_CASE_ID_COUNTS = Counter(row["doc_id"] for row in EDGE_CASE_ROWS)


def count_output_ids(stage, spark, rows: list[dict], data_dir: str) -> Counter:
    """Count the output rows of ``stage`` per ID, asserting that each one appears in the input."""
    docs = documents(spark, rows)
    input_rows = records(docs)
    output_rows = records(stage(spark, docs, data_dir))
    assert all(row in input_rows for row in output_rows)
    return Counter(row["doc_id"] for row in output_rows)


def test_each_stage_takes_effect_and_preserves_schema(spark, sample, sample_dir):
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    most_diverse_text = max(sample, key=lambda row: len(set(split_words(row["text"]))))[
        "text"
    ]
    injected = {
        NO_LETTERS: "1 + 1",
        COPY: most_diverse_text.replace(" ", "  "),
        LEAK: benchmark_text,
    }
    injected |= dict(enumerate(EDGE_CASE_TEXTS, FIRST_ODD))
    rows = [
        *sample,
        *sample[:5],
        *[{"doc_id": n, "text": text} for n, text in injected.items()],
    ]
    docs, counts = documents(spark, rows), []
    *preprocessing_stages, (_, export_stage) = corpus_pipeline.STAGES
    for _, stage in preprocessing_stages:
        result = materialize(stage(spark, docs, sample_dir), "stage")
        assert result.dtypes == docs.dtypes
        docs = result
        counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    identified, deduplicated, clean, mixed = counts
    assert NO_LETTERS not in identified and len(identified) > 0.98 * len(sample)
    assert (
        COPY in identified
        and COPY not in deduplicated
        and set(deduplicated.values()) == {1}
    )
    assert LEAK in deduplicated and LEAK not in clean and len(clean) > 0.8 * len(sample)
    assert mixed.keys() < clean.keys() and 1 < max(mixed.values()) <= 3

    index_rows = records(export_stage(spark, docs, sample_dir).orderBy("start"))
    assert [row["doc_id"] for row in index_rows] == sorted(mixed.elements())
    end_offsets = [row["start"] + row["n_tokens"] for row in index_rows]
    assert [row["start"] for row in index_rows] == [0, *end_offsets[:-1]]


def test_language_stage_handles_edge_cases(spark, sample, sample_dir):
    valid_text = max(sample, key=lambda row: len(set(split_words(row["text"]))))["text"]
    ambiguous = [(-1, None), (-2, ""), (-3, "1 + 1"), (-4, "q")]
    injected = [
        *ambiguous,
        (-5, valid_text),
        (-5, valid_text),
        (-6, f"{valid_text} " * 20),
        (None, valid_text),
    ]
    rows = [*sample, *[{"doc_id": doc_id, "text": text} for doc_id, text in injected]]
    id_counts = count_output_ids(
        corpus_pipeline.keep_identified_languages, spark, rows, sample_dir
    )
    assert [id_counts[doc_id] for doc_id in dict(injected)] == [0, 0, 0, 0, 2, 1, 1]
    assert not count_output_ids(
        corpus_pipeline.keep_identified_languages, spark, EDGE_CASE_ROWS, sample_dir
    )


def test_near_duplicate_stage_handles_edge_cases(spark, sample_dir):
    id_counts = count_output_ids(
        corpus_pipeline.keep_one_of_each_group, spark, EDGE_CASE_ROWS, sample_dir
    )
    assert id_counts == Counter(EDGE_CASE_ID_COUNTS.keys() - {None, *WORDLESS[1:]})


def test_decontamination_stage_handles_edge_cases(spark, as_folder):
    items = [
        (1, EDGE_CASE_TEXTS[REPEATED]),
        (2, " ".join(LONG_TEXT.split()[-10:])),
        (3, None),
    ]
    data_dir = as_folder(
        benchmark=spark.createDataFrame(items, "item_id long, text string")
    )
    id_counts = count_output_ids(
        corpus_pipeline.keep_uncontaminated, spark, EDGE_CASE_ROWS, data_dir
    )
    assert id_counts == Counter(EDGE_CASE_ID_COUNTS.keys() - {REPEATED, LONG})


def test_mixing_stage_handles_edge_cases(spark, sample_dir):
    id_counts = count_output_ids(
        corpus_pipeline.mix_to_weights, spark, EDGE_CASE_ROWS, sample_dir
    )
    assert id_counts == Counter(EDGE_CASE_ID_COUNTS.keys() - {None, *WORDLESS})


def test_token_stage_handles_edge_cases(spark, sample_dir):
    index_df = corpus_pipeline.write_tokens(
        spark, documents(spark, EDGE_CASE_ROWS), sample_dir
    )
    index_rows = records(index_df.orderBy("start"))
    assert [row["doc_id"] for row in index_rows] == [
        None,
        *sorted([*range(LONG + 1), REPEATED]),
    ]
    assert (
        tuple(row["doc_id"] for row in index_rows if row["n_tokens"] == 1) == WORDLESS
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, as_folder):
    benchmark = read_corpus_table(spark, sample_dir, "benchmark")
    data_dir = as_folder(documents=documents(spark, []), benchmark=benchmark)
    assert records(corpus_pipeline.run(spark, data_dir)) == []
