"""Test language identification on held-out documents and ambiguous texts."""

import zlib

import pytest

from bookwright.llm.language import fit_dictionaries, identify_language
from bookwright.llm.queries import compression_language_id
from tests.compare import records
from tests.llm.corpus import documents, numbered

ENGLISH = "the old miller walked through the village and thought about the weather of that summer"
GERMAN = (
    "der alte müller ging durch das dorf und dachte über das wetter jenes sommers nach"
)
LABELLED_ROWS = [
    {"doc_id": doc_id, "lang": lang, "text": text}
    for doc_id, (lang, text) in enumerate(
        [
            ("en", ENGLISH),
            ("en", ENGLISH),
            ("de", GERMAN),
            (None, "x"),
            ("fr", None),
            ("es", "12"),
        ]
    )
]


def predict_languages(
    spark, texts: list[str | None], dictionaries: dict
) -> list[tuple]:
    predictions_df = identify_language(
        documents(spark, numbered(texts)), dictionaries
    ).orderBy("doc_id")
    rows = records(predictions_df.select("lang_pred", "score", "rejected"))
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [(row["lang_pred"], row["rejected"]) for row in rows]


def test_identifies_held_out_documents_without_label_leakage(spark, sample, as_folder):
    held_out = {
        row["doc_id"]: row
        for row in sample
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    mislabelled = [
        row | {"lang": "wrong"} if row["doc_id"] in held_out else row for row in sample
    ]
    predictions = records(
        compression_language_id(
            spark, as_folder(documents=documents(spark, mislabelled))
        )
    )
    test_rows = [row for row in predictions if row["held_out"]]
    assert (
        len(predictions) == len(sample)
        and {row["doc_id"] for row in test_rows} == held_out.keys()
    )
    num_correct = sum(
        row["lang_pred"] == held_out[row["doc_id"]]["lang"] for row in test_rows
    )
    assert num_correct >= 0.97 * len(test_rows)
    assert sum(row["rejected"] for row in test_rows) <= 0.02 * len(test_rows)


def test_fit_ignores_invalid_and_duplicate_rows(spark):
    labelled_df = documents(spark, LABELLED_ROWS)
    assert fit_dictionaries(labelled_df) == {
        "de": GERMAN.encode(),
        "en": ENGLISH.encode(),
    }
    assert fit_dictionaries(documents(spark, [])) == {}
    with pytest.raises(ValueError, match="more than 1"):
        fit_dictionaries(labelled_df, max_languages=1)


def test_classifies_edge_cases_by_dominant_language(spark):
    dictionaries = {"en": ENGLISH.encode(), "de": GERMAN.encode()}
    mostly_german = " ".join(100 * [ENGLISH] + 10_000 * [GERMAN])
    texts = [
        None,
        "",
        "12 % \u0301",
        ENGLISH.upper(),
        ENGLISH.upper(),
        mostly_german,
        "中文",
    ]
    assert predict_languages(spark, texts, dictionaries) == [
        *3 * [("und", True)],
        *2 * [("en", False)],
        ("de", False),
        ("de", True),
    ]
    assert predict_languages(spark, [], dictionaries) == []


def test_predicts_only_known_language_or_undetermined_if_none(spark):
    assert predict_languages(spark, [GERMAN], {"en": b"a"}) == [("en", False)]
    assert predict_languages(spark, [GERMAN], {}) == [("und", True)]
