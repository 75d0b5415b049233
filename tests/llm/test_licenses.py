"""Test labels for common license notices, and the filtered join against a brute-force block scan."""

from fractions import Fraction
from itertools import pairwise

from bookwright.llm.licenses import Template, scan_licenses
from bookwright.llm.queries import license_notices
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    extract_terms,
)

WRAPPED_MIT = """# Permission is hereby granted, free of charge, to any person
# getting a copy of this software and associated documentation files"""

# Maps each text to its expected (phrase start offsets, phrase labels, all labels, score).
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ([2], "cc-by", "cc-by,cc-by-nc", 1.0),
    "Released under the MIT License.": ([], "", "mit", 1.0),
    "under the terms of the GNU Lesser General Public License": (
        [7],
        "gpl",
        "gpl,lgpl",
        1.0,
    ),
    "ALL RIGHTS\nreserved; cc-by cc by": (
        [0, 3, 5],
        "cc-by,reserved",
        "cc-by,reserved",
        1.0,
    ),
    "acc by, all rights reservedé, under the apache tree": ([], "", "", 0.0),
    WRAPPED_MIT: ([], "", "mit", 17 / 19),
    f"{LONG_TEXT} all rights reserved": ([150_000], "reserved", "reserved", 1.0),
}


def test_query_labels_notices_and_handles_edge_cases(spark, as_folder):
    rows = numbered([*NOTICES, *EDGE_CASE_TEXTS])
    rows += rows[:2]
    expected = []
    for row in rows:
        offsets, base_labels, labels, score = NOTICES.get(
            row["text"], ([], "", "", 0.0)
        )
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(extract_terms(row["text"])),
                "n_base": len(offsets),
                "first_word": min(offsets, default=None),
                "last_word": max(offsets, default=None),
                "base_labels": base_labels,
                "labels": labels,
                "score": score,
            }
        )
    assert_same_rows(
        license_notices(spark, as_folder(documents=documents(spark, rows))), expected
    )


def test_filters_preserve_all_matching_blocks(spark):
    strides = {2: 2, 4: 4, 5: 8, 11: 16, 16: 16, 30: 32}
    templates = [
        Template("label", generate_text(length, length, vocabulary=7))
        for length in strides
    ]
    rows = numbered([generate_text(100 + i, 9 * i, vocabulary=7) for i in range(30)])
    expected = []
    for template_id, (template, stride) in enumerate(
        zip(templates, strides.values(), strict=True)
    ):
        template_bigrams = set(pairwise(template.text.split()))
        for row in rows:
            words = row["text"].split()
            for start in range(0, len(words), stride):
                block_bigrams = set(pairwise(words[start:][: 2 * stride + 1]))
                if (
                    containment := Fraction(
                        len(template_bigrams & block_bigrams), len(template_bigrams)
                    )
                ) >= Fraction(3, 5):
                    block = {
                        "doc_id": row["doc_id"],
                        "first_word": start,
                        "template": template_id,
                    }
                    expected.append(block | {"containment": float(containment)})
    scan = scan_licenses(documents(spark, rows), templates, phrases={}, threshold=0.6)
    assert len(expected) > 200
    assert_same_rows(scan.blocks.select(*expected[0]), expected)


def test_empty_table(spark, as_folder):
    assert (
        records(license_notices(spark, as_folder(documents=documents(spark, [])))) == []
    )
