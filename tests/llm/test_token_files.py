"""Test Huffman coding against brute force, and token files with a write/read round trip."""

import os
import zlib
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from tokenizers import Tokenizer

from bookwright.llm.huffman import CanonicalCode, code_lengths
from bookwright.llm.queries import huffman_token_files
from bookwright.llm.token_files import read_token_files, write_token_files
from bookwright.llm.tokenizing import tokenize
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
)


def kraft_sum(lengths) -> Fraction:
    return sum(Fraction(1, 2 ** int(length)) for length in lengths)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=8), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        np.dot(sorted(counts)[::-1], candidate)
        for candidate in candidates
        if kraft_sum(candidate) <= 1
    )
    assert lengths.max() <= max_bits and kraft_sum(lengths) <= 1
    assert np.dot(counts, lengths) == min_cost


def test_canonical_codes_are_ordered_by_length_and_id():
    code = CanonicalCode(np.array([3, 5, 7, 9]), np.array([3, 1, 3, 2]), block_tokens=2)
    stream, checkpoints = code.encode(np.array([5, 9, 3, 7]))
    assert f"{int.from_bytes(stream[:2]):016b}" == "0" + "10" + "110" + "111" + 7 * "0"
    assert checkpoints.tolist() == [0, 3]
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5), 2)


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.integers(0, 39), min_size=1, max_size=300), st.integers(1, 40))
def test_every_block_decodes_independently(ids, block_tokens):
    code = CanonicalCode(
        np.arange(40), code_lengths(2 ** np.arange(40), 18), block_tokens
    )
    stream, checkpoints = code.encode(np.array(ids))
    assert code.decode(stream, checkpoints, len(ids)).tolist() == ids
    for block_index, checkpoint in enumerate(checkpoints):
        block = ids[block_index * block_tokens :][:block_tokens]
        assert code.decode(stream, [checkpoint], len(block)).tolist() == block


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_and_duplicate_rows_round_trip_in_id_order(
    spark, tmp_path, name, by_word
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    rows = numbered([*EDGE_CASE_TEXTS, LONG_TEXT, "after the long one"])
    rows = [*rows, *3 * rows[3:5], {"doc_id": -(2**62), "text": "first"}][::-1]
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer_path, 1, by_word)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for row in sorted(rows, key=lambda doc: doc["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        packed = np.array(ids, "<u4").tobytes()
        expected.append(
            dict(doc_id=row["doc_id"], start=start, n_tokens=len(ids), ids=packed)
        )
        start += len(ids)
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_read_requires_manifest_and_empty_table_round_trips(
    spark, tmp_path, tokenizer_file
):
    with pytest.raises(Py4JJavaError, match="manifest"):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 1)
    assert records(read_token_files(spark, str(tmp_path))) == []


def test_query_matches_full_text_tokenization(
    spark, sample_dir, sample, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    start = 0
    rows = sorted(sample, key=lambda doc: doc["doc_id"])
    encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in rows], add_special_tokens=False
    )
    for row, encoding in zip(rows, encodings, strict=True):
        ids = np.array([*encoding.ids, 1], "<u4")
        expected.append(
            dict(
                doc_id=row["doc_id"],
                start=start,
                n_tokens=len(ids),
                ids_crc32=zlib.crc32(ids),
            )
        )
        start += len(ids)
    assert_same_rows(huffman_token_files(spark, sample_dir), expected)


def test_word_cache_produces_same_token_ids(spark, tokenizer_file):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 300, vocabulary=900) for seed in range(12)],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(session, numbered(texts)).coalesce(1)
    by_word_df, full_text_df = (
        tokenize(docs, tokenizer_file, 1, by_word)[0] for by_word in (True, False)
    )
    assert_same_rows(by_word_df, records(full_text_df))
