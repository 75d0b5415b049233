"""Test SimHash against a bitwise reference, and duplicate groups against an all-pairs search."""

import random
from itertools import combinations

import pytest
import xxhash

from bookwright.llm.queries import simhash_components
from bookwright.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    numbered,
    generate_text,
    split_words,
)


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_links_connect_fingerprints_within_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(fingerprint - 2**63)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    links = {
        (row.parent, row.node) for row in link_fingerprints(df, max_distance).collect()
    }
    expected = find_close_pairs(fingerprints, max_distance)
    assert links <= set(expected)
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, expected
    )


def test_query_groups_transitive_duplicates_and_handles_edge_cases(
    spark, sample, as_folder
):
    words = generate_text(1, 1200).split()
    edit_chain = [" ".join(words[4 * step :][:1000]) for step in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        LONG_TEXT,
        f"{LONG_TEXT} more",
        *edit_chain[::-1],
    ]
    rows = numbered([*texts, *[row["text"] for row in sample]])
    rows += rows[:4]
    fingerprints = [simhash(row["text"]) for row in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(map(fingerprints.index, components[fingerprint])),
        }
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    ]
    assert max(map(len, components.values())) > 5
    data_dir = as_folder(documents=documents(spark, rows))
    assert_same_rows(simhash_components(spark, data_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = numbered(["a b c", "A  b\nC", None, "", "other words"])
    docs = documents(spark, [*rows, *rows, {"doc_id": None, "text": "a b c"}])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 4]


def test_empty_table(spark):
    assert records(near_duplicate_groups(documents(spark, []))) == []
