"""Test that shard assignments are balanced and have a small edge cut."""

import random
import zlib
from collections import defaultdict

from bookwright.llm.queries import label_propagation_shards
from bookwright.llm.sharding import assign_shards
from tests.compare import assert_same_rows, records
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, numbered


def assert_shards_balanced(assignments: list[dict], num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in assignments if row["shard"] == n)
        for n in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(assignments)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def make_links_df(spark, links: list[tuple]):
    return spark.createDataFrame(links, "doc_id long, neighbour long")


def test_duplicate_texts_are_assigned_to_same_shard(spark, as_folder):
    unique_texts = [f"single {i}" for i in range(400)]
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            *unique_texts,
            *3 * unique_texts[:10],
            *unique_texts[10:30],
        ]
    )
    assignments = records(
        label_propagation_shards(spark, as_folder(documents=documents(spark, rows)))
    )
    assert len(assignments) == len(rows)
    assert_shards_balanced(assignments, 8)
    shards_by_text = defaultdict(set)
    for row in assignments:
        text_bytes = (rows[row["doc_id"]]["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shards_by_text[text_bytes].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_hub_component_fills_shard_without_exceeding_capacity(spark):
    ids = [*range(90), 5, 5, None]
    docs = documents(spark, [{"doc_id": doc_id} for doc_id in ids])
    links = [(leaf, 0) for leaf in range(40)] + [(0, 1), (1, 0), (2, 999), (None, 3)]
    assignments = records(assign_shards(docs, make_links_df(spark, links), shards=6))
    assert sorted(row["doc_id"] for row in assignments) == list(range(90))
    assert_shards_balanced(assignments, 6)
    shard_by_id = {row["doc_id"]: row["shard"] for row in assignments}
    assert sum(shard_by_id[doc_id] == shard_by_id[0] for doc_id in range(40)) == 15


def test_swaps_between_full_shards_reduce_edge_cut_deterministically(spark):
    rng = random.Random(3)
    links = [(n, n - n % 10 + rng.randrange(10)) for n in range(120) for _ in range(4)]
    docs = documents(spark, numbered(120 * [None]))

    def count_cut_edges(assignments: list[dict]) -> int:
        assert_shards_balanced(assignments, 3)
        shard_by_id = {row["doc_id"]: row["shard"] for row in assignments}
        return sum(shard_by_id[src] != shard_by_id[dst] for src, dst in links)

    initial, refined = (
        records(assign_shards(docs, make_links_df(spark, links), 3, n)) for n in (0, 4)
    )
    assert count_cut_edges(refined) < 0.6 * count_cut_edges(initial)
    assert_same_rows(
        assign_shards(docs.repartition(3), make_links_df(spark, links[::-1]), 3, 4),
        refined,
    )


def test_empty_table(spark, as_folder):
    assert (
        records(
            label_propagation_shards(spark, as_folder(documents=documents(spark, [])))
        )
        == []
    )
