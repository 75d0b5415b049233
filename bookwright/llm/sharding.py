"""Shard assignment that co-locates linked documents using balanced label propagation.

The method follows Ugander and Backstrom (2013). Linked documents start evenly distributed. Each
iteration proposes moving them to the shard with the most neighbours, and quotas limit the moves so
that no shard exceeds its capacity. Unlinked documents skip propagation and fill the remaining
capacity, so final shard row counts differ by at most one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from bookwright.llm.offsets import (
    interval_index,
    exclusive_prefix_sum,
    with_shuffled_offset,
)
from bookwright.operators.skew import salted_join
from bookwright.session import create_literal_df, materialize, scratch_tables


def links_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Link each ``doc_id`` to a ``neighbour``: the smallest ID with the same ``key``.

    A group of n documents produces n - 1 links rather than all pairs. Null keys produce no links.
    """
    keyed = docs.select("doc_id", col(key).alias("key"))
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("n")
    )
    # Spark cannot split skewed partitions when a join reads directly from an aggregation.
    min_ids = materialize(groups.filter(col("n") > 1).drop("n"), "group-firsts")
    members = salted_join(keyed, min_ids, ["key"], "doc_id")
    return members.filter(col("doc_id") != col("neighbour")).select(
        "doc_id", "neighbour"
    )


def _symmetrize_edges(links: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return distinct edges between ``doc_ids`` in both directions, excluding self-loops."""

    def reverse(edges: DataFrame) -> DataFrame:
        return edges.select("neighbour", "doc_id").toDF("doc_id", "neighbour")

    edges = links.select("doc_id", "neighbour").filter(
        col("doc_id") != col("neighbour")
    )
    link_count = edges.count()
    for _ in range(2):
        edges = reverse(
            salted_join(edges, doc_ids, ["doc_id"], "neighbour", row_count=link_count)
        )
    return edges.union(reverse(edges)).distinct()


def _join_neighbour_attributes(
    edges: DataFrame, attrs: DataFrame, edge_count: int
) -> DataFrame:
    """Join ``edges`` to their neighbour's ``attrs``, salting high-degree nodes across tasks."""
    neighbour_attrs = attrs.withColumnRenamed("doc_id", "neighbour")
    return salted_join(
        edges, neighbour_attrs, ["neighbour"], "doc_id", row_count=edge_count
    )


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, edge_count: int
) -> DataFrame:
    """Propose ``shard`` to ``target`` moves with a positive ``gain`` in co-located neighbours."""
    votes = _join_neighbour_attributes(edges, assignments, edge_count).select(
        "doc_id", "shard", lit(False)
    )
    candidates = assignments.select(
        "doc_id", "shard", lit(True).alias("is_home")
    ).union(votes)
    vote_counts = candidates.groupBy("doc_id", "shard").agg(
        count_if(~col("is_home")).alias("votes"), bool_or("is_home").alias("is_home")
    )
    rank_key = struct("votes", xxhash64("doc_id", "shard").alias("draw"), "shard")
    current_and_best = vote_counts.groupBy("doc_id").agg(
        F.max(when(col("is_home"), rank_key)).alias("home"),
        F.max(rank_key).alias("best"),
    )
    gain = col("best.votes") - col("home.votes")
    return current_and_best.filter(gain > 0).select(
        "doc_id", "home.shard", col("best.shard").alias("target"), gain.alias("gain")
    )


def _drop_conflicting_moves(
    moves: DataFrame, edges: DataFrame, edge_count: int, seed: int
) -> DataFrame:
    """Return the moves that can be applied together without reducing each other's gain.

    Moving to a shard that the neighbour is leaving gains nothing. A seeded hash decides which of
    two conflicting moves is deferred, so every move reduces the edge cut and none oscillates.
    """

    def hash_priority(id_col: str) -> Column:
        return xxhash64(lit(seed), col(id_col).cast("bigint"))

    priority_edges = edges.filter(hash_priority("doc_id") < hash_priority("neighbour"))
    blockers = _join_neighbour_attributes(priority_edges, moves, edge_count).select(
        "doc_id", "shard", "target"
    )
    blockers = blockers.distinct().toDF("opposed", "leaves", "enters")
    is_conflict = (col("leaves") == col("target")) | (col("enters") == col("shard"))
    return moves.join(
        blockers, (col("opposed") == col("doc_id")) & is_conflict, "left_anti"
    )


def _count_per_shard(df: DataFrame, shard_col: str, shards: int) -> list[int]:
    counts = dict(df.groupBy(shard_col).count().collect())
    return [counts.get(shard, 0) for shard in range(shards)]


def _remaining_capacity(assignments: DataFrame, capacities: Sequence[int]) -> list[int]:
    shard_sizes = _count_per_shard(assignments, "shard", len(capacities))
    return [capacity - count for capacity, count in zip(capacities, shard_sizes)]


def _limit_moves_to_capacity(
    moves: DataFrame, free_slots: Sequence[int], seed: int
) -> DataFrame:
    """Return the moves that fit within shard capacity, prioritizing larger gains.

    Opposite moves between two shards cancel out and are always allowed; others need ``free_slots``.
    """
    if all(
        requested <= free
        for requested, free in zip(
            _count_per_shard(moves, "target", len(free_slots)), free_slots
        )
    ):
        return moves
    limits = [
        {"target": target, "room": free} for target, free in enumerate(free_slots)
    ]
    limits = broadcast(
        create_literal_df(moves.sparkSession, limits, "target int, room bigint")
    )
    pair_cols = ["shard", "target"]
    requested = col("count")
    pair_window = Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    swaps = least(requested, F.sum(requested).over(pair_window) - requested)
    pairs = (
        moves.groupBy(*pair_cols)
        .count()
        .withColumn("swaps", swaps)
        .join(limits, "target")
    )
    reserved = exclusive_prefix_sum(requested - col("swaps"), ["target"], ["shard"])
    quota = col("swaps") + greatest(lit(0), col("room") - reserved)

    gain_tier = -floor(log2("gain"))
    ranked = with_shuffled_offset(
        moves, "place", pair_cols, "doc_id", seed, tier=gain_tier
    )
    with_quota = ranked.join(pairs.select(*pair_cols, quota.alias("quota")), pair_cols)
    return with_quota.filter(col("place") < col("quota"))


def _propagate_labels(
    edges: DataFrame,
    capacities: Sequence[int],
    max_iterations: int,
    seed: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign a ``shard`` to every linked document using balanced label propagation."""
    edge_count = edges.count()
    shuffled = with_shuffled_offset(
        edges.select("doc_id").distinct(), "turn", [], "doc_id", seed
    )
    initial_shard = (col("turn") % len(capacities)).cast("int")
    assignments = checkpoint(shuffled.select("doc_id", initial_shard.alias("shard")))
    for iteration in range(max_iterations):
        proposed = checkpoint(_propose_moves(edges, assignments, edge_count))
        if proposed.isEmpty():
            break
        proposed = checkpoint(
            _drop_conflicting_moves(proposed, edges, edge_count, seed + iteration)
        )
        accepted = _limit_moves_to_capacity(
            proposed, _remaining_capacity(assignments, capacities), seed + iteration
        )
        moves = checkpoint(accepted.select("doc_id", "target"))
        if moves.isEmpty():
            break
        joined = assignments.join(moves, "doc_id", "left")
        assignments = checkpoint(
            joined.select("doc_id", coalesce("target", "shard").alias("shard"))
        )
    return assignments


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    max_iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    ``links`` holds undirected edges as ``doc_id`` and ``neighbour``. Propagation stops when no
    document can move, or after ``max_iterations``; shards are balanced in both cases. A connected
    component that exceeds a shard's capacity is split. Slots come from a seeded shuffle and ties
    between shards are broken by hash, so results are deterministic regardless of partitioning.

    Rows and links are deduplicated. Rows with a null ``doc_id``, links to unknown documents and
    self-loops are dropped. Empty input produces empty output. Text and all other columns are
    ignored.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    with scratch_tables(docs.sparkSession, "label-propagation") as checkpoint:
        doc_ids = checkpoint(docs.select("doc_id").dropna().distinct())
        base_size, remainder = divmod(doc_ids.count(), shards)
        capacities = [base_size + (shard < remainder) for shard in range(shards)]
        edges = checkpoint(
            _symmetrize_edges(checkpoint(links.select("doc_id", "neighbour")), doc_ids)
        )
        linked = _propagate_labels(edges, capacities, max_iterations, seed, checkpoint)

        unlinked_ids = checkpoint(doc_ids.join(linked, "doc_id", "left_anti"))
        shuffled = with_shuffled_offset(unlinked_ids, "turn", [], "doc_id", seed)
        unlinked = shuffled.select(
            "doc_id",
            interval_index(col("turn"), _remaining_capacity(linked, capacities)),
        )
        assignments = checkpoint(linked.union(unlinked))
        with_slots = with_shuffled_offset(
            assignments, "slot", ["shard"], "doc_id", seed
        )
        return materialize(with_slots, "shards")
