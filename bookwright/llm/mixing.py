"""Weighted source mixing using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into blocks with a fixed word count. The mixture has one slot per block. Slot i maps to index
``i * step`` modulo the slot count, where ``step`` is about the slot count divided by the golden
ratio, and is assigned to the source whose cumulative weight range contains that index. The mapping
is a permutation, so totals are exact, and its low discrepancy keeps every range of slots close to
the target proportions. A source's n-th slot is filled with its n-th shuffled block.

Sources are stored as DataFrame rows, so this scales from a few sources to one per web domain.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bround,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from bookwright.llm.offsets import (
    chunk_count,
    shuffle_partitions,
    with_offset,
    with_shuffled_offset,
)
from bookwright.llm.text import WORD, text_or_empty
from bookwright.operators.skew import salted_join
from bookwright.operators.sliced_window import SlicedWindow, sum_before
from bookwright.session import create_literal_df, materialize, scratch_tables

# A source-to-weight mapping, or a function that adds a ``weight`` column to the sources DataFrame,
# which has ``source``, ``source_size`` and ``number`` (the index in code point order, nulls last).
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_STEPS_TRIED = 100

# Blocks are generated in chunks of this size so that a large source is spread across all tasks.
_BLOCKS_PER_CHUNK = 64


@dataclass(frozen=True)
class Mixture:
    """A training data mixture and the documents it samples from.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.

    ``schedule`` lists the word spans to train on, in the order given by ``slot`` and ``place``.
    Each row selects ``n_words`` words from ``doc_id`` in ``source``, starting at ``first_word``.
    """

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the scheduled word count including repeats."""
        totals = self.schedule.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(totals, "doc_id", "left").fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each document in ``docs`` as many times as it is scheduled.

        At most one document per source has a fractional repeat count, which is rounded.
        """
        repeats = F.round(try_divide("taken", "size")).cast("int")
        counts = (
            self.taken()
            .select("doc_id", repeats.alias("times"))
            .filter(col("times") > 0)
        )
        rows = docs.select("doc_id", struct("*").alias("row"))
        deduplicated = rows.join(counts, "doc_id").dropDuplicates(["doc_id"])
        return deduplicated.select(inline(array_repeat("row", col("times"))))


def capped_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add each source's ``target``: its share of ``total`` by ``weight``, limited to its ``cap``.

    The excess is redistributed to uncapped sources, with one aggregation per iteration, until no
    source exceeds its cap.
    """
    weight, cap = col("weight"), col("cap")
    # Use decimals because, unlike doubles, their sum does not depend on row order.
    exact_weight = weight.cast("decimal(38, 18)")
    budget, weight_sum = 0.0, 1.0
    while True:
        allocation = budget * weight / weight_sum
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(cap <= allocation, cap)),
            F.sum(when(cap > allocation, exact_weight)),
        ).first()
        remaining = float(total - (capped_total or 0))
        if (
            not uncapped_weight
            or remaining / float(uncapped_weight) <= budget / weight_sum
        ):
            return sources.withColumn("target", least(allocation, cap.cast("double")))
        budget = remaining
        weight_sum = float(uncapped_weight)


def golden_ratio_step(slot_count: int) -> int:
    """Return a step coprime to ``slot_count`` and near ``slot_count`` divided by the golden ratio.

    Minimizes the sum of the partial quotients of step / slot_count, which bounds the discrepancy.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, slot_count
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(slot_count * _GOLDEN_SECTION)
    candidates = range(max(1, ideal_step - _STEPS_TRIED), ideal_step + _STEPS_TRIED)
    coprime = [step for step in candidates if math.gcd(step, slot_count) == 1]
    return min(
        coprime, key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step))
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _chunk_index(df: DataFrame, position_col: str, count: int) -> Column:
    """Bucket positions from 0 to ``count`` into contiguous, equal-width chunks."""
    return _int_div(col(position_col), count // chunk_count(df.sparkSession) + 1)


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join ``key`` for ``source``. Nulls compare equal inside a struct."""
    return df.withColumn("key", struct("source"))


def _with_source_number(sources: DataFrame, source_count: int) -> DataFrame:
    """Add each source's index (``number``) in code point order, nulls last."""
    flagged = sources.withColumn("unnamed", col("source").isNull())
    window = SlicedWindow(flagged, [], ["unnamed", "source"], source_count)
    ranked = window.scan(flagged, earlier=sum_before(lit(1)))
    return ranked.select(*sources.columns, coalesce("earlier", lit(0)).alias("number"))


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``, defaulting to 0."""
    if callable(weights):
        weighted = weights(sources)
    else:
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        lookup = _with_join_key(
            create_literal_df(
                sources.sparkSession, rows, "source string, weight double"
            )
        )
        weighted = _with_join_key(sources).join(lookup.drop("source"), "key", "left")
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    valid_weight = when((weight >= 0) & (weight < math.inf), weight)
    error = raise_error("A weight must be finite and not negative.")
    return weighted.select(
        *sources.columns, valid_weight.otherwise(error).alias("weight")
    )


def _allocate_blocks(
    targets: DataFrame, source_count: int, block_words: int
) -> DataFrame:
    """Add each source's word count (``words``), block count (``blocks``) and ``first_block``."""
    target_words = bround("target").cast("bigint")
    block_count = _int_div(target_words + block_words - 1, block_words)
    allocations = targets.withColumns({"words": target_words, "blocks": block_count})
    chunk = _chunk_index(allocations, "number", source_count)
    return with_offset(allocations, "first_block", [], chunk, ["number"], col("blocks"))


def _build_slots(plan: DataFrame, slot_count: int, block_words: int) -> DataFrame:
    """Map each ``slot`` to a ``block`` index and the ``number`` of that block's source.

    ``epoch`` is the number of complete passes over the source before the block starts.
    """
    spark = plan.sparkSession
    first = col("first_block")
    run = col("run")
    last = first + col("blocks") - 1
    epoch = _int_div((col("block") - first) * block_words, col("source_size"))
    source_blocks = (
        plan.filter(col("blocks") > 0)
        .withColumn("run", explode(sequence(first, last, lit(_BLOCKS_PER_CHUNK))))
        .repartition(shuffle_partitions(spark), run)
        .withColumn(
            "block", explode(sequence(run, least(run + _BLOCKS_PER_CHUNK - 1, last)))
        )
        .select("block", "number", epoch.alias("epoch"))
    )
    block = (
        col("id").cast("decimal(19, 0)")
        * golden_ratio_step(slot_count)
        % max(slot_count, 1)
    )
    slots = (
        spark.range(slot_count).select("id", block.cast("bigint")).toDF("slot", "block")
    )
    return slots.join(source_blocks, "block")


def _assign_blocks_to_slots(slots: DataFrame, slot_count: int, seed: int) -> DataFrame:
    """Assign a shuffled ``block`` to each ``slot``, keeping each source's epochs in order."""
    chunk = _chunk_index(slots, "slot", slot_count)
    ranked_slots = with_offset(
        slots.select("number", "slot"), "turn", ["number"], chunk, ["slot"]
    )
    blocks = slots.select("number", "block", "epoch")
    shuffled = with_shuffled_offset(
        blocks, "turn", ["number"], "block", seed, tier=col("epoch")
    )
    return ranked_slots.join(shuffled, ["number", "turn"]).select("slot", "block")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the word span that each document contributes to each ``block``."""
    size = col("size")
    target_words = col("words")
    offset = col("offset")
    shuffled = with_shuffled_offset(
        documents.filter(size > 0), "offset", ["number"], "doc_id", seed, size=size
    )
    repeated = shuffled.filter(offset < target_words).withColumn(
        "start", explode(sequence(offset, target_words - 1, col("source_size")))
    )
    start = col("start")
    end = least(start + size, target_words)
    block_range = sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    block_start = col("own_block") * block_words
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + block_words)
    return repeated.withColumn("own_block", explode(block_range)).select(
        (col("first_block") + col("own_block")).alias("block"),
        (span_start - block_start).alias("place"),
        "source",
        "doc_id",
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Build a mixture of ``fraction`` times the word count of ``docs``, weighted by ``source``.

    Each source is capped at ``max_repeats`` times its word count, and the excess is redistributed
    by weight. Each source contributes its target rounded to a whole word, so only its last block
    can be partial. The result is deterministic for the same rows and ``seed``, regardless of
    partitioning.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null and
    empty texts have size 0 and are never sampled; long texts span multiple blocks. Rows are
    deduplicated, and rows with a null ``doc_id`` are dropped. Empty input produces an empty
    mixture. Other columns are ignored.
    """
    if fraction < 0:
        raise ValueError("The share may not be negative.")
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size")
    valid_docs = docs.filter(col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession, "mixture-plan") as store:
        doc_sizes = store(valid_docs.select("doc_id", "source", size).distinct())
        sources = store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        source_count, total_words = sources.agg(
            F.count("*"), F.sum("source_size")
        ).first()

        weighted = _with_weight(_with_source_number(sources, source_count), weights)
        capped = store(weighted.withColumn("cap", max_repeats * col("source_size")))
        targets = capped_targets(capped, fraction * (total_words or 0)).drop(
            "weight", "cap"
        )
        plan = store(_allocate_blocks(targets, source_count, block_words))

        slot_count = plan.agg(F.sum("blocks")).first()[0] or 0
        slots = materialize(
            _build_slots(plan, slot_count, block_words), "mixture-slots"
        )
        joined = salted_join(
            _with_join_key(doc_sizes),
            _with_join_key(plan).drop("source"),
            ["key"],
            "doc_id",
        )
        documents = materialize(joined.drop("key", "blocks"), "mixture-documents")

    assignments = _assign_blocks_to_slots(slots, slot_count, seed)
    return Mixture(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        assignments.join(
            _split_into_blocks(documents, block_words, seed), "block"
        ).drop("block"),
    )
