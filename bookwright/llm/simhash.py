"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some value is within floor(r / 2) of
one and ceil(r / 2) of the other. Each distinct fingerprint therefore emits the variants in its
half-radius ball, the variants are shuffled, and fingerprints that share a variant are linked. Keys
use all 64 bits, so unrelated documents do not collide more often as the corpus grows, and the
number of fingerprints per key is bounded by the size of one ball.

The partitioning hash is linear, so most variants of a ball map to a few partitions. Variants for
the same partition are shuffled as a single row and exploded afterwards.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    when,
)

from bookwright.llm.offsets import shuffle_partitions
from bookwright.llm.text import limit_arrow_batch_size, text_or_empty
from bookwright.operators.components import connected_components
from bookwright.operators.skew import salted_join
from bookwright.session import materialize

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# Beyond this distance a Hamming ball has hundreds of thousands of variants.
_MAX_DISTANCE = 6

# Target number of variants sorted per task, and enough hash buckets (cells) to balance the tasks.
_VARIANTS_PER_TASK = 500_000
_CELLS_PER_TASK = 8


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        chunk = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(chunk, bitorder="little").reshape(-1, _BITS).sum(0, np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a signed integer.

    A-Z are lowercased, and every shingle of ``shingle_words`` words is hashed with XXH64, including
    duplicates. A bit is set if it is set in more than half of the hashes, so ties give 0. Shorter
    text forms a single shingle, and text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given ``bits`` set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_flips(max_distance: int, parity: int) -> list[tuple[int, ...]]:
    """List the bit flips needed to reach the inner ball of any fingerprint within ``max_distance``.

    The inner ball has radius ``max_distance // 2``. An odd distance 2h + 1 requires h + 1 flips
    from one of the two fingerprints. At least that many differing bits lie in the same 32-bit half,
    and the fingerprints differ in ``parity``. It is therefore enough to apply those flips to the
    lower half for even parity and the upper half for odd parity, which gives 561 variants instead
    of 2,081 at distance 3.
    """
    radius = max_distance // 2
    half = range(parity * _BITS // 2, (parity + 1) * _BITS // 2)
    inner = [
        flips
        for count in range(radius + 1)
        for flips in combinations(range(_BITS), count)
    ]
    return [*inner, *combinations(half, radius + 1)] if max_distance % 2 else inner


def _shuffled_variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Expand each ``fingerprint`` to one row per Hamming ball ``variant``, partitioned by ``cell``.

    ``cell`` is the variant's hash bucket, made of one parity bit per bit field of the variant.
    """
    balls = [_hamming_ball_flips(max_distance, parity) for parity in (0, 1)]
    min_partitions = math.ceil(
        fingerprints.count() * len(balls[0]) / _VARIANTS_PER_TASK
    )
    n_partitions = max(shuffle_partitions(fingerprints.sparkSession), min_partitions)
    n_fields = (_CELLS_PER_TASK * n_partitions).bit_length()
    field_by_bit = [bit * n_fields // _BITS for bit in range(_BITS)]

    mask_groups = defaultdict(list)
    for parity, ball in enumerate(balls):
        for flips in ball:
            cell_delta = reduce(xor, [1 << field_by_bit[bit] for bit in flips], 0)
            mask_groups[parity, cell_delta].append(_mask(flips))
    parities, cell_deltas = (lit(list(values)) for values in zip(*mask_groups))
    masks = from_json(
        lit(json.dumps(list(mask_groups.values()))), "array<array<bigint>>"
    )

    simhash = col("fingerprint")
    group_index = col("bundle")
    cell = lit(0)
    for field in range(n_fields):
        field_mask = _mask(bit for bit in range(_BITS) if field_by_bit[bit] == field)
        cell += shiftleft(bit_count(simhash.bitwiseAND(field_mask)) % 2, field)
    return (
        fingerprints.select(simhash, cell.alias("cell"))
        .select("*", posexplode(cell_deltas).alias("bundle", "change"))
        .filter(parities[group_index] == bit_count(simhash) % 2)
        .select(
            simhash, group_index, col("cell").bitwiseXOR(col("change")).alias("cell")
        )
        .repartition(n_partitions, "cell")
        .select(simhash, "cell", explode(masks[group_index]).alias("mask"))
        .select(simhash, "cell", simhash.bitwiseXOR(col("mask")).alias("variant"))
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``node``, smaller ``parent``) connecting fingerprints within ``max_distance``.

    ``fingerprints`` holds distinct values. Every fingerprint that emits a variant is within range
    of any whose inner ball contains that variant. Linking each to the smallest of those gives the
    same connected components as linking all matching pairs.
    """
    simhash = col("fingerprint")

    def hamming_distance(other_col: str) -> Column:
        return bit_count(simhash.bitwiseXOR(col(other_col)))

    inner_simhash = when(hamming_distance("variant") <= max_distance // 2, simhash)
    representative = F.min(inner_simhash).over(Window.partitionBy("variant", "cell"))
    candidates = _shuffled_variants(fingerprints, max_distance).withColumn(
        "host", representative
    )
    verified = candidates.filter(hamming_distance("host").between(1, max_distance))
    edge_cols = greatest(simhash, "host").alias("node"), least(simhash, "host").alias(
        "parent"
    )
    return verified.select(*edge_cols).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, :func:`fingerprint` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved, and a null ``doc_id`` is never chosen as a component ID. Empty input produces empty
    output, and other columns are ignored.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"Ball hashing suits distances from 0 to {_MAX_DISTANCE}.")
    limit_arrow_batch_size(docs.sparkSession)
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = materialize(docs.select("doc_id", simhash), "fingerprints")
    min_ids = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    fingerprints = materialize(min_ids, "distinct-fingerprints")

    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    with_roots = fingerprints.join(
        roots, col("node") == col("fingerprint"), "left"
    ).select(
        "fingerprint", "first_id", coalesce("component", "fingerprint").alias("root")
    )
    with_roots = materialize(with_roots, "fingerprint-roots")
    row_count = hashed.count()
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = salted_join(
        with_roots, component_ids, ["root"], "fingerprint", row_count=row_count
    )
    grouped = salted_join(
        hashed, labelled, ["fingerprint"], "doc_id", row_count=row_count
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest non-null ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    canonical = docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )
    return canonical.dropDuplicates(["doc_id"])
