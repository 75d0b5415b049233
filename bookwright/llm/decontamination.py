"""Finding benchmark text in documents with a prefix-filtered set-containment join.

A *probe* is a benchmark item or a window of one, seen as a set of word shingles. A stretch of a
document, as long as the probe, matches if it holds a given share of that set. If m of a probe's n
shingles are needed, the stretch must hold one of any n - m + 1 of them, so only that many are
joined: those that are rarest in the corpus (Chaudhuri et al., 2006; Xiao et al., 2008). The corpus
is scanned and never shuffled. Only the matches are, and those of a passage that millions of
documents share are salted.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bookwright.llm.text import TERM, limit_arrow_batch_size, text_or_empty
from bookwright.operators.skew import salted_join
from bookwright.session import materialize

# Maps every byte to its lower case if that belongs to a term, and else to a space.
_TERM_BYTES = bytes(
    byte if re.fullmatch(TERM, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)

# The same, but with an x for every byte of a term.
_TERM_MASK_TABLE = re.sub(b"[^ ]", b"x", _TERM_BYTES)

# What a shingle costs in a broadcast table, beyond its text.
_ENTRY_BYTES = 48


@dataclass(frozen=True)
class Overlaps:
    """``matches`` has a row for every stretch of a document that matches a probe.

    Its columns are ``doc_id``, ``probe``, ``first_word``, ``length``, ``containment`` and
    ``verbatim``. ``origins`` gives each ``item_id`` in which a ``probe`` stands.
    """

    matches: DataFrame
    origins: DataFrame


def _split_terms(texts: pa.Array) -> pa.Array:
    spaced = [text.as_py().translate(_TERM_BYTES).strip() or None for text in texts]
    return pc.ascii_split_whitespace(pa.array(spaced, pa.binary()).view(pa.string()))


def _terms() -> Column:
    """The terms of ``text``. A byte table finds them several times faster than a pattern."""
    split = arrow_udf(_split_terms, "array<string>")
    return coalesce(split(text_or_empty().cast("binary")), array())


def _count_terms(texts: pa.Array) -> pa.Array:
    marked = (b" " + text.as_py().translate(_TERM_MASK_TABLE) for text in texts)
    return pa.array([marks.count(b" x") for marks in marked], pa.int64())


def _hash_shingle(shingle: Column) -> Column:
    """The join key of a shingle. An array of words hashes like those words as arguments."""
    return xxhash64(F.split(shingle, " "))


def _shingles(words: Column, width: Column) -> Column:
    starts = sequence(lit(1), F.size(words) - width + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _map_probes_to_items(items: DataFrame, window_words: int | None) -> DataFrame:
    count = F.size("words")
    length = least(count, lit(window_words).cast("int"))
    starts = when(count > 0, sequence(lit(1), count - length + 1))
    split = items.select("item_id", _terms().alias("words"))
    windows = split.withColumn("start", explode(starts))
    probe = array_join(F.slice("words", col("start"), length), " ")
    return windows.select(probe.alias("probe"), "item_id").distinct()


def _build_probes(
    origins: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Each distinct probe with its set of ``shingles``, and how many of them are ``needed``."""
    words = F.split("probe", " ")
    width = least(F.size(words), lit(shingle_words))
    split = (
        origins.select("probe").distinct().withColumns({"words": words, "width": width})
    )
    sets = split.select(
        "probe",
        "width",
        F.size("words").alias("length"),
        array_distinct(_shingles(col("words"), col("width"))).alias("shingles"),
    )
    needed = ceil(F.size("shingles") * lit(threshold).cast("decimal(10, 9)"))
    return sets.withColumn("needed", needed.cast("int"))


def _explode_shingle_hashes(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """A row with the :func:`_token` of every shingle of every document.

    Generated code shares ``words`` among these rows, and hashes them where they lie.
    """
    split = docs.select("doc_id", _terms().alias("words"))
    places = split.select("*", posexplode_outer("words").alias("at", "word"))
    at, width = col("at"), col("width")
    rest = [
        when(width > ahead, get("words", at + ahead)) for ahead in range(1, max(widths))
    ]
    return (
        places.withColumn("width", explode(lit(list(widths))))
        .filter(at + width <= F.size("words"))
        .select("doc_id", "words", at, xxhash64("word", *rest).alias("token"))
    )


def _build_prefix_index(probes: DataFrame, occurrences: DataFrame) -> DataFrame:
    """A row for each prefix ``token`` of each probe, with its ``rank`` by rarity."""
    entries = probes.select("probe", explode("shingles").alias("shingle"))
    entries = entries.withColumn("token", _hash_shingle(col("shingle")))
    wanted = broadcast(entries.select("token").distinct())
    counts = occurrences.join(wanted, "token", "left_semi").groupBy("token").count()
    counted = entries.join(counts, "token", "left").fillna({"count": 0})
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ordered = counted.groupBy("probe").agg(rarest_first.alias("shingles"))
    prefix = F.slice("shingles", 1, F.size("shingles") - col("needed") + 1)
    tokens = transform(prefix, _hash_shingle)
    joined = probes.drop("shingles").join(ordered, "probe")
    return joined.select("*", posexplode(tokens).alias("rank", "token"))


def _match_probes(occurrences: DataFrame, index: DataFrame) -> DataFrame:
    at, width, length, needed = map(col, ("at", "width", "length", "needed"))
    # Length bound: the stretches that hold the shared shingle must lie within the document.
    origin = greatest(lit(0), at + width - length)
    candidates = (
        occurrences.join(broadcast(index), "token")
        .filter(origin + length <= F.size("words"))
        .withColumn("origin", origin)
        .withColumn("context", F.slice("words", origin + 1, at + length - origin))
        .drop("words")
    )
    # Positional bound: a match is found through its rarest shared shingle, so only that one and the
    # commoner ones can count, and only if they stand nearby.
    commoner = F.slice("shingles", col("rank") + 1, F.size("shingles"))
    at_best = F.size(array_intersect(commoner, _shingles(col("context"), width)))
    shifts = when(at_best >= needed, sequence(lit(0), F.size("context") - length))
    stretches = candidates.withColumn("shift", explode(shifts))

    stretch = F.slice("context", col("shift") + 1, length)
    shared = F.size(array_intersect("shingles", _shingles(stretch, width)))
    verified = stretches.filter(shared >= needed).select(
        "doc_id",
        "probe",
        (col("origin") + col("shift")).alias("first_word"),
        length,
        (shared / F.size("shingles")).alias("containment"),
        (array_join(stretch, " ") == col("probe")).alias("verbatim"),
    )
    return verified.distinct()


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window_words: int | None = 10,
    threshold: float | None = None,
    shingle_words: int = 3,
    max_index_bytes: int = 128 << 20,
) -> Overlaps:
    """Every stretch of ``docs`` that holds a probe of ``items`` (``item_id``, ``text``).

    The probes are all runs of ``window_words`` terms; a shorter item, or any item if that is None,
    is a single probe. A stretch must hold the share ``threshold`` of a probe's shingles or, by
    default, repeat it word for word. A benchmark whose index would exceed ``max_index_bytes`` is
    matched in as many blocks as it needs, one after the other, with the same result.

    Null and empty texts have no terms and match nothing, on either side. Repeated rows give their
    matches once, shingles of equal rarity are ordered by their text, and other columns are ignored.
    """
    if threshold is not None and not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    limit_arrow_batch_size(docs.sparkSession)
    origins = materialize(_map_probes_to_items(items, window_words), "benchmark-probes")
    probes = materialize(
        _build_probes(origins, threshold or 1.0, shingle_words), "benchmark-sets"
    )

    size = F.size("shingles").cast("bigint")
    row_bytes = size * _ENTRY_BYTES + (shingle_words + 1) * octet_length("probe")
    index_bytes, widths = probes.agg(
        F.sum((size - col("needed") + 1) * row_bytes), collect_set("width")
    ).first()
    blocks = math.ceil((index_bytes or 1) / max_index_bytes)
    occurrences = _explode_shingle_hashes(docs, sorted(widths) or [shingle_words])

    found = []
    for block in range(blocks):
        some = probes.filter(pmod(xxhash64("probe"), lit(blocks)) == block)
        index = materialize(_build_prefix_index(some, occurrences), "benchmark-index")
        found.append(
            materialize(_match_probes(occurrences, index), "benchmark-matches")
        )
    matches = reduce(DataFrame.union, found)
    return Overlaps(
        matches.filter("verbatim") if threshold is None else matches, origins
    )


def contamination_report(docs: DataFrame, overlaps: Overlaps) -> DataFrame:
    """For each row its ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the words inside any match, and ``item_ids`` is the sorted array of the matched
    items. A row without ``doc_id`` cannot be told from others, and is reported as clean.
    """
    start = col("first_word")
    end = col("first_word") + col("length")
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "length")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new_words = greatest(lit(0), end - greatest(start, reached))
    stretches = overlaps.matches.select("doc_id", new_words.alias("new_words"))
    hit = stretches.groupBy("doc_id").agg(F.sum("new_words").alias("n_hit"))

    held = overlaps.matches.select("doc_id", "probe").distinct()
    sources = salted_join(
        held, overlaps.origins, ["probe"], "doc_id", shaped_like=overlaps.matches
    )
    named = sources.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    n_words = arrow_udf(_count_terms, "bigint")(text_or_empty().cast("binary"))
    sized = docs.select("doc_id", n_words.alias("n_words"))
    return sized.join(hit.join(named, "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, overlaps: Overlaps) -> DataFrame:
    """The rows of ``docs`` without a match. Rows without ``doc_id`` go or stay together."""
    leaked = materialize(overlaps.matches.select("doc_id").distinct(), "contaminated")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti")
