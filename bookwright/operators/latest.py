"""Deduplication that keeps one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from bookwright.schema import TRADE_FIELDS


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key sorted by ``order`` (nulls first), plus per-key ``aggs``.

    Uses map-side partial aggregation, so a hot key shuffles only one row per task.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    last_row = F.max(struct(*order, *other_cols)).alias("last")
    grouped = rows.groupBy(*keys).agg(
        last_row, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return grouped.select(*keys, "last.*", *aggs).select(*rows.columns, *aggs)


def deduplicate_snapshot(snapshot: DataFrame) -> DataFrame:
    """Deduplicate a decoded snapshot by ``trade_id``, keeping the last line regardless of version.

    ``line_count`` is the number of input lines for each trade.
    """
    lines = snapshot.select("seq", *TRADE_FIELDS)
    return greatest_per_key(lines, ["trade_id"], ["seq"], line_count=count("*")).drop(
        "seq"
    )
