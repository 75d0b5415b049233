"""Row offsets within arbitrarily large groups, in sorted or shuffled order."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

_CHUNKS_PER_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_count(spark: SparkSession) -> int:
    """Return a power-of-two chunk count large enough to spread one group over all shuffle tasks."""
    return 1 << (_CHUNKS_PER_PARTITION * shuffle_partitions(spark) - 1).bit_length()


def exclusive_prefix_sum(
    value: Column, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Sum ``value`` over the preceding rows in each group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_offset(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    size: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``size`` (default 1) over the preceding rows in each group.

    Rows are ordered by ``chunk``, then by ``order``. Each sort covers one chunk or one group's
    chunk totals, never an entire group. Keys and chunks must not be null.
    """
    size = lit(1) if size is None else size
    chunked = df.withColumn("_chunk", chunk)
    chunk_keys = [*keys, "_chunk"]
    chunk_totals = chunked.groupBy(*chunk_keys).agg(F.sum(size).alias("_total"))
    chunk_starts = chunk_totals.select(
        *chunk_keys,
        exclusive_prefix_sum(col("_total"), keys, ["_chunk"]).alias("_start")
    )
    row_offsets = chunked.withColumn(
        "_inside", exclusive_prefix_sum(size, chunk_keys, order)
    )
    offset = col("_start") + col("_inside")
    return row_offsets.join(chunk_starts, chunk_keys).select(
        *df.columns, offset.alias(output_col)
    )


def with_shuffled_offset(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    id_col: str,
    seed: int,
    size: Column | None = None,
    tier: Column | None = None,
) -> DataFrame:
    """Apply :func:`with_offset` in a deterministic pseudorandom order.

    Rows are ordered by a hash of the ``output_col`` name, ``seed`` and the ``id_col`` value. Rows
    with a lower ``tier`` come first.
    """
    row_hash = xxhash64(lit(output_col), lit(seed), id_col)
    chunk = shiftright(row_hash, 65 - chunk_count(df.sparkSession).bit_length())
    if tier is not None:
        chunk = struct(tier.alias("tier"), chunk.alias("draw"))
    return with_offset(df, output_col, keys, chunk, [row_hash, id_col], size)


def interval_index(point: Column, widths: Sequence[int]) -> Column:
    """Return the index of the interval containing ``point``, given contiguous ``widths`` from 0."""
    upper_bounds = np.cumsum(widths, dtype=np.int64)

    @arrow_udf("int")
    def find_interval(points: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(upper_bounds, points.to_numpy(), side="right"), pa.int32()
        )

    # Make the result non-nullable, or a join on it would run a null check in a second Python
    # worker.
    return coalesce(find_interval(point), lit(0))
