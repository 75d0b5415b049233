"""Exact ranks and medians that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit

from bookwright.operators.sliced_window import SlicedWindow, sum_before, sum_overall


def with_rank(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, defined as 1 plus the number of rows with a higher ``score_col``.

    The distinct scores are sorted and broadcast, so ``score_col`` must have low cardinality.
    """
    score_counts = df.groupBy(score_col).count()
    cumulative_count = F.sum("count").over(Window.orderBy(desc(score_col)))
    ranks = score_counts.select(
        score_col, (cumulative_count - col("count") + 1).alias(rank_col)
    )
    return df.join(broadcast(ranks), score_col).select(*df.columns, rank_col)


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` n and ``median``, its ceil(n / 2)-th smallest value."""
    count = col("count")
    running_counts = SlicedWindow(df, keys, [value_col]).scan(
        df.groupBy(*keys, value_col).count(),
        below=sum_before(count),
        size=sum_overall(count),
    )
    count_below = coalesce("below", lit(0))
    size = col("size")
    is_median = (2 * count_below < size) & (size <= 2 * (count_below + count))
    return running_counts.filter(is_median).select(
        *keys, col(value_col).alias("median"), size
    )
