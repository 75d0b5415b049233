"""Data skew detection and skew-tolerant joins.

Hot groups, which are too large for one task, are detected from a sample of bounded size. Sampling
only affects how work is distributed: results are the same whichever groups it detects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bookwright.session import create_literal_df

# Session config keys that override the row threshold for splitting a group and the maximum number
# of 8-byte key hashes to broadcast.
HOT_GROUP_ROWS = "spark.bookwright.hotGroupRows"
BROADCAST_KEYS = "spark.bookwright.maxBroadcastKeys"

DEFAULT_BROADCAST_KEYS = 2_000_000

# Below this size, splitting a group costs more than it saves.
MIN_HOT_GROUP_ROWS = 25_000

# Together, these cap the sample at about 2 million rows and the slice count at about 65,000.
MAX_HOT_GROUPS = 16_384
SAMPLED_PER_HOT_GROUP = 128
SLICES_PER_HOT_GROUP = 4


def group_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the key columns. With no keys, all rows form one group."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _hot_group_rows(spark: SparkSession, row_count: int) -> int:
    """Return the hot group row threshold, by default half of an average shuffle partition."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    default = max(MIN_HOT_GROUP_ROWS, row_count // (2 * num_tasks))
    return max(
        int(spark.conf.get(HOT_GROUP_ROWS, str(default))),
        row_count // MAX_HOT_GROUPS,
        1,
    )


@dataclass(frozen=True)
class GroupSample:
    """Sampled rows with their ``group`` hash. Groups with at least ``hot_from`` samples are hot."""

    rows: DataFrame
    hot_from: int

    @property
    def per_slice(self) -> int:
        """The number of sampled rows per slice of a hot group."""
        return max(1, self.hot_from // SLICES_PER_HOT_GROUP)


def sample_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    row_count: int | None = None,
) -> GroupSample | None:
    """Sample ``columns`` from ``df``, or return None if all rows fit in a single task.

    Pass ``row_count``, or an upper bound on it, to avoid a count.
    """
    if row_count is None:
        row_count = df.count()
    threshold = _hot_group_rows(df.sparkSession, row_count)
    if row_count <= threshold:
        return None
    min_samples = min(SAMPLED_PER_HOT_GROUP, threshold)
    projected = df.select(group_hash(keys).alias("group"), *columns)
    return GroupSample(
        projected.sample(fraction=min_samples / threshold, seed=0), min_samples
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    row_count: int | None = None,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join of ``df`` with ``lookup``, which has few rows per key.

    Rows with a hot key are distributed across tasks by hashing ``salt_by``, a column that varies
    within the key. Only that key's lookup rows are replicated to those tasks. If ``df`` is
    expensive to compute, pass a similarly distributed table as ``shaped_like`` to sample instead.
    """
    sample = sample_groups(
        df if shaped_like is None else shaped_like, keys, (), row_count
    )
    if sample is None:
        return df.join(lookup, list(keys), how)
    sizes = sample.rows.groupBy("group").count().filter(col("count") >= sample.hot_from)
    hot = sizes.select(
        "group", ceil(col("count") / sample.per_slice).alias("salts")
    ).collect()
    if not hot:
        return df.join(lookup, list(keys), how)

    hot_df = create_literal_df(
        df.sparkSession, map(Row.asDict, hot), "group bigint, salts bigint"
    )
    hot_groups = broadcast(hot_df)
    num_salts = coalesce("salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("group", group_hash(keys)).join(
            hot_groups, "group", "left"
        )
        return joined.select(*side.columns, salt.alias("salt"))

    salted = add_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated = add_salt(
        lookup, explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``keys_df`` and non-matches.

    This avoids shuffling a large book for a small batch. ``key_count`` is an upper bound on the
    size of ``keys_df``; if it exceeds the broadcast limit, all rows count as possible matches.
    """
    if key_count > int(
        df.sparkSession.conf.get(BROADCAST_KEYS, str(DEFAULT_BROADCAST_KEYS))
    ):
        return df, df.filter(lit(False))
    hashes = broadcast(keys_df.select(group_hash(keys).alias("wanted")).distinct())
    is_match = group_hash(keys) == col("wanted")
    return df.join(hashes, is_match, "left_semi"), df.join(
        hashes, is_match, "left_anti"
    )


def prune_to_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Return the possible matches from :func:`split_by_keys`, which may include false positives."""
    return split_by_keys(df, keys_df, keys, key_count)[0]
