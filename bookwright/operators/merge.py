"""Upsert staged rows into the curated book.

A staged trade missing from the book is inserted. A matching trade replaces the entire stored row if
both versions are non-null and the staged version is not lower. Rows are never deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, count, count_if, lit, struct, when

from bookwright.functions.rules import may_overwrite
from bookwright.operators.latest import greatest_per_key
from bookwright.operators.skew import split_by_keys
from bookwright.operators.sliced_window import SlicedWindow, max_before, min_before
from bookwright.schema import TRADE_FIELDS

# Merge actions for a staged trade.
INSERT = "INSERT"
UPDATE = "UPDATE"
UNCHANGED = "UNCHANGED"
SKIP = "SKIP"

# Tie-breaker columns for staged rows with the same version; the latest row is kept.
STAGING_ORDER = ("batch_id", "seq")


class InvalidBookError(ValueError):
    """Raised when the merge target has a null or duplicate trade_id."""


def deduplicate_staging(
    staging: DataFrame, order: Sequence[str] = STAGING_ORDER
) -> DataFrame:
    """Return each trade's highest-version staged row, with its row count in ``staged_rows``."""
    return greatest_per_key(
        staging, ["trade_id"], ["version", *order], staged_rows=count("*")
    )


def _validate_primary_key(book: DataFrame) -> None:
    """Check that trade_id is unique and non-null, since Parquet does not enforce keys.

    Only the key column is read and shuffled.
    """
    key_counts = book.groupBy("trade_id").count()
    violation = key_counts.filter(
        F.col("trade_id").isNull() | (F.col("count") > 1)
    ).first()
    if violation and violation.trade_id is None:
        raise InvalidBookError("The book has a null trade_id")
    if violation:
        raise InvalidBookError(f"The book repeats trade_id {violation.trade_id}")


def _pack_as_struct(
    trades: DataFrame, name: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    extra_fields = [
        col if col in trades.columns else lit(None).alias(col) for col in extra_cols
    ]
    return trades.select(
        "trade_id", struct(*TRADE_FIELDS[1:], *extra_fields).alias(name)
    )


def _upsert(book: DataFrame, updates: DataFrame) -> DataFrame:
    stored, staged = F.col("stored"), F.col("staged")
    extras = [name for name in book.columns if name not in TRADE_FIELDS]
    old = _pack_as_struct(book, "stored", extras)
    new = _pack_as_struct(updates, "staged", extras)
    use_staged = stored.isNull() | may_overwrite(staged["version"], stored["version"])
    merged = when(use_staged, staged).otherwise(stored)
    return (
        old.join(new, "trade_id", "full")
        .withColumn("row", merged)
        .select("trade_id", "row.*")
    )


def _unversioned_first_batch_rows(staging: DataFrame) -> DataFrame:
    """Return the deduplicated row from each trade's first batch, if its version is null."""
    with_age = staging.withColumn("age", bitwise_not("batch_id"))
    first_batch_rows = greatest_per_key(
        with_age, ["trade_id"], ["age", "version", "seq"]
    )
    return first_batch_rows.filter(F.col("version").isNull())


def merge_trades(
    book: DataFrame,
    staging: DataFrame,
    order: Sequence[str] = STAGING_ORDER,
    by_batch: bool = False,
) -> DataFrame:
    """Return the book after upserting ``staging``, which may have multiple rows per trade.

    Extra book columns are preserved, but become null if overwritten by a staged row without them.
    With ``by_batch``, the result matches merging the batches sequentially. This only affects a new
    trade whose first batch has no version, since no later batch can overwrite that row.
    """
    _validate_primary_key(book)
    candidates, unmatched = split_by_keys(book, staging, ["trade_id"], staging.count())
    if by_batch:
        candidates = _upsert(candidates, _unversioned_first_batch_rows(staging))
    return _upsert(candidates, deduplicate_staging(staging, order)).unionByName(
        unmatched
    )


def preview_merge(book: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the deduplicated staged rows with their ``stored_version`` and ``merge_action``."""
    action = (
        when(F.col("stored").isNull(), INSERT)
        .when(~may_overwrite(F.col("version"), F.col("stored.version")), SKIP)
        .when(struct(*TRADE_FIELDS[1:]) == F.col("stored"), UNCHANGED)
        .otherwise(UPDATE)
    )
    joined = deduplicate_staging(staging).join(
        _pack_as_struct(book, "stored"), "trade_id", "left"
    )
    return joined.withColumns(
        {"stored_version": F.col("stored.version"), "merge_action": action}
    ).drop("stored")


def filter_effective_changes(book: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the staged rows that would change the book; omitting the rest has no effect."""
    changes = preview_merge(book, staging).filter(
        F.col("merge_action").isin(INSERT, UPDATE)
    )
    return changes.select(*staging.columns)


def batch_effects(book: DataFrame, staging: DataFrame) -> DataFrame:
    """Compute per-batch merge statistics as if the batches were merged sequentially.

    All batches are evaluated in one pass. Each is compared with the highest preceding version,
    unless the trade entered the book with a null version, which no later batch can overwrite.
    """
    staged = staging.withColumn("is_staged", lit(True))
    per_batch = staged.groupBy("trade_id", "is_staged", "batch_id").agg(
        F.max("version").alias("version"), count("*").alias("staged_rows")
    )
    stored = book.select("trade_id", "version", lit(False).alias("is_staged"))
    order = ["is_staged", "batch_id"]
    history = SlicedWindow(staged, ["trade_id"], order).scan(
        per_batch.unionByName(stored, allowMissingColumns=True),
        entry=min_before(struct(*order, "version")),
        highest=max_before(F.col("version")),
    )
    is_insert = F.col("entry").isNull()
    is_update = F.col("entry.version").isNotNull() & may_overwrite(
        F.col("version"), F.col("highest")
    )
    batch_stats = (
        history.filter("is_staged")
        .groupBy("batch_id")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            count_if(is_insert).alias("inserted"),
            count_if(is_update).alias("updated"),
            count_if(~is_insert & ~is_update).alias("skipped"),
        )
    )
    return with_book_row_count(batch_stats, book, "batch_id")


def with_book_row_count(runs: DataFrame, book: DataFrame, order_col: str) -> DataFrame:
    """Add the book's row count after each run, given one row per run with an ``inserted`` count."""
    cumulative_inserts = F.sum("inserted").over(Window.orderBy(order_col))
    return runs.withColumn(
        "book_rows", cumulative_inserts + book.agg(count("*")).scalar()
    )
