"""Data quality checks on the curated book, and reconciliation against the snapshot file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, trim, when

from bookwright.functions.amounts import is_finite
from bookwright.functions.rules import rejection_counts
from bookwright.schema import EXPIRED, DIMENSION_FIELDS, TRADE_FIELDS, VALID


def _build_plausibility_checks() -> dict[str, Column]:
    """Map each checked field to an expression that returns a finding for implausible non-null values."""
    price = col("price")
    return {
        **{name: when(trim(name) == "", "BLANK") for name in DIMENSION_FIELDS},
        "quantity": when(col("quantity") <= 0, "NOT_POSITIVE"),
        "price": when(~is_finite(price), "NOT_FINITE").when(price <= 0, "NOT_POSITIVE"),
        "maturity_date": when(
            col("maturity_date") < col("trade_date"), "BEFORE_TRADE_DATE"
        ),
        "status": when(~col("status").isin(VALID, EXPIRED), "UNKNOWN"),
    }


def find_field_issues(book: DataFrame) -> DataFrame:
    """Return one row for each missing or implausible field of a stored trade."""
    checks = _build_plausibility_checks()

    def check_field(name: str) -> Column:
        finding = when(col(name).isNull(), "MISSING").otherwise(checks.get(name))
        return struct(lit(name).alias("field_name"), finding.alias("finding"))

    findings = inline(array(*map(check_field, TRADE_FIELDS[1:])))
    return book.select("trade_id", findings).filter(col("finding").isNotNull())


def find_snapshot_breaks(book: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find trades that differ between the book and a loaded snapshot, ignoring status."""
    compare_cols = [name for name in TRADE_FIELDS if name not in ("trade_id", "status")]
    book_row = col("book")
    snapshot_row = col("snapshot")
    joined = book.select("trade_id", struct(*compare_cols).alias("book")).join(
        snapshot.select("trade_id", struct(*compare_cols).alias("snapshot")),
        "trade_id",
        "full",
    )
    unmatched_kind = when(snapshot_row.isNull(), "ONLY_IN_BOOK").when(
        book_row.isNull(), "ONLY_IN_SNAPSHOT"
    )
    differing_fields = [
        when(~book_row[name].eqNullSafe(snapshot_row[name]), name)
        for name in compare_cols
    ]
    return joined.filter(~book_row.eqNullSafe(snapshot_row)).select(
        "trade_id",
        unmatched_kind.otherwise("DIFFERENT").alias("break_kind"),
        when(unmatched_kind.isNull(), concat_ws(",", *differing_fields)).alias(
            "differing_fields"
        ),
        book_row["version"].alias("book_version"),
        snapshot_row["version"].alias("snapshot_version"),
    )


def get_book_provenance(book: DataFrame, audit: DataFrame) -> DataFrame:
    """Return every stored or rejected trade with its row's ``origin`` and rejection counts by reason.

    ``book`` must include its internal columns. The origin is ``message``, ``staged`` or else ``stored``.
    """
    origin = when(col("arrived_at").isNotNull(), "message").when(
        col("was_staged"), "staged"
    )
    trades = book.select(*TRADE_FIELDS, origin.otherwise("stored").alias("origin"))
    counts = audit.groupBy("trade_id").agg(*rejection_counts())
    return trades.join(counts, "trade_id", "full").fillna(0, counts.columns[1:])
