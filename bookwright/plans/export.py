"""Export events and the trade book as JSON Lines input for batch runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from bookwright.functions.amounts import is_finite
from bookwright.schema import DIMENSION_FIELDS, TRADE_FIELDS
from bookwright.sinks.folders import OutputFolder


def export_events(events_df: DataFrame, folder: str) -> DataFrame:
    """Write unreconciled events for replay and read them back.

    Output is range-partitioned by ``seq``, with file names in the same order. This preserves each
    trade's event order and avoids skew by spreading a hot trade_id across files.
    """
    sorted_df = events_df.orderBy("seq").select(*TRADE_FIELDS)
    return OutputFolder(events_df.sparkSession, folder).replace(sorted_df)


def _first_unloadable_field() -> Column:
    def is_loadable(name: str) -> Column:
        return is_finite(name) if name == "price" else col(name).isNotNull()

    required_fields = [
        name for name in TRADE_FIELDS if name not in (*DIMENSION_FIELDS, "status")
    ]
    return coalesce(
        *[when(is_loadable(name), None).otherwise(name) for name in required_fields]
    )


def export_snapshot(book_df: DataFrame, folder: str, quarantine_folder: str) -> None:
    """Write the book as a snapshot, quarantining rows that a run could not load."""
    spark = book_df.sparkSession
    validated_df = book_df.select(
        *TRADE_FIELDS, _first_unloadable_field().alias("bad_field")
    )
    is_loadable = col("bad_field").isNull()
    OutputFolder(spark, quarantine_folder, "parquet").replace(
        validated_df.filter(~is_loadable)
    )
    OutputFolder(spark, folder).replace(
        validated_df.filter(is_loadable).drop("bad_field")
    )
