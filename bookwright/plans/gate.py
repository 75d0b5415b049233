"""Validate event files and quarantine those that would fail a strict run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, translate, when

from bookwright.operators.decode import decode_trades
from bookwright.operators.skew import salted_join
from bookwright.session import materialize
from bookwright.sinks.folders import OutputFolder


def gate_files(
    lines_df: DataFrame, ready_folder: str, quarantine_folder: str
) -> DataFrame:
    """Route lines by whether their entire file is well-formed, and return a per-file report.

    ``lines_df`` must have ``seq``, ``file_name`` and ``line_text`` columns. Lines from valid files
    are written to ``ready_folder`` as text in input order, for direct use as run input. All lines
    from other files are written to ``quarantine_folder`` as Parquet, with file name and position.
    """
    spark = lines_df.sparkSession
    lines_df = lines_df.select("seq", "file_name", "line_text")
    is_malformed = col("problem").isNotNull()
    file_stats_df = (
        decode_trades(lines_df)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_malformed).alias("malformed_count"),
            F.min(when(is_malformed, col("seq"))).alias("first_bad_seq"),
        )
    )
    files_df = materialize(file_stats_df, "checked-files")

    passed = col("first_bad_seq").isNull()
    file_status_df = files_df.select("file_name", "first_bad_seq")
    joined_df = salted_join(lines_df, file_status_df, ["file_name"], "seq")
    # Line breaks are safe to replace: in a well-formed record they only occur between tokens.
    ready_df = (
        joined_df.filter(passed)
        .orderBy("seq")
        .select(translate("line_text", "\r\n", "  "))
    )
    quarantined_df = OutputFolder(spark, quarantine_folder, "parquet").replace(
        joined_df.filter(~passed)
    )
    OutputFolder(spark, ready_folder, "text").replace(ready_df.toDF("line_text"))

    through_first_error_df = quarantined_df.filter(col("seq") <= col("first_bad_seq"))
    first_error_df = through_first_error_df.groupBy("file_name").agg(
        count("*").alias("first_bad_line")
    )
    return files_df.join(first_error_df, "file_name", "left").select(
        "file_name",
        "line_count",
        "malformed_count",
        "first_bad_line",
        passed.alias("passed"),
    )
