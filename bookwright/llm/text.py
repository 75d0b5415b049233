"""Shared word patterns and text input helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

# A word is a sequence of characters other than ASCII whitespace, matching ``bytes.split()``.
WORD = r"[^\x20\x09-\x0D]+"

# A term is a sequence of a-z, digits and non-ASCII characters, matched after lowercasing A-Z.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit.

    A Python worker uses several times the batch size in memory and does not release it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid collisions with output columns."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
