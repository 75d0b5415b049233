"""Synthetic test documents, including edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# The operators' output and intermediate column names, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "words word at size score kept rejected fingerprint component_id shard slot host path rule "
    "verdict start end part ids label token number target taken row key count n_words _chunk"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT = generate_text(0, 150_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "Two WORDS",
    "É é İ ΑΣ ß \u212a no\u00a0break\u2003wide\x1cunit\x85next e\u0301 \u0301alone",
    "😀 emoji😀 中文 字 \x00 nul \x01 a\x01",
    "it's 1,024 <|endoftext|> !?",
    "same same same same same same same same same same same same",
]


def numbered(texts: list[str | None]) -> list[dict]:
    """Build one row per text, using its index in ``texts`` as ``doc_id``."""
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column to ``df`` for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with the conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def extract_terms(text: str | None) -> list[str]:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return re.findall("[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))
