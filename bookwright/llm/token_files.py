"""Read and write token IDs as Huffman-coded files, sorted by ascending ``doc_id``.

An output directory contains:

``segments/``
    Numbered parts, each a sequence of segments. A segment holds the bitstream of consecutive
    documents, their IDs and lengths, and a bit-offset checkpoint for every block. Parquet is only
    the container format: it lets Spark commit the parts on any storage despite failed task attempts.
``manifest.json``
    The code length of every token ID (enough to rebuild the canonical code), the block size, and
    each part's starting token offset. It is written last, so it marks the output as complete.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from bookwright.files import Location
from bookwright.llm.huffman import CanonicalCode, code_lengths
from bookwright.llm.offsets import shuffle_partitions
from bookwright.llm.tokenizing import split_batch, tokenize
from bookwright.session import scratch_tables

_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "checkpoints": pa.list_(pa.int64()),
        "stream": pa.binary(),
    }
)
_SEGMENT_TOKENS = 1 << 19
_PART_TOKENS = 1 << 27

# Segments are large rows, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _unpack_ids(batch: pa.RecordBatch, id_type: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)


def _count_ids(tokenized: DataFrame, id_type: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct token IDs and their counts. The vocabulary bounds the result size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in split_batch(batch, "ids", _SEGMENT_TOKENS):
                new_counts = np.bincount(
                    _unpack_ids(chunk, id_type), minlength=len(counts)
                )
                new_counts[: len(counts)] += counts
                counts = new_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id bigint, uses bigint"
    )
    totals = (
        partial_counts.groupBy("id")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("id")
    )
    return totals["id"].to_numpy(), totals["uses"].to_numpy()


def _code_from_manifest(manifest: dict) -> CanonicalCode:
    ids, lengths = (
        np.array(manifest[key], np.int64) for key in ("ids", "code_lengths")
    )
    return CanonicalCode(ids, lengths, manifest["block_tokens"])


def _encode_segments(ordered: DataFrame, id_type: str, manifest: dict) -> DataFrame:
    bytes_per_id = np.dtype(id_type).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code_from_manifest(manifest)
        token_offset = 0
        for batch in batches:
            for chunk in split_batch(batch, "ids", _SEGMENT_TOKENS * bytes_per_id):
                ids = _unpack_ids(chunk, id_type)
                stream, checkpoints = code.encode(ids)
                segment = {
                    "part": TaskContext.get().partitionId(),
                    "start_in_part": token_offset,
                    "n_tokens": len(ids),
                    "doc_ids": chunk["doc_id"].to_pylist(),
                    "doc_tokens": pc.binary_length(chunk["ids"]).to_numpy()
                    // bytes_per_id,
                    "checkpoints": checkpoints,
                    "stream": stream,
                }
                yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
                token_offset += len(ids)

    return ordered.select("doc_id", "ids").mapInArrow(
        encode, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    max_code_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token IDs to the new directory ``path``.

    The Huffman code is built from token frequencies across all documents. For ``by_word``, see
    :func:`bookwright.llm.tokenizing.tokenize`.

    Null or empty text produces only ``end_id``, and long text is never truncated. Duplicate rows
    are all written, which preserves a mixture's upsampling. Ties on ``doc_id`` are broken by a hash
    of the token IDs, and a null ``doc_id`` sorts first. Empty input produces a valid directory with
    no documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenized, id_type = tokenize(docs, tokenizer_file, end_id, by_word)
    with scratch_tables(spark, "token-ids") as checkpoint:
        # A unique row ID lets range partitioning split heavily duplicated rows across partitions.
        tokenized = checkpoint(
            tokenized.withColumn("serial", monotonically_increasing_id())
        )
        ids, counts = _count_ids(tokenized, id_type)
        manifest = {
            "block_tokens": block_tokens,
            "ids": ids.tolist(),
            "code_lengths": code_lengths(counts, max_code_bits).tolist(),
        }
        n_parts = max(shuffle_partitions(spark), int(counts.sum()) // _PART_TOKENS)
        sort_cols = ["doc_id", "content", "serial"]
        keyed = tokenized.withColumn("content", xxhash64("ids"))
        ordered = keyed.repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
        segments = _encode_segments(ordered, id_type, manifest)
        segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    sizes = dict(
        sorted(_read_segments(spark, path).groupBy("part").sum("n_tokens").collect())
    )
    manifest["part_starts"] = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    Location(spark, f"{path}/manifest.json").create_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files in ``path`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end token. Reading an incompletely written directory raises an error.
    """
    manifest = json.loads(Location(spark, f"{path}/manifest.json").read_text())

    def decode_segment(segment: dict, code: CanonicalCode) -> pa.RecordBatch:
        ids = code.decode(
            segment["stream"], segment["checkpoints"], segment["n_tokens"]
        )
        doc_lengths = np.array(segment["doc_tokens"], np.int64)
        offsets = np.cumsum(doc_lengths) - doc_lengths
        segment_offset = (
            manifest["part_starts"][str(segment["part"])] + segment["start_in_part"]
        )
        return pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment_offset + offsets,
                "n_tokens": doc_lengths,
                "ids": [
                    tokens.tobytes()
                    for tokens in np.split(ids.astype("<u4"), offsets[1:])
                ],
            }
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code_from_manifest(manifest)
        for batch in batches:
            for segment in batch.to_struct_array():
                yield decode_segment(segment.as_py(), code)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_segments(spark, path).mapInArrow(decode, schema)
