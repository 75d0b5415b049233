"""Encode text as token IDs using a given ``tokenizers`` vocabulary."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bookwright.llm.text import BATCH_BYTES, select_id_and_text, limit_arrow_batch_size

# Limits each worker's cache of words and their token IDs to about 45 MB.
_MAX_CACHED_WORDS = 1_500_000
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Per-input tokenizer overhead exceeds the cost of encoding a word, so words are joined in batches.
_WORDS_PER_ROW = 128
_SEPARATOR = " \x01 "


def split_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` on row boundaries into chunks with about ``target_bytes`` of ``column``."""
    sizes = pc.binary_length(batch[column]).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    return (batch.slice(start, count) for start, count in zip(starts, counts))


class _Encoder:
    """Tokenizer wrapper that returns token IDs as packed arrays of ``id_type``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        separator_ids = self._ids(_SEPARATOR)
        self._separator_id = separator_ids[0] if len(separator_ids) == 1 else -1

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _each_of(self, words: Iterable[str]) -> Iterator[bytes]:
        for word_batch in batched(words, _WORDS_PER_ROW):
            ids = self._ids(_SEPARATOR.join(word_batch))
            splits = np.flatnonzero(ids == self._separator_id).tolist()
            if len(splits) == len(word_batch) - 1:
                data, size, bounds = (
                    ids.tobytes(),
                    ids.itemsize,
                    pairwise([-1, *splits, len(ids)]),
                )
                yield from (
                    data[(prev_sep + 1) * size : end * size] for prev_sep, end in bounds
                )
            else:
                yield from (self._ids(word).tobytes() for word in word_batch)

    def whole(self, texts: pa.Array) -> pa.Array:
        """Tokenize each text as a single input and return its packed token IDs."""
        return pa.array(
            [self._ids(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    def _of_distinct(self, words: pa.Array, cache: list[pa.RecordBatch]) -> pa.Array:
        """Return the token IDs of each distinct word, tokenizing only ``cache`` misses."""
        cached = pa.Table.from_batches(cache, _WORD_IDS_SCHEMA)
        positions = pc.index_in(cached["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            self._each_of(new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        if len(miss_indices) and len(cached) < _MAX_CACHED_WORDS:
            cache.append(pa.record_batch([new_words, new_ids], _WORD_IDS_SCHEMA))
        all_ids = pa.concat_arrays(
            [*cached["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def by_word(self, texts: pa.Array, cache: list[pa.RecordBatch]) -> pa.Array:
        """Tokenize each text word by word and concatenate the token IDs."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids_per_word = self._of_distinct(words.dictionary, cache).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        )


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, by_word: bool = False
) -> tuple[DataFrame, str]:
    """Return a DataFrame of ``doc_id`` and packed ``ids``, plus the NumPy dtype of a token ID.

    ``end_id`` is appended to each document. ``tokenizer_file`` is read once and broadcast to the
    executors. Set ``by_word`` if the tokenizer discards whitespace and encodes words independently:
    it then produces the same IDs several times faster. Null text is treated as empty.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = _Encoder(tokenizer_json).id_type
    end_bytes = np.array([end_id], id_type).tobytes()
    # Workers reuse their copy of the broadcast value, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer_json, []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        serialized_tokenizer, cache = broadcast_state.value
        encoder = _Encoder(serialized_tokenizer)
        for batch in batches:
            for chunk in split_batch(batch, "text", BATCH_BYTES):
                texts = chunk["text"]
                ids = encoder.by_word(texts, cache) if by_word else encoder.whole(texts)
                terminated_ids = pc.binary_join_element_wise(ids, end_bytes, b"")
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": terminated_ids}
                )
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    return (
        select_id_and_text(docs).mapInArrow(encode, "doc_id bigint, ids binary"),
        id_type,
    )
