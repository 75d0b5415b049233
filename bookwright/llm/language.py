"""Compression-based language identification.

Each language is modeled by a zstandard raw-content dictionary: plain sample text, with no training
step. A document is compressed with each dictionary and assigned the language that gives the
smallest output.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from bookwright.llm.text import limit_arrow_batch_size, text_or_empty

UNDETERMINED = "und"

# Setting target_length disables literal compression in the fast strategy, so sizes differ only by
# dictionary matches. A six-byte minimum match is long enough to avoid chance matches.
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 6,
    "window_log": 18,
    "hash_log": 17,
    "write_content_size": 0,
}

# Limit the frame size, or a long text would match its own earlier words instead of the dictionary.
_FRAME_BYTES = 2048

# Oversample during the scan, because documents with no letters are filtered out.
_OVERSAMPLING_FACTOR = 4

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def _normalize_text(text: Column) -> Column:
    """Return the lowercased words as bytes, so that case and symbols cannot bias the prediction."""
    words = regexp_replace(lower(text), r"[^\p{L}\p{M}]+", " ")
    return when(text.rlike(r"\p{L}"), words).otherwise("").cast("binary")


def fit_dictionaries(
    labelled: DataFrame,
    sample_documents: int = 500,
    excerpt_chars: int = 400,
    dictionary_bytes: int = 128 << 10,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a dictionary of at most ``dictionary_bytes`` for each ``lang`` in ``labelled``.

    Each dictionary concatenates the middle ``excerpt_chars`` characters of up to
    ``sample_documents`` documents, sampled by a hash of ``doc_id``. To bound the model size, more
    than ``max_languages`` languages raises ``ValueError``.

    Rows with a null language or no letters are ignored, and excerpts are deduplicated.
    """
    docs = labelled.filter(col("lang").isNotNull())
    counts = dict(docs.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    if not counts:
        return {}

    text = col("text")
    doc_hash = xxhash64("doc_id")
    doc_count = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("lang")
    ]
    is_sampled = pmod(doc_hash, doc_count) < _OVERSAMPLING_FACTOR * sample_documents
    start = greatest(lit(1), ((length(text) - excerpt_chars) / 2).cast("int"))
    sample = docs.filter(is_sampled & text.rlike(r"\p{L}")).select(
        "lang",
        doc_hash.alias("draw"),
        text.substr(start, lit(excerpt_chars)).alias("excerpt"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    ranked = sample.distinct().select(
        "lang", rank.alias("place"), _normalize_text(col("excerpt"))
    )

    excerpts = defaultdict(list)
    for lang, _, excerpt in sorted(
        ranked.filter(col("place") <= sample_documents).collect()
    ):
        excerpts[lang].append(bytes(excerpt))
    return {
        lang: b" ".join(dict.fromkeys(texts))[:dictionary_bytes]
        for lang, texts in excerpts.items()
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not text or not compressors:
        return UNDETERMINED, 0.0
    frames = [
        text[start : start + _FRAME_BYTES]
        for start in range(0, len(text), _FRAME_BYTES)
    ]
    (best_size, lang), *others = sorted(
        (sum(len(compressor.compress(frame)) for frame in frames), lang)
        for lang, compressor in compressors.items()
    )
    return lang, 1 - best_size / (others[0][0] if others else math.inf)


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``, based on the full ``text``.

    The score is a margin from 0 to 1: the fraction of bytes the best language saves over the
    second best, or 1 if there is only one language. Documents scoring below ``min_margin``, such as
    mixed-language text and noise, are marked as rejected but keep their top prediction.

    Text that is null, empty or has no letters is labelled ``und``, scores 0 and is rejected, as is
    every row if ``dictionaries`` is empty. Ties are broken by language name and score 0. Rows are
    classified independently, including duplicates. Existing columns with the same names are
    overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    bc_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred string, score double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content) for lang, content in bc_dicts.value.items()
        }
        for texts in batches:
            yield pa.array(
                [_predict_language(text.as_py(), compressors) for text in texts],
                _PREDICTION_TYPE,
            )

    prediction = predict_batches(_normalize_text(text_or_empty()))
    lang = prediction["lang_pred"]
    score = prediction["score"]
    is_rejected = (lang == UNDETERMINED) | (score < min_margin)
    return docs.withColumns(
        {"lang_pred": lang, "score": score, "rejected": is_rejected}
    )
