"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url), ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text). Each query reports on a full table.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from bookwright.llm.credentials import PARTS, find_credentials
from bookwright.llm.decontamination import contamination_report, find_overlaps
from bookwright.llm.language import fit_dictionaries, identify_language
from bookwright.llm.licenses import license_report, scan_licenses
from bookwright.llm.mixing import mix_sources
from bookwright.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, evaluate_quality
from bookwright.llm.sharding import assign_shards, links_by_key
from bookwright.llm.simhash import near_duplicate_groups
from bookwright.llm.text import TERM, text_or_empty
from bookwright.llm.token_files import read_token_files, write_token_files
from bookwright.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from bookwright.session import materialize, new_scratch_path
from bookwright.sources.dataset import table_path

log = logging.getLogger(__name__)

TOKEN_FOLDER = "spark.bookwright.tokenFolder"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language dictionary training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign the production weights round-robin by source number."""
    weight_index = (col("number") % len(SOURCE_WEIGHTS)).cast("int")
    return sources.withColumn("weight", lit(list(SOURCE_WEIGHTS))[weight_index])


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, then read them back and return a per-document summary.

    Output goes to the new directory set in ``spark.bookwright.tokenFolder``, or to a shared scratch
    path if unset. The tokenizer is loaded from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
    """
    spark = docs.sparkSession
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = spark.conf.get(TOKEN_FOLDER, None) or new_scratch_path(
        spark, "token-files"
    )
    write_token_files(docs, output_dir, tokenizer_file, END_ID, by_word=True)
    log.info("Wrote token files to %s", output_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Huffman-coded token files and return each document's offset, length and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir))


def compression_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and report the margin over the next best candidate."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_language(docs, fit_dictionaries(docs.filter(~is_held_out())))
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def host_reputation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation.

    A page whose path ends in a labelled document's ID inherits that document's label: bad if the
    document is toxic or low quality. Other pages are unlabelled.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = regexp_extract("url", r"^[^?#]*/(\d+)(/|\.html)?([?#]|$)", 1).try_cast(
        "bigint"
    )
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", is_bad.alias("bad")
    )
    labelled_urls = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(pages, labelled_urls, URL_RULES)


def golden_ratio_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    mixture = mix_sources(read_corpus_table(spark, data_dir), rotating_weights)
    return mixture.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    docs = read_corpus_table(spark, data_dir)
    overlaps = find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_report(docs, overlaps).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_TERMS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '{TERM}')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, array_to_string(words[i : i + n - 1], ' ') AS run
    FROM items, unnest(range(1, len(words) - n + 2)) AS starts(i) WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS i,
        unnest([array_to_string(words[j : j + n - 1], ' ') FOR j IN range(1, len(words) - n + 2)])
            AS run
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)),
hits AS (
    SELECT doc_id, item_id, unnest(range(i, i + n)) AS word FROM runs JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def linked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the non-weak matches."""
    docs = read_corpus_table(spark, data_dir)
    kind_order = array_position(lit([part.kind for part in PARTS]), col("kind"))
    formatted_span = concat_ws(":", "kind", "start", "end").alias("written")
    span = struct("start", kind_order.alias("order"), formatted_span)

    def concat_sorted(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["written"], ",")

    kind_filters = {
        f"n_{part.kind}": col("kind") == part.kind for part in PARTS if not part.weak
    }
    by_document = find_credentials(docs).groupBy("doc_id")
    matches = by_document.agg(
        *[count_if(is_kind).alias(name) for name, is_kind in kind_filters.items()],
        concat_sorted(when(~col("weak"), span)).alias("base"),
        concat_sorted(span).alias("spans"),
    )
    defaults = dict.fromkeys(kind_filters, 0) | {"base": "", "spans": ""}
    report = docs.select("doc_id").join(matches, "doc_id", "left").fillna(defaults)
    return report.select(
        "doc_id", *kind_filters, sha2("base", 256).alias("base_sha256"), "spans"
    )


def label_propagation_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicates."""
    text_bytes = text_or_empty().cast("binary")
    digests = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    docs = materialize(digests, "text-digests")
    assignments = assign_shards(docs, links_by_key(docs, "digest"), SHARDS)
    return docs.join(assignments, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    return license_report(scan_licenses(read_corpus_table(spark, data_dir)))


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic quality metrics and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir), measures=measures)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )
