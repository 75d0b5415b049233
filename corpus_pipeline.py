"""A five-stage pipeline that turns raw documents into token files for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the directory of the corpus tables. All but the last stage return documents.

No stage truncates long texts, and empty input produces empty output. Extra columns pass through
unchanged, regardless of name, and are ignored by the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from bookwright.llm.decontamination import drop_contaminated, find_overlaps
from bookwright.llm.language import fit_dictionaries, identify_language
from bookwright.llm.mixing import mix_sources
from bookwright.llm.queries import (
    read_corpus_table,
    export_tokens,
    is_held_out,
    rotating_weights,
)
from bookwright.llm.simhash import drop_near_duplicates
from bookwright.session import scratch_tables


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose top language does not lead by a clear margin.

    Null texts, empty texts and ties between languages are therefore dropped. Duplicate rows are
    classified independently. Rows with a null ``lang`` or ``doc_id`` are classified but excluded
    from training; if there is no training data, all rows are dropped.
    """
    dictionaries = fit_dictionaries(docs.filter(~is_held_out()))
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), dictionaries
    )
    return predictions.filter(~col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates.

    Null and empty texts form one cluster. Among duplicates, the smallest ``doc_id`` is kept.
    Identical rows are kept once, and rows with a null ``doc_id`` are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, as are all rows with
    a null ``doc_id``.
    """
    return drop_contaminated(
        docs, find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that every source meets its target.

    Null is treated as its own source. Texts with no words and rows with a null ``doc_id`` are
    dropped, and duplicate rows count once. A hash of ``doc_id`` orders each source's documents.
    """
    return mix_sources(docs, rotating_weights).whole_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum.

    A null or empty text is encoded as just the end token. Duplicate rows are all written,
    consecutively, and rows with a null ``doc_id`` come first.
    """
    return export_tokens(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    *preprocessing_stages, (_, export_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_tables(spark, "corpus-stages") as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return export_stage(spark, docs, sf_dir)
