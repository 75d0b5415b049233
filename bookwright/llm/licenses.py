"""License detection using an exact set-containment join between text blocks and templates.

Tokens are word bigrams. Texts are split into blocks that overlap by 50% and are at least twice the
template length, so a notice always fits in one block regardless of line wrapping. Tokens are
ordered by corpus frequency, and the prefix, length and positional filters of Xiao et al. (2008)
prune candidate pairs without losing any that meet the threshold. Only built-in SQL functions are
used, and the texts are scanned once.
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    translate,
    when,
)

from bookwright.llm.text import TERM, text_or_empty
from bookwright.session import create_literal_df, materialize


class Template(NamedTuple):
    """A license notice template of at least two words.

    Notices for related licenses differ by only a word or two, so a matching block is assigned the
    ``label`` only if it also contains the license ``name`` from the template.
    """

    label: str
    text: str
    name: str = ""


# Exact phrases and their labels, matched anywhere in a document.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps common license labels to the names used in notices.
_LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": ["Apache License"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl": ["GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License"],
}

# One-line notices for each license name, followed by excerpts from standard license texts.
TEMPLATES = (
    *(
        Template(label, f"{prefix} {name}", name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in ("under", "under a", "under the", "under the terms of the")
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
        "apache.org",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


@dataclass(frozen=True)
class LicenseScan:
    """Results of a license scan.

    ``documents``: the ``doc_id`` and ``n_words`` of each input row.

    ``phrases``: the position (``doc_id``, ``first_word``) and ``label`` of each phrase match.

    ``blocks``: each block (``doc_id``, ``first_word``, ``block_words``) that meets the threshold,
    with the ``template`` index, ``label``, ``containment`` and whether the block contains the
    license name (``named``).
    """

    documents: DataFrame
    phrases: DataFrame
    blocks: DataFrame


def _extract_terms(text: str) -> list[str]:
    return re.findall(TERM, text.encode().lower().decode())


def _extract_bigrams(text: str) -> list[str]:
    return sorted({" ".join(pair) for pair in pairwise(_extract_terms(text))})


def _find_start_positions(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: Sequence[str]
) -> DataFrame:
    """Find word positions (``at``) where a text, phrase (``labels``) or template token starts."""
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    tokenized = docs.select(
        "doc_id", regexp_extract_all(lowered, lit(TERM), 0).alias("words")
    )
    exploded = tokenized.select("*", posexplode_outer("words").alias("at", "word"))
    pos, word = col("at"), col("word")

    def starts_phrase(phrase: str) -> Column:
        terms = enumerate(_extract_terms(phrase))
        return reduce(and_, [get("words", pos + i) == term for i, term in terms])

    bigram = concat(word, lit(" "), get("words", pos + 1))
    is_token = bigram.isin(list(vocabulary))
    first_terms = sorted({_extract_terms(text)[0] for text in [*phrases, *vocabulary]})
    is_match = word.isin(first_terms) & reduce(
        or_, map(starts_phrase, phrases), is_token
    )
    labels = array(
        *[when(starts_phrase(phrase), label) for phrase, label in phrases.items()]
    )
    return exploded.filter(pos.isNull() | (pos == 0) | is_match).select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        coalesce(pos, lit(0)).cast("bigint").alias("at"),
        labels.cast("array<string>").alias("labels"),
        when(is_token, bigram).alias("token"),
    )


def _template_tokens(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Return one row per template and token. A template's blocks start every ``stride`` words."""
    rows = [
        {
            "template": template_id,
            "label": template.label,
            "stride": 1 << (len(_extract_terms(template.text)) - 1).bit_length(),
            "token": token,
            "in_name": token in _extract_bigrams(template.name),
        }
        for template_id, template in enumerate(templates)
        for token in _extract_bigrams(template.text)
    ]
    schema = "template int, label string, stride int, token string, in_name boolean"
    return create_literal_df(spark, rows, schema)


def _match_blocks(
    doc_tokens: DataFrame, template_tokens: DataFrame, threshold: float
) -> DataFrame:
    """Match text blocks to templates. Broadcast table sizes depend only on the templates."""
    counts = template_tokens.join(doc_tokens.groupBy("token").count(), "token", "left")
    rarest_first = Window.orderBy(asc_nulls_first("count"), "token")
    ranked = materialize(
        counts.withColumn("rank", dense_rank().over(rarest_first)), "tokens"
    )

    template_sets = ranked.groupBy("template", "label", "stride").agg(
        sort_array(collect_list("rank")).alias("wanted"),
        collect_list(when(col("in_name"), col("rank"))).alias("name"),
        ceil(count("*") * lit(threshold).cast("decimal(10, 9)"))
        .cast("int")
        .alias("needed"),
    )
    stride = col("stride")
    min_overlap = col("needed")
    prefix = F.slice("wanted", 1, size("wanted") - min_overlap + 1)
    index = template_sets.select("*", posexplode(prefix).alias("wanted_at", "rank"))

    ranks = ranked.select("token", "stride", "rank").distinct()
    block_start = col("at") - col("at") % stride
    overlapping_starts = array(block_start, greatest(block_start - stride, lit(0)))
    blocks = (
        doc_tokens.join(broadcast(ranks), "token")
        .withColumn("first_word", explode(overlapping_starts))
        .groupBy("doc_id", "stride", "first_word")
        .agg(sort_array(collect_set("rank")).alias("held"))
    )

    block_tokens = blocks.select("*", posexplode("held").alias("held_at", "rank"))
    is_long_enough = size("held") >= min_overlap
    max_overlap = least(
        size("held") - col("held_at"), size("wanted") - col("wanted_at")
    )
    overlap = size(array_intersect("held", "wanted"))
    verified = block_tokens.join(broadcast(index), ["stride", "rank"]).filter(
        is_long_enough & (max_overlap >= min_overlap) & (overlap >= min_overlap)
    )
    return verified.select(
        "doc_id",
        "first_word",
        (2 * stride + 1).alias("block_words"),
        "template",
        "label",
        (overlap / size("wanted")).alias("containment"),
        (size(array_except("name", "held")) == 0).alias("named"),
    ).distinct()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> LicenseScan:
    """Find ``phrases`` and blocks with at least a ``threshold`` fraction of a template's tokens.

    Matching ignores ASCII case, punctuation and line breaks. Texts are scanned in full; null and
    empty texts have no words. Token frequency ties are broken by text. Duplicate rows are kept in
    ``documents``, but their matches are deduplicated. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vocabulary = sorted(
        {token for template in templates for token in _extract_bigrams(template.text)}
    )
    positions = materialize(
        _find_start_positions(docs, phrases, vocabulary), "license-marks"
    )
    phrase_labels = positions.select(
        "doc_id", col("at").alias("first_word"), explode("labels").alias("label")
    )
    doc_tokens = positions.filter(col("token").isNotNull()).select(
        "doc_id", "at", "token"
    )
    return LicenseScan(
        positions.filter(col("at") == 0).select("doc_id", "n_words"),
        phrase_labels.filter(col("label").isNotNull()).distinct(),
        _match_blocks(
            doc_tokens, _template_tokens(docs.sparkSession, templates), threshold
        ),
    )


def license_report(scan: LicenseScan) -> DataFrame:
    """Summarize the license matches for each scanned row, with its ``doc_id`` and ``n_words``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe phrase matches only.
    ``labels`` also includes template labels; both lists are sorted and comma-separated. ``score``
    is the highest containment of any labelled match: 1 for a phrase match, and 0 if there is no
    label or ``doc_id`` is null.
    """
    template_matches = scan.blocks.filter("named").select(
        "doc_id", "label", "containment"
    )
    matches = scan.phrases.withColumn("containment", lit(1.0)).unionByName(
        template_matches, allowMissingColumns=True
    )

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    phrase_pos = col("first_word")
    label = col("label")
    summary = matches.groupBy("doc_id").agg(
        count(phrase_pos).alias("n_base"),
        F.min(phrase_pos).alias("first_word"),
        F.max(phrase_pos).alias("last_word"),
        concat_labels(when(phrase_pos.isNotNull(), label)).alias("base_labels"),
        concat_labels(label).alias("labels"),
        F.max("containment").alias("score"),
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return scan.documents.join(summary, "doc_id", "left").fillna(defaults)
