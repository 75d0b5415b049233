"""URL filtering based on host reputation, with manual allow/block rules as overrides.

Most hosts have few or no labelled pages, so their raw bad-page rate is unreliable. Rates are
therefore smoothed hierarchically: each host is shrunk towards its registered domain, each domain
towards its suffix, and each suffix towards the global rate. The priors are beta distributions whose
strength is estimated at every level from the variance between its members. Only built-in SQL
functions are used.
"""

import string
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from bookwright.operators.skew import salted_join
from bookwright.session import materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. All other hosts use their last label as the suffix.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au gov.uk net.au org.au org.uk"
).split()

# Prior strength in pseudo-counts: minimum, maximum, and the fallback for insufficient data.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 200.0
_DEFAULT_PRIOR = 10.0


class UrlRule(NamedTuple):
    """An allow/block rule for ``host`` and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


def _extract_host(url: Column) -> Column:
    raw_host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def _path(url: Column) -> Column:
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    """Add ``domain`` and ``suffix``. An IP address is its own domain and has an empty suffix."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^[\d.]*$|^\[")
    labels = [substring_index(hostname, ".", -count) for count in (1, 2, 3)]
    is_compound = labels[1].isin(list(compound_suffixes))
    return hosts.withColumns(
        {
            "domain": when(is_ip, hostname)
            .when(is_compound, labels[2])
            .otherwise(labels[1]),
            "suffix": when(is_ip, "").when(is_compound, labels[1]).otherwise(labels[0]),
        }
    )


def _sum_label_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("labelled", "bad")]
    )


def _prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength of the parent prior, in pseudo-counts, by the method of moments.

    Uses ANOVA to compare the variance between a parent's members with the variance within them.
    The less they differ beyond sampling noise, the stronger the prior.
    """
    size = col("labelled").cast("double")
    bad = col("bad").cast("double")
    by_parent = counts.filter(size > 0).groupBy(*parent_keys)
    anova_terms = by_parent.agg(
        (F.count("*") - 1).alias("between_df"),
        (F.sum(bad * bad / size) - F.sum(bad) ** 2 / F.sum(size)).alias("between"),
        F.sum(size - 1).alias("within_df"),
        F.sum(bad - bad * bad / size).alias("within"),
        (F.sum(size) - F.sum(size * size) / F.sum(size)).alias("weight"),
    ).drop(*parent_keys)
    between_dof, between_ss, within_dof, within_ss, weight = (
        anova_terms.groupBy().sum().first()
    )
    if not between_dof or not within_dof:
        return _DEFAULT_PRIOR
    within_variance = within_ss / within_dof
    excess_ss = between_ss - between_dof * within_variance
    if excess_ss <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(weight * within_variance / excess_ss, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _posterior(counts: DataFrame, strength: float) -> DataFrame:
    """Replace the parent's ``alpha`` and ``beta`` with each row's posterior parameters.

    The row's own counts are first subtracted from the parent's to avoid double counting.
    """
    bad = col("bad")
    good = col("labelled") - col("bad")
    others_bad = col("alpha") - bad
    others_good = col("beta") - good
    prior_rate = others_bad / (others_bad + others_good)
    return counts.withColumns(
        {
            "alpha": strength * prior_rate + bad,
            "beta": strength * (1 - prior_rate) + good,
        }
    )


def _lower_bound(z: float) -> Column:
    """Approximate a lower quantile of Beta(alpha, beta) from three moments (Cornish-Fisher)."""
    concentration = col("alpha") + col("beta")
    mean = col("alpha") / concentration
    stddev = sqrt(mean * (1 - mean) / (concentration + 1))
    skew_correction = (z * z - 1) * (1 - 2 * mean) / (3 * (concentration + 2))
    return least(greatest(mean - z * stddev + skew_correction, lit(0.0)), mean)


def host_reputation(
    labels: DataFrame,
    z: float = 1.645,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return the ``labelled`` page count, posterior ``bad_rate`` and ``bad_rate_low`` per ``host``.

    ``labels`` has a ``url`` and a boolean ``bad``. A row with a null ``bad`` only adds its host to
    the output, where the score may come entirely from the prior. ``bad_rate_low`` is the lower
    credible bound at the normal quantile ``z``; the default gives 95%.
    """
    label_counts = labels.groupBy(_extract_host(col("url")).alias("host")).agg(
        F.count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    hosts = materialize(
        _with_domain_and_suffix(label_counts, compound_suffixes), "host-tallies"
    )
    host_count, labelled_count, bad_count = (
        total or 0
        for total in hosts.agg(F.count("*"), F.sum("labelled"), F.sum("bad")).first()
    )

    suffixes = _sum_label_counts(hosts, "suffix")
    global_prior = {
        "alpha": lit(bad_count + 1.0),
        "beta": lit(labelled_count - bad_count + 1.0),
    }
    posteriors = _posterior(
        suffixes.withColumns(global_prior), _prior_strength(suffixes, [])
    )
    levels = [
        (_sum_label_counts(hosts, "domain", "suffix"), "domain", "suffix"),
        (hosts, "host", "domain"),
    ]
    for counts, level_key, parent_key in levels:
        priors = posteriors.select(parent_key, "alpha", "beta")
        joined = salted_join(
            counts, priors, [parent_key], level_key, row_count=host_count
        )
        posteriors = _posterior(joined, _prior_strength(counts, [parent_key]))
    return posteriors.select(
        "host",
        "labelled",
        (col("alpha") / (col("alpha") + col("beta"))).alias("bad_rate"),
        _lower_bound(z).alias("bad_rate_low"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in ranked
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    z: float = 1.645,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per page.

    The longest matching rule takes precedence. If none matches, a page is blocked when the lower
    bound of its host's bad rate, estimated from ``labels`` by :func:`host_reputation`, exceeds
    ``max_bad_rate``.

    A ``url`` that is null or lacks ``://`` has an empty host and path, and all such pages share one
    reputation. With no labels at all, the bad rate is 0.5 with high uncertainty. Inputs are not
    deduplicated: duplicate pages produce duplicate rows, and duplicate labels are each counted.
    Other columns are ignored.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    hosts = host_reputation(
        labels.select("url", "bad").union(unlabelled), z, compound_suffixes
    )
    url = col("url")
    parsed = pages.select(
        "page_id", _extract_host(url).alias("host"), _path(url).alias("path")
    )
    rule = _longest_matching_rule(rules)
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return salted_join(
        parsed, materialize(hosts, "host-reputation"), ["host"], "page_id"
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "labelled",
        "bad_rate",
        "bad_rate_low",
    )
