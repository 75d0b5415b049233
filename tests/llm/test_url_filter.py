"""Test URL rules and host reputation scores on synthetic URLs."""

import numpy as np
import pytest

from bookwright.llm.queries import URL_RULES, host_reputation_filter
from bookwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_reputation,
    classify_urls,
)
from tests.compare import records
from tests.llm.corpus import with_conflicting_columns

URL_PARSE_CASES = {
    "https://Blog.Example.COM/en/1?x=/#y": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?to=http://a.net/fr/": ("example.com", "", None, ALLOW),
    "x://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK),
    "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, ALLOW),
    "http://a.test/" + "p" * 500_000: ("a.test", "/" + "p" * 500_000, None, ALLOW),
    "example.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls: list):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def make_labelled_pages_df(spark, label_counts: dict[str, tuple[int, int]]):
    """Create pages from each host's (bad, good) counts, plus one unlabelled page per host."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (num_bad, num_good) in label_counts.items()
        for is_bad in num_bad * [True] + num_good * [False] + [None]
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, bad boolean")
    )


def test_applies_longest_matching_rule_and_preserves_duplicates(spark):
    pages_df = make_pages_df(spark, list(URL_PARSE_CASES))
    classified_df = classify_urls(
        pages_df.union(pages_df), make_labelled_pages_df(spark, {}), URL_RULES
    ).orderBy("page_id")
    actual = [
        tuple(row)
        for row in classified_df.select("host", "path", "rule", "verdict").collect()
    ]
    assert actual[::2] == actual[1::2] == list(URL_PARSE_CASES.values())


def test_hosts_inherit_domain_reputation_unless_evidence_overrides_it(spark):
    label_counts = {f"h{n}.spam.co.uk": (19, 1) for n in range(20)}
    label_counts |= {
        f"h{n}.{name}.co.uk": (1, 19)
        for n in range(20)
        for name in ("news", "shop", "a")
    }
    label_counts |= {"unlucky.news.co.uk": (1, 0), "hacked.news.co.uk": (60, 0)}
    expected = {
        "unseen.spam.co.uk:8080": BLOCK,
        "unlucky.news.co.uk": ALLOW,
        "hacked.news.co.uk": BLOCK,
        "unseen.co.uk": ALLOW,
        "192.0.2.1": ALLOW,
        "h0.spam.co.uk": ALLOW,
        "h0.shop.co.uk": BLOCK,
    }
    rules = [UrlRule(ALLOW, "h0.spam.co.uk", "/")]
    rules += [UrlRule(verdict, "h0.shop.co.uk", "/") for verdict in (ALLOW, BLOCK)]
    urls = [f"http://{host}/" for host in expected]
    results = records(
        classify_urls(
            make_pages_df(spark, urls),
            make_labelled_pages_df(spark, label_counts),
            rules,
        )
    )
    assert {row["host"]: row["verdict"] for row in results} == expected
    assert all(0 <= row["bad_rate_low"] <= row["bad_rate"] < 1 for row in results)


def test_posterior_matches_manual_calculation(spark):
    # The suffix and domain have no siblings, so both get Beta(5 + 10, 5 + 10). The mean squares are
    # 0.8 between hosts and 4.2 / 18 within hosts, giving a host prior strength of 70 / 17 pages.
    reputation_df = host_reputation(
        make_labelled_pages_df(spark, {"a.x.test": (7, 3), "b.x.test": (3, 7)})
    )
    prior_strength = 70 / 17
    prior_mean = (15 - 7) / (30 - 10)
    bad_rate = (prior_strength * prior_mean + 7) / (prior_strength + 10)
    worse_host, better_host = records(reputation_df.orderBy("host"))
    assert (worse_host["bad_rate"], better_host["bad_rate"]) == pytest.approx(
        (bad_rate, 1 - bad_rate)
    )
    draws = np.random.default_rng(0).beta(
        *np.array([bad_rate, 1 - bad_rate]) * (prior_strength + 10), 100_000
    )
    assert worse_host["bad_rate_low"] == pytest.approx(
        np.quantile(draws, 0.05), abs=0.01
    )


@pytest.mark.parametrize("count", [0, 60])
def test_query_derives_page_outcomes_from_document_labels(spark, as_folder, count):
    urls = [
        f"http://{'bad' if n % 2 else 'good'}.test/en/{n}.html?page=2"
        for n in range(count)
    ]
    labels = [(n, None if n == 0 else 1, n % 2) for n in range(count)]
    data_dir = as_folder(
        pages=make_pages_df(spark, urls),
        labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    classified_df = host_reputation_filter(spark, data_dir).orderBy("page_id")
    assert [row["verdict"] for row in records(classified_df)] == count // 2 * [
        ALLOW,
        BLOCK,
    ]
