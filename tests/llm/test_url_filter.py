import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import (
    UrlRule,
    filter_urls,
    host_reputation,
    label_by_content,
)
from tests.llm.texts import generate_text, table, add_conflicting_columns

# All URLs and outcomes in this module are synthetic.
CASES = [
    (
        "http://A.Example.COM/en/1?x=/y#z",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?q=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("ftp://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", "block"),
    ("://ÑU.internet/fr/#", "Ñu.internet", "/fr/", None, "allow"),
    (
        "http://a.net/fr/" + "x" * 50_000,
        "a.net",
        "/fr/" + "x" * 50_000,
        "net/fr/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def create_outcomes_df(spark, host_counts):
    """Build page outcomes from (bad, good) counts per host, plus one null outcome per host."""
    rows = [
        (f"https://{host}/", is_bad)
        for host, (n_bad, n_good) in host_counts.items()
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]
    return table(spark, rows, "url string, is_bad boolean")


@pytest.fixture(scope="module")
def outcomes(spark):
    host_counts = {f"h{n}.site{n % 12}.org": (n % 3, 20) for n in range(48)}
    host_counts |= {f"h{n}.farm.org": (19, 1) for n in range(8)}
    host_counts |= {f"www.scam{n}.biz": (15, 0) for n in range(30)}
    host_counts |= {"new.farm.org": (3, 0), "unlucky.site1.org": (3, 0)}
    host_counts |= {"honest.farm.org": (3, 400), "giant.site2.org": (5000, 0)}
    return create_outcomes_df(spark, host_counts)


def test_longest_matching_rule_takes_precedence(spark):
    pages = add_conflicting_columns(create_pages_df(spark, [case[0] for case in CASES]))
    verdicts_df = filter_urls(
        pages.unionByName(pages), create_outcomes_df(spark, {}), queries.URL_RULES
    )
    actual_df = verdicts_df.orderBy("page_id").select(
        "url", "host", "path", "rule", "verdict", "row"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (*case, "mine") for case in CASES for _ in range(2)
    ]


def test_host_reputation_shrinks_toward_domain_and_suffix_priors(spark, outcomes):
    expected = {
        "h1.farm.org": "block",
        "user@H1.farm.org.:8080": "block",
        "new.farm.org": "block",
        "unseen.unseen.biz": "block",
        "giant.site2.org": "block",
        "honest.farm.org": "allow",
        "unseen.farm.org": "allow",
        "h2.farm.org": "allow",
        "unlucky.site1.org": "allow",
        "unseen.site2.org": "allow",
        "unseen.unseen.org": "allow",
    }
    pages = create_pages_df(spark, [f"http://{host}/" for host in expected])
    verdicts_df = filter_urls(pages, outcomes, [UrlRule("allow", "h2.farm.org")])
    actual = dict(zip(expected, verdicts_df.orderBy("page_id").collect(), strict=True))
    assert {host: row.verdict for host, row in actual.items()} == expected
    # This domain has one good host, so an unseen host's bad rate is high but too uncertain to block.
    assert (
        actual["unseen.farm.org"].bad_rate_low
        < 0.5
        < actual["unseen.farm.org"].bad_rate
    )


def test_domains_follow_public_suffixes(spark):
    expected = {
        ("a.shop.co.uk", "shop.co.uk", "co.uk"),
        ("a.b.shop.uk", "shop.uk", "uk"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.7", "192.0.2.7", ""),
    }
    pages = create_pages_df(spark, [f"http://{site}" for site, _, _ in expected])
    actual_df = host_reputation(pages, create_outcomes_df(spark, {})).select(
        "site", "domain", "suffix"
    )
    assert set(map(tuple, actual_df.collect())) == expected


def test_labels_pages_by_visible_text(spark):
    article = f"<script>if (a<b) '</p>$$$$$$';</script><!-- ### --><p>{generate_text(1, 20)} &amp;&amp;</p>"
    rows = [
        ("good", article),
        ("thin", f"<p>hi</p><style>{generate_text(2, 50)}"),
        ("unfetched", None),
    ]
    actual = label_by_content(table(spark, rows, "url string, html string")).collect()
    assert dict(actual) == {"good": False, "thin": True}


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(create_pages_df(spark, []), create_outcomes_df(spark, {})).collect()
        == []
    )


def test_url_verdicts_query_classifies_every_page(spark, small_dir):
    actual = queries.url_verdicts(spark, small_dir).collect()
    assert len(actual) == queries.read(spark, small_dir, "pages").count()
    assert {row.verdict for row in actual} == {"allow", "block"}
    assert all(0 <= row.bad_rate_low <= row.bad_rate <= 1 for row in actual)
