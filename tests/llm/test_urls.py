"""All URLs in these tests are synthetic."""

import math
import random
from collections import Counter

import pytest

from smeltery.llm.queries import URL_RULES, url_classifications
from smeltery.llm.url_rules import with_matching_rule
from smeltery.llm.urls import (
    TreeSettings,
    UrlModel,
    classify_urls,
    lexical_features,
    url_parts,
)
from tests.llm.support import prose, with_conflicting_columns
from tests.support import create_dataframe, rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "rule string, verdict string"
LONG_HOST_PREFIX = "a." * 50_000

CASES = [
    (
        "https://Example.ORG/es/Page?x=1#top",
        "example.org",
        "/es/Page",
        "example.org/es/",
    ),
    ("http://a.b.example.org/en/17", "a.b.example.org", "/en/17", "example.org/en/1"),
    ("http://a.example.org/en/27", "a.example.org", "/en/27", "org/"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
    ("http://org/", "org", "/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?next=/es/", "example.org", "", None),
    ("http://borg/x", "borg", "/x", None),
    ("http://example.com/fr/1", "example.com", "/fr/1", "com/fr/"),
    ("http://example.com/DE/1", "example.com", "/DE/1", None),
    ("http://example.com:80/de/1", "example.com:80", "/de/1", None),
    ("x://É.example.com/de/\n://y/", "É.example.com", "/de/\n://y/", "com/de/"),
    (
        f"http://{LONG_HOST_PREFIX}org/{LONG_HOST_PREFIX}",
        f"{LONG_HOST_PREFIX}org",
        f"/{LONG_HOST_PREFIX}",
        "org/",
    ),
    ("example.org/es/1", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_conflicting_columns(
        create_dataframe(spark, PAGES_SCHEMA, [(None, case[0]) for case in CASES])
    )
    classified = classify_urls(pages, URL_RULES).collect()
    assert rows((row.host, row.path, row.rule) for row in classified) == Counter(
        case[1:] for case in CASES
    )
    assert all(
        row.verdict
        == URL_RULES.get(row.rule, "block" if row.block_score > 0.5 else "allow")
        for row in classified
    )


def test_dataframe_and_mapping_rules_are_equivalent(spark, no_broadcast):
    rules = URL_RULES | {
        "Example.COM": "block",
        "a.example.org/": "allow",
        "example.org/en": "block",
    }
    rules_df = create_dataframe(
        spark,
        RULES_SCHEMA,
        [*rules.items(), ("org/", "allow"), ("com/de/", "allow"), (None, "block")],
    )
    urls = [*(case[0] for case in CASES), "http://other.com/de/1"]
    parts = create_dataframe(spark, PAGES_SCHEMA, [(None, url) for url in urls]).select(
        "page_id", *url_parts()
    )
    assert rows(with_matching_rule(parts, rules_df)) == rows(
        with_matching_rule(parts, rules)
    )


def test_rules_dataframe_allows_empty_input_and_rejects_unknown_verdicts(spark):
    pages = create_dataframe(spark, PAGES_SCHEMA, [(1, "http://example.org/")])
    assert rows(
        classify_urls(pages, create_dataframe(spark, RULES_SCHEMA, [])).select(
            "rule", "verdict"
        )
    ) == rows([(None, "allow")])
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages, create_dataframe(spark, RULES_SCHEMA, [("org/", "maybe")]))


def test_lexical_features(spark):
    url = "https://a-b.example.org/x/12/?p=1&q=2#f"
    features = [feature.alias(name) for name, feature in lexical_features().items()]
    actual = (
        create_dataframe(spark, PAGES_SCHEMA, [(1, url)])
        .select(*url_parts())
        .select(*features)
        .first()
    )
    assert (actual.length, actual.host_depth, actual.path_depth, actual.parameters) == (
        len(url),
        3,
        2,
        2,
    )
    assert actual.digit_ratio == 4 / len(url)
    assert actual.entropy == pytest.approx(
        -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    )


def test_tree_model_fitted_on_bounded_sample_classifies_held_out_urls(spark):
    rng = random.Random(0)

    def generate_url(index: int) -> str:
        name, page = prose(index, 2).split()
        # The last two patterns should be blocked: one is detectable by its lexical features, the other only by its TLD.
        patterns = [f"{name}.example/{page}", f"{name}.test/{page}/{index}.html"]
        patterns += [
            f"{name}.example/{rng.getrandbits(80):x}?a=1&b={index}",
            f"{name}.invalid/{page}",
        ]
        return f"https://{patterns[index % 4]}"

    labelled = create_dataframe(
        spark,
        "url string, blocked boolean",
        [(generate_url(n), n % 4 >= 2) for n in range(1200)],
    )
    model = UrlModel.fit(labelled, TreeSettings(trees=4, max_urls=500))
    classified = classify_urls(
        create_dataframe(
            spark, PAGES_SCHEMA, [(n, generate_url(n)) for n in range(2000, 2400)]
        ),
        {},
        model,
    ).collect()
    assert (
        sum((row.verdict == "block") == (row.page_id % 4 >= 2) for row in classified)
        >= 0.98 * 400
    )


@pytest.mark.parametrize(
    ("rules", "verdict"),
    [({}, "allow"), ({"org/": "allow"}, "allow"), ({"org/": "block"}, "block")],
)
def test_single_class_or_no_labels_yield_constant_verdict(spark, rules, verdict):
    pages = create_dataframe(
        spark, PAGES_SCHEMA, [(1, "http://example.org/"), (2, "http://example.net/")]
    )
    assert {row.verdict for row in classify_urls(pages, rules).collect()} == {verdict}


def test_empty_input_returns_no_rows_and_still_rejects_unknown_verdicts(spark):
    assert classify_urls(create_dataframe(spark, PAGES_SCHEMA, []), URL_RULES).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(create_dataframe(spark, PAGES_SCHEMA, []), {"org/": "maybe"})


def test_query_classifies_every_page(spark, small_export):
    classified = url_classifications(spark, small_export).collect()
    assert (
        len(classified) == spark.read.parquet(f"{small_export}/pages.parquet").count()
    )
    assert {row.verdict for row in classified} == {"allow", "block"}
