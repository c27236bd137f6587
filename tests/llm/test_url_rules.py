"""Test URL filtering rules. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from serieslake.llm.queries import URL_RULES, url_verdicts
from serieslake.llm.url_rules import (
    ALLOW,
    BLOCK,
    _build_rule_index,
    apply_url_rules,
    create_rule_table,
)
from tests.builders import get_physical_plan
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    ascii_lower,
    row_multiset,
    table,
    unchanged_columns,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"

parametrize_plans = pytest.mark.parametrize(
    "max_inline_bytes", [2**15, 0], ids=["inline", "joined"]
)


def reference_verdict(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    host = ascii_lower(host)

    def wildcard_to_regex(pattern):
        return ".*".join(map(re.escape, pattern.split("*")))

    matches = [
        (len(rule_host + rule_path), verdict == BLOCK, rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if re.fullmatch(rf"(.*\.)?{wildcard_to_regex(rule_host)}", host)
        and re.match(wildcard_to_regex(rule_path), path)
    ]
    return max(matches)[2:] if matches else (None, ALLOW)


@parametrize_plans
def test_longest_matching_rule_takes_precedence(spark, max_inline_bytes):
    expected = [
        (
            "https://WWW.Example.com/en/a?x=/es/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "https://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("https://example.com", "example.com", "", None, ALLOW),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("http://net/es/\n1", "net", "/es/\n1", "net/es/", BLOCK),
        ("http://example.org/a.net/fr/", "example.org", "/a.net/fr/", None, ALLOW),
        ("http://É.example?u=http://a.net/fr/", "É.example", "", None, ALLOW),
        ("example.net/fr/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (
            "http://a.net/fr/" + "x/" * 50_000,
            "a.net",
            "/fr/" + "x/" * 50_000,
            "net/fr/",
            BLOCK,
        ),
    ]
    pages = table(
        spark,
        [(page_id, row[0]) for row in expected for page_id in (1, 1, None)],
        PAGE_SCHEMA,
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages),
        create_rule_table(spark, URL_RULES),
        ALLOW,
        max_inline_bytes,
    )
    assert row_multiset(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        3 * expected
    )
    assert unchanged_columns(result_df) == set(CONFLICTING_NAMES)


@parametrize_plans
def test_index_lookup_matches_brute_force(spark, as_on_large_data, max_inline_bytes):
    rng = random.Random(1)

    def join_random(separator, parts, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    parts = ["a", "ab", "b", "a-b", "c+", "test"]
    patterns = [*parts, "*", "a*", "*b"]
    rules = [
        (
            rng.choice([ALLOW, BLOCK]),
            join_random(".", patterns, 2),
            "/" + join_random("/", patterns, 2),
        )
        for _ in range(60)
    ]
    rules += [(BLOCK, "ab.test", ""), (ALLOW, "ab.test", ""), (BLOCK, "*b", "*b")]
    urls = [
        f"http://{join_random('.', parts, 3)}/{join_random('/', parts, 3)}"
        for _ in range(600)
    ]

    result_df = apply_url_rules(
        table(spark, list(enumerate(urls)), PAGE_SCHEMA),
        table(spark, rules, RULE_SCHEMA),
        ALLOW,
        max_inline_bytes,
    )
    assert row_multiset(result_df, "url", "rule", "verdict") == Counter(
        (url, *reference_verdict(url, rules)) for url in urls
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    token_counts = {"": 9, "test": 9, "shop": 5, "ads": 2, "ad": 1}
    tokens = table(
        spark, [(token,) for token in Counter(token_counts).elements()], "token string"
    )
    rules = [
        (BLOCK, "shop.test", "/ads/"),
        (BLOCK, "shop.test", "/ad"),
        (BLOCK, "*", "/*"),
        (BLOCK, "gone.test", "/"),
    ]
    assert row_multiset(
        _build_rule_index(create_rule_table(spark, rules), tokens),
        "token",
        "rules.rule",
    ).keys() == {
        ("ads", ("shop.test/ads/",)),
        ("shop", ("shop.test/ad",)),
        ("", ("*/*",)),
    }


@parametrize_plans
def test_handles_incomplete_rules_and_empty_tables(spark, max_inline_bytes):
    def get_verdicts(pages, rules, default=ALLOW):
        return row_multiset(
            apply_url_rules(pages, rules, default, max_inline_bytes), "rule", "verdict"
        )

    pages = table(spark, [(1, "http://a.test/x"), (2, "http://b.test/x")], PAGE_SCHEMA)
    rules = table(
        spark,
        [(ALLOW, "A.test", None), (None, "b.test", "/"), (ALLOW, None, "/")],
        RULE_SCHEMA,
    )
    assert get_verdicts(pages, rules, default=BLOCK).keys() == {
        ("a.test", ALLOW),
        (None, BLOCK),
    }
    assert get_verdicts(pages, rules.limit(0)) == {(None, ALLOW): 2}
    assert not get_verdicts(pages.limit(0), rules)


@parametrize_plans
def test_plans_have_no_python_operators(
    spark, small_dir, stored_plans, max_inline_bytes
):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    plan = get_physical_plan(
        apply_url_rules(
            pages, create_rule_table(spark, URL_RULES), ALLOW, max_inline_bytes
        )
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|NestedLoop|Cartesian",
        "".join([plan, *stored_plans]),
    )


def test_small_rule_set_avoids_shuffle(spark, small_dir, as_on_large_data):
    assert "Exchange" not in get_physical_plan(url_verdicts(spark, small_dir))
