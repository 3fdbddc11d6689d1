"""Test URL verdicts against a brute-force reference that checks every rule for every URL."""

import re
from itertools import product
from random import Random

import pytest

from hazecast.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.support import (
    with_colliding_columns,
    make_pages_df,
    collect_tuples,
    sort_rows,
)

HOSTS = [
    ".".join(labels)
    for size in (1, 2, 3)
    for labels in product(["a", "ba", "org"], repeat=size)
]
PATHS = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12", "/É/"]
EDGE_CASE_URLS = [
    None,
    "",
    "a.org/en/",
    "://",
    "http://A.ORG/En/1",
    "http://É.org./en/",
    "http://a.org:80/en/",
    "http://a.org?next=http://ba.org/en/",
    "x?u=http://.a.org/en/#/1",
    "http://" + "a." * 20_000 + "org/en/" + "1/" * 50_000,
]


def brute_force_match_url(url: str | None, rules: list[tuple], default: str) -> tuple:
    url_without_scheme = (url or "").partition("://")[2]
    host, slash, tail = re.split("[?#]", url_without_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + tail
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def assert_matches_brute_force(spark, default: str = "allow", **options) -> None:
    rng = Random(10)
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(HOSTS), rng.choice(PATHS))
        for _ in range(70)
    ]
    urls = (
        [f"https://{host}{path}?q=/en/" for host in HOSTS for path in PATHS]
        + EDGE_CASE_URLS
        + ["http://org/"] * 200
    )
    rows = [(i % 400 or None, url, None) for i, url in enumerate(urls)]
    result = apply_url_rules(
        with_colliding_columns(make_pages_df(spark, rows), "host", "verdict"),
        create_rule_table(spark, rules),
        default,
        **options,
    )
    expected = [
        (page_id, "key", *brute_force_match_url(url, rules, default))
        for page_id, url, _ in rows
    ]
    assert collect_tuples(
        result, "page_id", "key", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_longest_matching_rule_takes_precedence(spark):
    assert_matches_brute_force(spark)


def test_large_table_plan_handles_hash_prefix_collisions(spark, no_broadcasts):
    assert_matches_brute_force(spark, prefix_bytes=1, default="block")


def test_handles_incomplete_conflicting_and_invalid_rules(spark):
    rules = [
        ("block", None, "/"),
        (None, "a", "/"),
        ("block", "", ""),
        ("allow", "B", None),
        ("block", "b", ""),
    ]
    pages_df = make_pages_df(
        spark, [(1, "x://a/", None), (2, "x://b", None), (3, None, None)]
    )
    result = apply_url_rules(pages_df, create_rule_table(spark, rules))
    assert collect_tuples(result, "page_id", "rule", "verdict") == [
        (1, None, "allow"),
        (2, "b", "block"),
        (3, None, "allow"),
    ]
    with pytest.raises(Exception, match="Unknown verdict"):
        apply_url_rules(pages_df, create_rule_table(spark, [("deny", "a", "/")]))


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, [("block", "a", "/")])
        ).collect()
        == []
    )
    assert collect_tuples(
        apply_url_rules(
            make_pages_df(spark, [(1, "x://a/", "")]), create_rule_table(spark, [])
        ),
        "verdict",
    ) == [("allow",)]
