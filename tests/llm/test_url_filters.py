"""Test token-indexed URL filtering against brute-force matching of every rule on every URL."""

from __future__ import annotations

from fnmatch import fnmatchcase
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from deskscope.llm.url_filters import RULE_SCHEMA, index_rules, apply_url_rules
from tests.llm.corpus import table
from tests.support import (
    assert_keyed_rows,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)


def _create_rules_df(spark, rules):
    return table(
        spark,
        [dict(zip(("action", "host", "path"), rule)) for rule in rules],
        RULE_SCHEMA,
    )


def _create_pages_df(spark, pages):
    return table(
        spark,
        [{"page_id": page_id, "url": url} for page_id, url in pages],
        "page_id long, url string",
    )


def test_matches_brute_force_on_random_wildcard_rules(spark, as_if_large):
    rng = Random(6)

    def join_random_segments(
        separator: str, min_segments: int, *extra_segments: str
    ) -> str:
        return separator.join(
            rng.choices(
                ["a", "ab", "b", "ad-s", "x1", *extra_segments],
                k=rng.randint(min_segments, 3),
            )
        )

    rules = {
        (
            rng.choice(["allow", "block"]),
            join_random_segments(".", 2, "a*", "*"),
            f"/{join_random_segments('/', 0, '*', '*b')}",
        )
        for _ in range(120)
    } | {("block", "", "/*x1/ab"), ("allow", "x1.ab", "")}
    url_parts = [
        (
            join_random_segments(".", 1),
            rng.choice(
                [
                    "",
                    f"/{join_random_segments('/', 0)}",
                    f"/{join_random_segments('/', 2)}",
                ]
            ),
        )
        for _ in range(900)
    ]
    expected = {}
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(rule_host + rule_path),
                action == "block",
                rule_host + rule_path,
                action,
            )
            for action, rule_host, rule_path in rules
            if fnmatchcase(f".{host}", f"*.{rule_host or '*'}")
            and fnmatchcase(path, f"{rule_path}*")
        ]
        *_, rule, verdict = max(matching_rules, default=(None, "review"))
        expected[page_id] = {
            "host": host,
            "path": path,
            "rule": rule,
            "verdict": verdict,
        }
    assert len({row["rule"] for row in expected.values()}) > 30
    pages = _create_pages_df(
        spark, enumerate(f"http://{host}{path}" for host, path in url_parts)
    )
    verdicts = apply_url_rules(pages, _create_rules_df(spark, rules), default="review")
    assert_keyed_rows(verdicts, ["page_id"], expected)
    assert "Python" not in get_query_plan(verdicts) and "Arrow" not in get_query_plan(
        verdicts
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    paths = ["/shop/cart", "/shop/", "/shop/x", "/"]
    urls_df = table(
        spark,
        [{"host": "example.com", "path": path} for path in paths],
        "host string, path string",
    )
    rules = [
        ("block", "example.com", "/shop/cart/"),
        ("block", "com", "/shop/cart"),
        ("block", "*", "/ads*"),
    ]
    token_by_rule = {
        row["rule"]: row["token"]
        for row in collect_rows(index_rules(_create_rules_df(spark, rules), urls_df))
    }
    assert token_by_rule == {
        "example.com/shop/cart/": "cart",
        "com/shop/cart": "shop",
        "*/ads*": "",
    }


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("allow", "Example.com", "/en/"),
        ("block", "example.com", "en/"),
        ("block", "example.com", "/en/"),
    ]
    rules += [("block", None, "/a.b(c)[+\\$"), ("block", "org", None)]
    long_path = "/en/" + "x/" * 200_000
    cases = [
        (1, None, "", "", None),
        (2, "example.com/en/", "", "", None),
        (
            3,
            "HTTP://WWW.Example.COM/en/\n?q=/x#y",
            "www.example.com",
            "/en/\n",
            "example.com/en/",
        ),
        (4, "http://example.com/EN/", "example.com", "/EN/", None),
        (5, "http://notexample.com/en/", "notexample.com", "/en/", None),
        (
            6,
            "http://É.net/example.com/en/?u=http://a.org/",
            "É.net",
            "/example.com/en/",
            None,
        ),
        (7, "://x.org?/en/", "x.org", "", "org"),
        (7, "://x.org?/en/", "x.org", "", "org"),
        (8, "http://x.organic/aXb(c)[+\\$", "x.organic", "/aXb(c)[+\\$", None),
        (9, "file:///a.b(c)[+\\$", "", "/a.b(c)[+\\$", "/a.b(c)[+\\$"),
        (
            None,
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
        ),
    ]
    expected = [
        {
            "page_id": page_id,
            "host": host,
            "path": path,
            "rule": rule,
            "verdict": "block" if rule else "allow",
        }
        for page_id, _, host, path, rule in cases
    ]
    assert_same_rows(
        collect_rows(
            apply_url_rules(
                _create_pages_df(spark, [case[:2] for case in cases]),
                _create_rules_df(spark, rules),
            )
        ),
        expected,
    )


def test_handles_empty_tables_and_rejects_unknown_actions(spark):
    page = _create_pages_df(spark, [(1, "http://a.com/")])
    assert (
        collect_rows(
            apply_url_rules(
                _create_pages_df(spark, []),
                _create_rules_df(spark, [("block", "com", "/")]),
            )
        )
        == []
    )
    assert [
        row["verdict"]
        for row in collect_rows(apply_url_rules(page, _create_rules_df(spark, [])))
    ] == ["allow"]
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        apply_url_rules(page, _create_rules_df(spark, [("deny", "com", "/")]))
