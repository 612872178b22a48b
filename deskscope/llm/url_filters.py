"""Allow or block URLs using pattern rules, scaling to millions of rules.

A rule specifies a host and a path. It matches that host and all its subdomains when the URL's path starts with the
rule's path. In both, ``*`` matches any sequence of characters; an empty host matches every host.

Testing every rule against every URL would be a cross join. Instead, each rule is indexed by one literal token that
any matching URL must contain, choosing the token that is rarest among the URLs. An equi-join on URL tokens finds the
candidate rules, and only their regular expressions are evaluated. Everything runs in Spark's built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.llm.common.rows import split_by_bloom_filter
from deskscope.operators.core.joins import broadcast_or_salted_join, null_safe_join
from deskscope.session import checkpoint_dataframe

RULE_SCHEMA = "action string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Added to every URL's tokens as the join key for rules that have no literal token.
_MATCH_ALL_TOKEN = ""


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _empty_if_null(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return _lower_ascii(
        F.regexp_extract(_empty_if_null(url), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``, preserving case; empty if absent."""
    return F.regexp_extract(_empty_if_null(url), _HOST_AND_PATH_PATTERN, 2)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"([\\.\[\]{}()+?^$|])", r"\\$1")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's name, action, regex over the concatenated host and path, and literal tokens."""
    host = _lower_ascii(_empty_if_null(F.col("host")))
    path = _empty_if_null(F.col("path"))
    path = F.when((path == "") | path.startswith("/"), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    host_regex = F.when(host == "", "[^/]*").otherwise(
        F.concat(F.lit(r"(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"))
    )
    regex = F.concat(
        F.lit("(?s)^"), host_regex, F.lit(r"(?=/|\z)"), _wildcard_to_regex(path, ".*")
    )
    # Paths match by prefix, so a trailing token may be partial, just like a token next to a wildcard.
    prefix_pattern = F.concat(host, F.lit("/"), path, F.lit("*"))
    tokens = F.filter(
        F.split(prefix_pattern, r"[^A-Za-z0-9*]+"),
        lambda token: (token != "") & ~token.contains("*"),
    )
    invalid_action_error = F.raise_error(
        F.concat(
            F.lit("A rule must allow or block, not: "), _empty_if_null(F.col("action"))
        )
    )
    return rules.select(
        F.concat(host, path).alias("rule"),
        F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action"))
        .otherwise(invalid_action_error)
        .alias("action"),
        regex.alias("regex"),
        tokens.alias("tokens"),
    )


def _explode_url_tokens(urls: DataFrame) -> DataFrame:
    tokens = F.split(F.concat("host", "path"), "[^A-Za-z0-9]+")
    return urls.select(
        "host",
        "path",
        F.explode(F.array_union(tokens, F.array(F.lit(_MATCH_ALL_TOKEN)))).alias(
            "token"
        ),
    )


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return ``rule``, ``action``, ``regex`` and the ``token`` of each rule that occurs in the fewest rows of ``urls``.

    Ties are broken by token length, longest first, and then by sort order.
    """
    rule_tokens = _compile_rules(rules).select(
        "rule", "action", "regex", F.explode_outer("tokens").alias("token")
    )
    rule_tokens = rule_tokens.fillna({"token": _MATCH_ALL_TOKEN})
    url_tokens, _ = split_by_bloom_filter(
        _explode_url_tokens(urls), F.col("token"), rule_tokens.select("token")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rule_token_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    )
    return rule_token_counts.groupBy("rule", "action", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    ``rules`` has an ``action`` (allow or block; anything else is an error), a ``host`` and a ``path``, with null
    treated as empty. The longest matching rule applies; ties prefer block over allow, then the last in sort order.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. URLs may have any length. Duplicate rows and rows with a null id are evaluated like any
    other. Other columns are ignored, and empty input returns an empty result.
    """
    urls = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    rule_index = checkpoint_dataframe(index_rules(rules, urls))
    url_tokens, _ = split_by_bloom_filter(
        _explode_url_tokens(urls.select("host", "path").distinct()),
        F.col("token"),
        rule_index.select("token"),
    )
    candidates = broadcast_or_salted_join(
        url_tokens, rule_index, ["token"], ["host", "path"]
    )
    best_matches = (
        candidates.filter(F.regexp_like(F.concat("host", "path"), F.col("regex")))
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(F.length("rule"), F.col("action") == BLOCK, "rule", "action")
            ).alias("winner")
        )
    )
    return null_safe_join(urls, best_matches, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.action", F.lit(default)).alias("verdict"),
    )
