"""URL allowlists and blocklists. Each rule is indexed by one token, so a URL is checked against only a few rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.llm.corpus import ascii_lower, lookup_table
from worksledger.operators.joins import join_group_aggregates

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule token is literal if it cannot be extended by a wildcard or by prefix matching at the end of the rule.
LITERAL_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL's tokens and used as the index key for rules with no literal token.
MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each page's ``url`` and return its ``page_id``, ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` has a ``rule``, such as ``example.com/en/``, and a ``verdict`` of ``allow`` or ``block``.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. ``*`` matches
    any characters within the host or within the path. The longest rule takes precedence; ties go to
    ``block``, then to the rule that sorts first. Null rules and null or unknown verdicts are ignored.

    The host follows the first ``://`` and is ASCII-lowercased. A URL that is null or has no ``://``
    has an empty host and path. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Returns one row per input row, including duplicates.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidates = _with_tokens(parsed_urls.select("host", "path").distinct()).join(
        index_rules(rules, parsed_urls), "token"
    )
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != "block", "rule", "verdict"
    )
    best_matches = (
        candidates.filter(F.regexp_like(F.concat("host", "path"), F.col("regex")))
        .groupBy("host", "path")
        .agg(F.min(precedence).alias("winner"))
    )
    return join_group_aggregates(
        parsed_urls, best_matches, ["host", "path"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, parsed_urls: DataFrame) -> DataFrame:
    """Build each rule's ``regex`` and index it by the rule's least frequent literal ``token`` in ``parsed_urls``."""
    host = ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    path_regex = F.when(path == "", r"(?:/|\z)").otherwise(_as_regex(path, ".*"))
    literals = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path), F.lit(LITERAL_TOKEN_PATTERN), 0
    )
    rule_tokens = rules.filter(
        F.isnotnull("rule") & F.col("verdict").isin("allow", "block")
    ).select(
        "rule",
        "verdict",
        F.concat(
            F.lit(r"(?s)\A(?:[^/]*\.)?"), _as_regex(host, "[^/]*"), path_regex
        ).alias("regex"),
        F.explode(
            F.when(F.size(literals) > 0, literals).otherwise(
                F.array(F.lit(MATCH_ALL_TOKEN))
            )
        ).alias("token"),
    )
    vocabulary = lookup_table(
        rule_tokens.select("token").distinct(), F.octet_length("token")
    )
    token_counts = (
        _with_tokens(parsed_urls)
        .join(vocabulary, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = (
        join_group_aggregates(rule_tokens, token_counts, ["token"], "left")
        .groupBy("rule", "verdict", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return lookup_table(index, 3 * F.octet_length("regex"))


def _with_tokens(parsed_urls: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN_PATTERN), 0)
    return parsed_urls.withColumn(
        "token", F.explode(F.array_union(tokens, F.array(F.lit(MATCH_ALL_TOKEN))))
    )


def _as_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard))
