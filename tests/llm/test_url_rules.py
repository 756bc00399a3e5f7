import random
import re
from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.corpora import row_multiset, documents, run_reference_query
from worksledger.llm.queries import URL_RULES, url_verdicts
from worksledger.llm.url_rules import index_rules, apply_url_rules

PAGES = "page_id long, url string"
RULES = "rule string, verdict string"


def run_url_rules(spark, urls, rules, **options):
    return apply_url_rules(
        documents(spark, enumerate(urls), PAGES),
        spark.createDataFrame(rules, RULES),
        **options,
    )


def test_url_verdicts_match_reference_query(spark, corpus):
    assert_same_rows(
        url_verdicts(spark, corpus), run_reference_query(corpus, "url_verdicts")
    )


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/1": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?next=http://example.com/en/": ("a.com", "", None, "allow"),
        "HTTP://É.Example.COM/en/A#x/y": (
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://counterexample.com/en/": (
            "counterexample.com",
            "/en/",
            "com/",
            "allow",
        ),
        "://m.www.example.com/en/\n": (
            "m.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        "http://net/es/"
        + "x" * 200_000: ("net", "/es/" + "x" * 200_000, "net/es/", "block"),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
    }
    assert [
        tuple(row[1:])
        for row in sorted(run_url_rules(spark, expected, URL_RULES).collect())
    ] == list(expected.values())


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def make_random_url(parts):
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3)))
        return host + "".join(
            f"/{part}" for part in rng.choices([*parts, ""], k=rng.randint(0, 2))
        )

    def rule_matches(rule, url):
        (domain, *prefix), (host, *path) = rule.partition("/"), url.partition("/")
        domain, prefix = (
            re.escape(part).replace(r"\*", ".*") for part in (domain, "".join(prefix))
        )
        return re.fullmatch(rf"(.*\.)?{domain}", host) and re.match(
            prefix, "".join(path)
        )

    urls = [make_random_url(["a", "b", "ab", "a-b", "c+"]) for _ in range(400)]
    rules = [
        (
            make_random_url(["a", "b", "ab", "a*", "*b", "c+"]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(60)
    ]
    expected = []
    for url in urls:
        matches = sorted(
            (-len(rule), verdict != "block", rule, verdict)
            for rule, verdict in rules
            if rule_matches(rule, url)
        )
        expected.append(matches[0][2:] if matches else (None, "block"))
    invalid_rules = [(None, "allow"), ("*", None), ("*", "perhaps")]
    verdicts_df = run_url_rules(
        spark,
        [f"http://{url}" for url in urls],
        rules * 2 + invalid_rules,
        default="block",
    )
    assert [
        (row.rule, row.verdict) for row in sorted(verdicts_df.collect())
    ] == expected


def test_indexes_rule_by_rarest_complete_token(spark):
    parsed_urls_df = spark.createDataFrame(
        [("shop.com", "/en/")] * 3 + [("rare.com", "/en/")], "host string, path string"
    )
    rules_df = spark.createDataFrame(
        [(rule, "block") for rule in ("rare.com/en/", "x*.shop.com/un", "*/a")], RULES
    )
    token_by_rule = dict(
        index_rules(rules_df, parsed_urls_df).select("rule", "token").collect()
    )
    assert token_by_rule == {
        "rare.com/en/": "rare",
        "x*.shop.com/un": "shop",
        "*/a": "",
    }


def test_handles_duplicate_pages_and_empty_inputs(spark):
    duplicates_df = documents(spark, [(None, "http://a.net/fr/")] * 2, PAGES)
    verdicts_df = apply_url_rules(
        duplicates_df, spark.createDataFrame(URL_RULES, RULES)
    )
    assert row_multiset(verdicts_df, "page_id", "verdict") == Counter(
        {(None, "block"): 2}
    )
    assert run_url_rules(spark, [], URL_RULES).count() == 0
    assert run_url_rules(spark, ["http://a.net/fr/"], []).first().verdict == "allow"
