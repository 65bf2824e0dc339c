"""Tests comparing the Bloom filter cascade with exact sets, and URL verdicts with brute force."""

import re
from collections import Counter
from itertools import product

from ledgermatch.llm import queries
from ledgermatch.llm.bloom_cascade import build_cascade
from ledgermatch.llm.queries_sql import URL_VERDICTS
from ledgermatch.llm.url_filter import filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import assert_equals_sql, make_df, tuples

RULE_SCHEMA = dict.fromkeys(["verdict", "host", "path"], "string")


def brute_force_verdict(url, rules, default):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return url, host, path, rule, verdict


def test_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    members_df = spark.range(0, 220_000, 11).selectExpr("string(id) AS key")
    cascade = build_cascade(
        members_df.union(members_df), universe_df.union(universe_df)
    )
    assert len(cascade.levels) >= 3
    assert universe_df.filter(f"{cascade.contains('key')} <> (id % 11 = 0)").isEmpty()
    assert 8 * sum(len(level.words) for level in cascade.levels) < 2 * 20_000


def test_edge_case_urls_use_longest_matching_rule(spark):
    rules = [
        *queries.URL_RULES,
        ("allow", "net", "/es/"),
        ("allow", "a.example.com", "/e"),
        ("block", "école.example", ""),
    ]
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "a.example.com",
        "badexample.com",
        "",
    ]
    hosts += ["example.com:80", "u@x.net", "x.net.", "ÉCOLE.example", "école.example"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/?q=/fr/",
        "?/en/",
        "#/en/",
        "/fr/\n://a.com/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        urls[3],
        f"x://{'a.' * 20_000}net/fr/{'z' * 9999}",
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [{"url": url} for url in urls], {"url": "string"})
    )
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "com", "/en"),
        ("maybe", "com", "/en"),
    ]
    rules_df = make_df(
        spark,
        [dict(zip(RULE_SCHEMA, rule)) for rule in rules + invalid_rules],
        RULE_SCHEMA,
    )

    verdicts_df = filter_urls(
        pages_df.selectExpr("*", "1 AS host"), rules_df, default="block"
    )
    assert verdicts_df.columns == [*pages_df.columns, "host", "path", "rule", "verdict"]
    expected = Counter(brute_force_verdict(url, rules, "block") for url in urls)
    assert tuples(verdicts_df, "url", "host", "path", "rule", "verdict") == expected
    assert tuples(filter_urls(pages_df, rules_df.limit(0)), "rule", "verdict") == {
        (None, "allow"): len(urls)
    }
    assert filter_urls(pages_df.limit(0), rules_df).isEmpty()


def test_url_verdicts_match_sql_without_join_shuffle_or_python_udf(spark, small_book):
    verdicts_df = queries.url_verdicts(spark, small_book)
    assert assert_equals_sql(verdicts_df, URL_VERDICTS, small_book) > 0
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|Python", plan)
