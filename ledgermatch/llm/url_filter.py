"""URL allowlist and blocklist filtering, without joining or shuffling the pages.

Each URL is expanded into the few candidate rules that could match it. The candidates across the
whole corpus form the universe of a Bloom filter cascade, which gives an exact membership test
against the rule list. Only built-in SQL functions are used.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    array_literal,
    literal,
    is_in,
    quote_identifier,
)
from ledgermatch.llm.bloom_cascade import build_cascade
from ledgermatch.llm.rows import pack_rows, unpack_rows

# In order of precedence when the same host and path are listed with both verdicts.
VERDICTS = ("block", "allow")

_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")


def filter_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each page's `host`, `path`, best matching `rule` (host + path) and `verdict`.

    `rules` has columns `verdict`, `host` and `path`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, then the longer
    host, then "block". Host matching is ASCII case-insensitive and path matching is case-sensitive.
    Unmatched pages get `default`.

    A URL that is null or has no "://" gets an empty host and path and matches no rule. Long URLs
    need no more lookups than short ones. All pages are preserved, including duplicates, and either
    input may be empty. A null rule path is treated as empty, and rules with no host or an unknown
    verdict are ignored. Other columns are preserved unless they share an output column's name.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.filter(f"host <> '' AND {is_in('verdict', VERDICTS)}").selectExpr(
        "verdict", f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path"
    )
    url_part = f"coalesce(regexp_extract({quote_identifier(url_col)}, {_HOST_AND_PATH}, {{}}), '')".format
    parsed = pack_rows(pages, host=_ascii_lower(url_part(1)), path=url_part(2))
    candidates = parsed.selectExpr(
        "*", f"{_candidate_rules(*_collect_rule_lengths(rules))} AS possible"
    )
    cascade = build_cascade(
        rules.selectExpr("struct(*) AS fit").selectExpr(f"{_rule_key('fit')} AS key"),
        candidates.selectExpr("explode(possible) AS fit").selectExpr(
            f"{_rule_key('fit')} AS key"
        ),
    )
    precedence = (
        "length(fit.host) + length(fit.path), length(fit.host), fit.verdict = 'block'"
    )
    matches = f"filter(possible, fit -> {cascade.contains(_rule_key('fit'))})"
    best_match = (
        f"array_max(transform({matches}, fit -> struct({precedence}, fit AS fit))).fit"
    )
    classified = candidates.selectExpr(
        "row", "host", "path", f"{best_match} AS winner"
    ).selectExpr(
        "*",
        "concat(winner.host, winner.path) AS rule",
        f"coalesce(winner.verdict, {literal(default)}) AS verdict",
    )
    return unpack_rows(classified, "host", "path", "rule", "verdict")


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Collect the distinct host label counts and path lengths of the rules."""
    return rules.selectExpr(
        "sort_array(collect_set(size(split(host, '[.]'))))",
        "sort_array(collect_set(length(path)))",
    ).first()


def _candidate_rules(label_counts: Sequence[int], path_lengths: Sequence[int]) -> str:
    """Return SQL for all rules of the given lengths that would match `host` and `path`."""
    counts, lengths = (
        f"cast({array_literal(x)} AS array<int>)" for x in (label_counts, path_lengths)
    )
    domains = (
        f"array_distinct(transform({counts}, n -> substring_index(host, '.', -n)))"
    )
    prefixes = f"array_distinct(transform({lengths}, n -> left(path, n)))"
    rule = "struct(ruling AS verdict, domain AS host, prefix AS path)"
    return f"""flatten(transform({domains}, domain -> flatten(transform({prefixes}, prefix ->
        transform({array_literal(VERDICTS)}, ruling -> {rule})))))"""


def _rule_key(rule: str) -> str:
    """Return SQL for a rule's string key. The separator cannot occur in a URL's host or path."""
    return f"concat_ws('#', {rule}.verdict, {rule}.host, {rule}.path)"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
