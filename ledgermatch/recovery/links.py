"""Merge the overlapping, possibly conflicting reference search results into one review list."""

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate, array_literal, union_all
from ledgermatch.operators.fuzzy import DEFAULT_RULE, FuzzyRule, fuzzy_pass
from ledgermatch.recovery import references, typos
from ledgermatch.session import run_concurrently
from ledgermatch.sources.workspace import materialize

# Evidence types for a link, strongest first.
EVIDENCE_TYPES = ("RESPELLED_REFERENCE", "TRUNCATED_REFERENCE", "MISTYPED_REFERENCE")

_PAIR_KEY = ("switch_record_id", "bank_record_id")


def propose_links(residuals: DataFrame, rule: FuzzyRule = DEFAULT_RULE) -> DataFrame:
    """Propose one-to-one links between missing or ambiguous records, with their `evidence`.

    These are proposals only. A link becomes a match through a manual decision.
    """
    fuzzy_results = fuzzy_pass(residuals, rule).filter("outcome <> 'FUZZY_MATCH'")
    unmatched = materialize(fuzzy_results.selectExpr(*residuals.columns))
    search_results = run_concurrently(
        residuals.sparkSession,
        lambda: references.find_canonical_pairs(unmatched),
        lambda: references.find_truncated_pairs(unmatched).filter("completions = 1"),
        lambda: typos.find_typo_pairs(unmatched),
    )
    candidates = (
        pairs.selectExpr(*_PAIR_KEY, f"{rank} AS rank")
        for rank, pairs in enumerate(search_results)
    )
    evidence_expr = f"{array_literal(EVIDENCE_TYPES)}[rank] AS evidence"
    return select_mutual_best_pairs(union_all(*candidates)).selectExpr(
        *_PAIR_KEY, evidence_expr
    )


def select_mutual_best_pairs(candidates: DataFrame) -> DataFrame:
    """Return pairs whose minimum `rank` is lower than that of any other pair for either record."""
    pairs = aggregate(candidates, _PAIR_KEY, "min(rank) AS rank")
    pairs_by_record = pairs.selectExpr(
        "*",
        "stack(2, 'SWITCH', switch_record_id, 'BANK', bank_record_id) AS (side, record_id)",
    )
    # A record's first and last best-ranked pairs are equal only if there is no tie.
    pair_expr = f"struct({', '.join(_PAIR_KEY)}, rank) AS couple"
    best_pairs = aggregate(
        pairs_by_record,
        ["record_id", "side"],
        f"min(struct(rank, {pair_expr})).couple AS first_best",
        f"max(struct(-rank, {pair_expr})).couple AS last_best",
    )
    best_pair_counts = aggregate(
        best_pairs.filter("first_best = last_best"), ["first_best"], "count(*) AS ends"
    )
    return best_pair_counts.filter("ends = 2").selectExpr("first_best.*")
