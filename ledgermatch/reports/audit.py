"""Audit reports on accepted matches and on the exception queue at past closing dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    array_literal,
    literal,
    over_clause,
)
from ledgermatch.functions.references import classify_utr_corruption
from ledgermatch.functions.rules import payee_prefix
from ledgermatch.operators import classify, exact
from ledgermatch.operators.fuzzy import DEFAULT_RULE, FuzzyRule
from ledgermatch.operators.reconciliation import resolve_residuals
from ledgermatch.sources.workspace import materialize

# Maps each conflict flag to the condition on a matched pair that sets it.
_CONFLICT_CONDITIONS = {
    "currency_differs": "switch_currency <> bank_currency",
    "status_differs": "switch_status <> bank_status",
    "payee_differs": f"{payee_prefix('switch_counterparty')} <> {payee_prefix('bank_counterparty')}",
    "txn_day_differs": "date(switch_txn_time) <> date(bank_txn_time)",
}


def audit_fuzzy_matches(matches: DataFrame) -> DataFrame:
    """Report each fuzzy match's UTR corruption type and whether its transaction IDs agree."""
    return matches.filter("detected_class = 'REFERENCE_MANGLED'").selectExpr(
        "switch_record_id",
        "bank_record_id",
        "switch_utr",
        "bank_utr",
        f"{classify_utr_corruption('switch_utr', 'bank_utr')} AS damage",
        "bigint(datediff(bank_settlement_date, switch_settlement_date)) AS day_shift",
        "switch_txn_id = bank_txn_id AS same_payment",
    )


def find_match_conflicts(
    records: DataFrame, rule: FuzzyRule = DEFAULT_RULE
) -> DataFrame:
    """Return matches whose records differ in a field that their matching rule ignores."""
    has_conflict = " OR ".join(_CONFLICT_CONDITIONS.values())
    items = exact.exact_pass(records)
    candidates = materialize(items.filter(f"{exact.IS_RESIDUAL} OR {has_conflict}"))
    flag_exprs = [
        f"({condition}) IS TRUE AS {flag}"
        for flag, condition in _CONFLICT_CONDITIONS.items()
    ]
    matches = classify.match_rows(
        resolve_residuals(candidates, rule).filter(has_conflict), flag_exprs
    )
    return matches.selectExpr(
        "switch_record_id", "bank_record_id", "match_reason", *_CONFLICT_CONDITIONS
    )


def draw_audit_sample(
    matches: DataFrame, per_stratum: int = 25, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample, stratified by match reason and day, with weights.

    Selects the matches with the lowest seeded hashes. Each task applies the limit locally before
    the shuffle, so a large stratum is never moved to one partition in full.
    """
    stratum_columns = ["match_reason", "switch_settlement_date"]
    sample_window = over_clause(
        stratum_columns,
        f"xxhash64({literal(seed)}, switch_record_id), switch_record_id",
    )
    sampled = matches.selectExpr(
        *stratum_columns,
        f"row_number() {sample_window} AS draw",
        "switch_record_id",
        "bank_record_id",
    ).filter(f"draw <= {per_stratum:d}")
    return sampled.join(
        aggregate(matches, stratum_columns, "count(*) AS stratum_rows"), stratum_columns
    ).selectExpr(
        *stratum_columns,
        "bigint(draw) AS sample_no",
        "switch_record_id",
        "bank_record_id",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {per_stratum:d}) AS weight",
    )


def summarize_queue_at_closings(
    records: DataFrame, closing_dates: Sequence[date], rule: FuzzyRule = DEFAULT_RULE
) -> DataFrame:
    """Count the exceptions as of each closing date, using only the rows received by then.

    `still_open` counts those that are also exceptions on the full ledgers. Rows are aggregated
    once per period between closings, then accumulated across periods for each reference, so
    shuffle volume does not grow with the number of closings.
    """
    period_ends = [*sorted(closing_dates), date.max]
    period_cases = " ".join(
        f"WHEN date(received_at) <= {end} THEN {end}"
        for end in map(literal, period_ends)
    )
    period_summaries = exact.summarize_references(
        records.selectExpr(
            "side", *exact.MATCHING_COLUMNS, f"CASE {period_cases} END AS known_by"
        ),
        scope=["known_by"],
    )
    reference_states = exact.classify_references(
        exact.running_summaries(period_summaries, "known_by"),
        ["known_by", "next_period"],
    )
    unmatched = materialize(
        reference_states.filter(f"NOT {exact.IS_EXACT_MATCH}")
        .selectExpr("*", f"explode({array_literal(period_ends)}) AS as_of")
        .filter("known_by <= as_of AND (next_period IS NULL OR as_of < next_period)")
    )
    scope = ["as_of"]
    exceptions = classify.exception_rows(
        resolve_residuals(unmatched, rule, scope), scope
    )
    exception_window = over_clause(
        ["exception_class", "switch_record_id", "bank_record_id"]
    )
    queue_snapshots = classify.grade_exceptions(exceptions, "as_of", scope).selectExpr(
        "*", f"max(as_of) {exception_window} = {literal(date.max)} AS is_still_open"
    )
    return aggregate(
        queue_snapshots.filter(f"as_of < {literal(date.max)}"),
        ["as_of", "exception_class", "aging_bucket"],
        "count(*) AS exception_rows",
        "count_if(is_still_open) AS still_open",
    )
