"""Row-level accounting of reconciliation outcomes, and the aggregate reports built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import COLLECT_SALTS_EXPR, join_salted, with_salt
from ledgermatch.functions.expressions import aggregate, is_in, over_clause, union_all
from ledgermatch.functions.rules import payee_prefix, side_totals
from ledgermatch.operators.duplicates import join_reference_attributes
from ledgermatch.operators.exact import REFERENCE_KEY
from ledgermatch.operators.reconciliation import Reconciliation
from ledgermatch.schema import MATCH_REASONS, SIDES
from ledgermatch.sources.workspace import materialize

_TOTAL_COLUMNS = (
    "switch_rows",
    "bank_rows",
    "switch_amount_minor",
    "bank_amount_minor",
)


class BalanceError(RuntimeError):
    """Raised when a reconciliation's outcome totals do not match its input ledger totals."""


def with_outcomes(result: Reconciliation, columns: Sequence[str]) -> DataFrame:
    """Return every record with the given ledger columns and the `outcome` of its reference.

    Records are unpivoted from the items. Only rows with a duplicate reference are re-read.
    """
    columns = ["record_id", *columns]
    stack_args = (
        f"'{side}', "
        + ", ".join(f"{side.lower()}_{name}" for name in ("rows", *columns))
        for side in SIDES
    )
    unpivot_expr = (
        f"stack(2, {', '.join(stack_args)}) AS (side, own_rows, {', '.join(columns)})"
    )
    non_duplicates = result.items.filter("outcome <> 'DUPLICATE'").selectExpr(
        "outcome", unpivot_expr
    )
    return union_all(
        non_duplicates.filter("own_rows = 1").drop("own_rows"),
        _get_withheld_records(result, columns),
    )


def _get_withheld_records(result: Reconciliation, columns: Sequence[str]) -> DataFrame:
    duplicate_keys = result.contested.filter("outcome = 'DUPLICATE'").selectExpr(
        *REFERENCE_KEY, "outcome"
    )
    return join_reference_attributes(
        result.records.select("side", "utr", *columns), duplicate_keys
    ).drop("utr")


def get_dispositions(result: Reconciliation) -> DataFrame:
    """Return every record with its `outcome` and its partner record ID, if any.

    This includes rows absent from both published tables: withheld duplicates, pairs left
    unclassified because of nulls, and the bank rows of an ambiguous match.
    """
    # Take a fuzzy-matched bank row from the switch item, which is the one with both record IDs.
    unpivot_expr = """stack(2,
        'SWITCH', switch_record_id, bank_record_id, switch_rows = 1,
        'BANK', bank_record_id, switch_record_id,
            if(outcome = 'FUZZY_MATCH', switch_rows, bank_rows) = 1
    ) AS (side, record_id, other_id, is_counted)"""
    non_duplicates = (
        result.items.filter("outcome <> 'DUPLICATE'")
        .selectExpr("outcome", unpivot_expr)
        .filter("is_counted")
        .selectExpr(
            "side",
            "record_id",
            "outcome",
            "if(outcome = 'AMBIGUOUS', NULL, other_id) AS partner_record_id",
        )
    )
    return union_all(non_duplicates, _get_withheld_records(result, ["record_id"]))


def build_balance_proof(result: Reconciliation) -> DataFrame:
    """Break down the difference between switch and bank totals by currency and outcome.

    `result` must include `currency`. Raises `BalanceError` if the totals do not match the ledgers.
    """
    record_outcomes = with_outcomes(result, ["currency", "amount_minor"])
    proof = materialize(
        aggregate(record_outcomes, ["currency", "outcome"], *side_totals())
    )
    validate_balance_proof(proof, result.records)
    difference_expr = "switch_amount_minor - bank_amount_minor"
    return proof.selectExpr(
        "*",
        f"{difference_expr} AS difference_minor",
        f"sum({difference_expr}) {over_clause(['currency'])} AS currency_difference_minor",
    )


def validate_balance_proof(proof: DataFrame, records: DataFrame) -> None:
    """Raise `BalanceError` if a currency's counts or sums differ between proof and ledgers."""
    ledger_totals = aggregate(records, ["currency"], *side_totals())
    negated_proof = proof.selectExpr(
        "currency", *(f"-{name} AS {name}" for name in _TOTAL_COLUMNS)
    )
    differences = aggregate(
        union_all(ledger_totals, negated_proof),
        ["currency"],
        *(f"sum({name}) AS {name}" for name in _TOTAL_COLUMNS),
    )
    if mismatch := differences.filter(
        " OR ".join(f"{name} <> 0" for name in _TOTAL_COLUMNS)
    ).first():
        raise BalanceError(
            f"the outcomes leave part of the ledgers unexplained: {mismatch.asDict()}"
        )


def compute_daily_match_trend(result: Reconciliation) -> DataFrame:
    """Compute the daily and rolling 7-day match rates of switch rows by settlement date."""
    record_outcomes = with_outcomes(result, ["settlement_date"])
    daily_counts = aggregate(
        record_outcomes.filter("side = 'SWITCH' AND settlement_date IS NOT NULL"),
        ["settlement_date"],
        "count(*) AS due",
        "count_if(outcome = 'EXACT_MATCH') AS exact",
        "count_if(outcome = 'FUZZY_MATCH') AS fuzzy",
    )
    current_day = "FILTER (WHERE days_ago = 0)"
    previous_day = "FILTER (WHERE days_ago = 1)"
    rate_expr = "sum(exact + fuzzy) {0} / sum(due) {0}".format
    # Each day contributes to its own output row and to those of the following six days.
    return aggregate(
        daily_counts.selectExpr("*", "explode(sequence(0, 6)) AS days_ago"),
        ["date_add(settlement_date, days_ago) AS settlement_date"],
        f"sum(due) {current_day} AS switch_rows",
        f"sum(exact) {current_day} AS exact_matches",
        f"sum(fuzzy) {current_day} AS fuzzy_matches",
        f"{rate_expr(current_day)} AS match_rate",
        f"{rate_expr('')} AS week_match_rate",
        f"{rate_expr(current_day)} - {rate_expr(previous_day)} AS rate_change",
    ).filter("switch_rows IS NOT NULL")


def build_counterparty_scorecard(result: Reconciliation) -> DataFrame:
    """Rank payees by unmatched switch rows and report each one's most common unmatched outcome."""
    switch_records = with_outcomes(result, ["counterparty"]).filter("side = 'SWITCH'")
    outcome_counts = aggregate(
        switch_records, [f"{payee_prefix()} AS payee", "outcome"], "count(*) AS tally"
    )
    unmatched_filter = f"FILTER (WHERE NOT {is_in('outcome', MATCH_REASONS)})"
    payees = aggregate(
        outcome_counts,
        ["payee"],
        "sum(tally) AS switch_rows",
        f"coalesce(sum(tally) {unmatched_filter}, 0) AS unmatched_rows",
        f"min(struct(-tally, outcome)) {unmatched_filter} AS commonest",
    )
    payees = with_salt(materialize(payees), "payee")
    # Rank the distinct counts to keep the global window small: n rows yield at most sqrt(2n).
    preceding_window = over_clause(
        [], "unmatched_rows DESC", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    ranks = aggregate(
        payees, ["unmatched_rows"], "count(*) AS tied", COLLECT_SALTS_EXPR
    ).selectExpr("*", f"coalesce(sum(tied) {preceding_window}, 0) + 1 AS problem_rank")
    return join_salted(payees, ranks, ["unmatched_rows"]).selectExpr(
        "payee",
        "switch_rows",
        "unmatched_rows",
        "(switch_rows - unmatched_rows) / switch_rows AS match_rate",
        "commonest.outcome AS main_problem",
        "problem_rank",
    )
