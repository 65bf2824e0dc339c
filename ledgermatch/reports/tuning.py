"""Sensitivity analysis of the fuzzy rule's parameters, which do not affect the exact pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    array_literal,
    build_dimension_grid,
    union_all,
)
from ledgermatch.operators.fuzzy import (
    HAS_CELL_KEY,
    FuzzyRule,
    aggregate_cells,
    fuzzy_pass,
    date_range_window,
    with_candidate_counts,
)

# A single cell's contribution to each metric for a given parameter combination.
_METRIC_EXPRS = {
    "candidate_pairs": "switch_rows * switch_candidates",
    "fuzzy_matches": "if(switch_is_matched, switch_rows, 0)",
    "wrong_matches": "if(switch_is_matched AND switch_txn_id <> partner_txn_id, switch_rows, 0)",
    "ambiguous": "if(switch_is_matched OR switch_candidates = 0, 0, switch_rows)",
    "missing_in_bank": "if(switch_candidates = 0, switch_rows, 0)",
    "missing_in_switch": "if(bank_candidates = 0, bank_rows, 0)",
}


def compute_rule_sensitivity(
    residuals: DataFrame, max_days: Sequence[int], prefix_lengths: Sequence[int]
) -> DataFrame:
    """Compute fuzzy pass metrics for every combination of `max_days` and `prefix_lengths`.

    All metrics are sums over cells, and all date tolerances are windows over the same sorted cells.
    """
    scope = ["prefix_length"]
    # A row with a null payee, amount or date has no candidate but still counts as missing. Such
    # rows share a cell per side, under a sentinel payee too long to collide with a real prefix.
    sentinel_payee = f"rpad(side, {max(prefix_lengths) + 1:d})"
    keyed_residuals = (
        residuals.selectExpr(
            "*", f"explode({array_literal(prefix_lengths)}) AS prefix_length"
        )
        .selectExpr(
            "*",
            "left(counterparty, int(prefix_length)) AS payee",
            "unix_date(settlement_date) AS day",
        )
        .selectExpr(
            "* EXCEPT (payee)", f"if({HAS_CELL_KEY}, payee, {sentinel_payee}) AS payee"
        )
        .fillna({"amount_minor": 0, "day": 0})
    )
    cells = aggregate_cells(
        keyed_residuals,
        "min(txn_id) FILTER (WHERE side = 'SWITCH') AS switch_txn_id",
        "min(txn_id) FILTER (WHERE side = 'BANK') AS bank_txn_id",
        scope=scope,
    )
    metric_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in _METRIC_EXPRS.items()
    )
    for days in max_days:
        cells = (
            with_candidate_counts(cells, days, scope)
            .selectExpr(
                "*",
                f"min(bank_txn_id) {date_range_window(days, scope)} AS partner_txn_id",
            )
            .selectExpr(
                *cells.columns,
                f"struct({days}L AS max_days, {metric_fields}) AS within_{days}",
            )
        )
    metric_structs = ", ".join(f"within_{days}" for days in max_days)
    grid = build_dimension_grid(
        residuals.sparkSession, max_days=max_days, prefix_length=prefix_lengths
    )
    return aggregate(
        union_all(cells.selectExpr(*scope, f"inline(array({metric_structs}))"), grid),
        ["max_days", "prefix_length"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _METRIC_EXPRS),
    )


def compute_rule_change_impact(
    residuals: DataFrame, old_rule: FuzzyRule, new_rule: FuzzyRule
) -> DataFrame:
    """Return residuals whose outcome differs between two rules, with their partner under each."""

    def get_outcomes(rule: FuzzyRule, prefix: str) -> DataFrame:
        return fuzzy_pass(residuals, rule).selectExpr(
            "side",
            "record_id",
            f"if(candidates = 0, 'MISSING', outcome) AS {prefix}_outcome",
            f"partner_record_id AS {prefix}_partner",
        )

    return (
        get_outcomes(old_rule, "old")
        .join(get_outcomes(new_rule, "new"), ["side", "record_id"])
        .filter("old_outcome <> new_outcome")
        .selectExpr(
            "side",
            "record_id",
            "old_outcome",
            "new_outcome",
            "old_partner",
            "new_partner",
        )
    )
