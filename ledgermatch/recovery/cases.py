"""Ambiguity clusters (cases): three or more residuals connected by competing candidate pairs.

Within a block (same amount and payee), candidate pairs depend only on date. A case is therefore a
contiguous range of cells, which window functions can find without a graph traversal.
"""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import COLLECT_SALTS_EXPR, join_salted, with_salt
from ledgermatch.functions.expressions import aggregate, over_clause
from ledgermatch.operators.fuzzy import (
    BLOCK_KEY,
    CELL_KEY,
    DEFAULT_RULE,
    FuzzyRule,
    aggregate_cells,
    with_cell_key,
    with_candidate_counts,
)


def _build_case_cells(salted_rows: DataFrame, rule: FuzzyRule) -> DataFrame:
    """Return the cells of all cases, counting only rows that have a candidate."""
    first_switch_id_expr = (
        "min(record_id) FILTER (WHERE side = 'SWITCH') AS first_switch_id"
    )
    candidate_cells = (
        with_candidate_counts(
            aggregate_cells(salted_rows, first_switch_id_expr, COLLECT_SALTS_EXPR),
            rule.max_days,
        )
        .selectExpr(
            *CELL_KEY,
            "salts",
            "if(switch_candidates > 0, first_switch_id, NULL) AS first_switch_id",
            "if(switch_candidates > 0, switch_rows, 0) AS switch_rows",
            "if(bank_candidates > 0, bank_rows, 0) AS bank_rows",
        )
        .filter("switch_rows + bank_rows > 0")
    )
    preceding_window = over_clause(
        BLOCK_KEY, "day", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    lookahead_window = over_clause(
        BLOCK_KEY, "day", f"RANGE BETWEEN CURRENT ROW AND {rule.max_days} FOLLOWING"
    )
    # A cell continues a case if a candidate pair links an earlier cell to this cell or a later one.
    continues_case_expr = " OR ".join(
        f"min(if({later_side}_rows > 0, day, NULL)) {lookahead_window}"
        f" - max(if({earlier_side}_rows > 0, day, NULL)) {preceding_window} <= {rule.max_days}"
        for earlier_side, later_side in (("switch", "bank"), ("bank", "switch"))
    )
    case_window = over_clause([*BLOCK_KEY, "first_day"])
    return (
        candidate_cells.selectExpr(
            "*", f"if({continues_case_expr}, NULL, day) AS opening_day"
        )
        .selectExpr(
            "*", f"max(opening_day) {over_clause(BLOCK_KEY, 'day')} AS first_day"
        )
        .selectExpr(
            "*",
            f"min(first_switch_id) {case_window} AS case_id",
            f"sum(switch_rows) {case_window} AS switch_records",
            f"sum(bank_rows) {case_window} AS bank_records",
        )
        .filter("switch_records + bank_records > 2")
    )


def find_ambiguity_clusters(
    residuals: DataFrame, rule: FuzzyRule = DEFAULT_RULE
) -> DataFrame:
    """Return each ambiguous record with its case, identified by its lowest switch record id."""
    salted_rows = with_salt(with_cell_key(residuals, rule), "record_id")
    return (
        join_salted(salted_rows, _build_case_cells(salted_rows, rule), CELL_KEY)
        .filter("if(side = 'SWITCH', switch_rows, bank_rows) > 0")
        .selectExpr("side", "record_id", "case_id", "switch_records", "bank_records")
    )


def compute_ambiguity_shortfall(
    residuals: DataFrame, rule: FuzzyRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each case's maximum matching size and the number of records left unpaired.

    Iterating over the days in order and greedily pairing the oldest rows within the date tolerance
    is optimal. The accumulator tracks how many rows each side has consumed (paired or expired).
    """
    cells = _build_case_cells(
        with_salt(with_cell_key(residuals, rule), "record_id"), rule
    )
    case_key = [*BLOCK_KEY, "first_day"]
    cumulative_window = over_clause(case_key, "day")
    expired_window = over_clause(
        case_key,
        "day",
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {rule.max_days + 1} PRECEDING",
    )
    step_expr = f"""struct(
        day,
        sum(switch_rows) {cumulative_window} AS switch_seen,
        sum(bank_rows) {cumulative_window} AS bank_seen,
        sum(switch_rows) {expired_window} AS switch_expired,
        sum(bank_rows) {expired_window} AS bank_expired) AS step"""
    switch_used_expr = "greatest(walk.switch_used, today.switch_expired)"
    bank_used_expr = "greatest(walk.bank_used, today.bank_expired)"
    new_pairs_expr = f"least(today.switch_seen - {switch_used_expr}, today.bank_seen - {bank_used_expr})"
    max_pairs_expr = f"""aggregate(
        sort_array(collect_list(step)),
        struct(0L AS pairs, 0L AS switch_used, 0L AS bank_used),
        (walk, today) -> struct(
            walk.pairs + {new_pairs_expr} AS pairs,
            {switch_used_expr} + {new_pairs_expr} AS switch_used,
            {bank_used_expr} + {new_pairs_expr} AS bank_used)).pairs AS max_pairs"""
    group_key = [*case_key, "case_id", "switch_records", "bank_records"]
    return aggregate(
        cells.selectExpr(*group_key, step_expr), group_key, max_pairs_expr
    ).selectExpr(
        "case_id",
        "amount_minor",
        "max_pairs",
        "switch_records - max_pairs AS surplus_switch",
        "bank_records - max_pairs AS surplus_bank",
        "(switch_records - max_pairs) * amount_minor AS unsettled_minor",
    )
