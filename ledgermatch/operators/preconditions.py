"""Eligibility checks that find payments for which an injected defect would be mislabelled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import aggregate, union_all
from ledgermatch.functions.references import corrupt_utr
from ledgermatch.operators.fuzzy import (
    CELL_KEY,
    DEFAULT_RULE,
    FuzzyRule,
    date_range_window,
    with_cell_key,
)
from ledgermatch.session import run_concurrently

PRECONDITION_CHECKS = (
    "already_failed",
    "mangle_has_no_effect",
    "reference_clash",
    "has_lookalike",
)


def _find_reference_collisions(payments: DataFrame) -> DataFrame:
    utr_variants = payments.selectExpr(
        "txn_id", f"explode(array_distinct(array(utr, {corrupt_utr()}))) AS spelling"
    )
    variant_counts = aggregate(utr_variants, ["spelling"], "count(*) AS holders")
    return join_lookup(utr_variants, variant_counts.filter("holders > 1"), ["spelling"])


def _find_fuzzy_collisions(payments: DataFrame, rule: FuzzyRule) -> DataFrame:
    keyed = with_cell_key(payments, rule).selectExpr("txn_id", *CELL_KEY)
    colliding_cells = (
        aggregate(keyed, CELL_KEY, "count(*) AS payments")
        .selectExpr(
            *CELL_KEY, f"sum(payments) {date_range_window(rule.max_days)} AS neighbours"
        )
        .filter("neighbours > 1")
    )
    return join_lookup(keyed, colliding_cells, CELL_KEY)


def find_ineligible_payments(
    payments: DataFrame,
    checks: Sequence[str] = PRECONDITION_CHECKS,
    rule: FuzzyRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the `txn_id` of each payment that fails any of the checks, with one flag per check.

    - `already_failed`: its status is already FAILED, so injecting a status mismatch is a no-op.
    - `mangle_has_no_effect`: corrupting its reference leaves the value unchanged.
    - `reference_clash`: its original or corrupted reference collides with another payment's.
    - `has_lookalike`: the fuzzy pass could match it to a different payment.
    """
    check_fns = {
        "already_failed": lambda: payments.filter("status = 'FAILED'"),
        "mangle_has_no_effect": lambda: payments.filter(f"utr = {corrupt_utr()}"),
        "reference_clash": lambda: _find_reference_collisions(payments),
        "has_lookalike": lambda: _find_fuzzy_collisions(payments, rule),
    }
    results = run_concurrently(
        payments.sparkSession, *(check_fns[check] for check in checks)
    )
    violations = (
        df.selectExpr("txn_id", f"'{check}' AS flaw")
        for check, df in zip(checks, results)
    )
    flag_exprs = (f"bool_or(flaw = '{check}') AS {check}" for check in checks)
    return aggregate(union_all(*violations), ["txn_id"], *flag_exprs)


def filter_eligible_payments(
    payments: DataFrame,
    checks: Sequence[str] = PRECONDITION_CHECKS,
    rule: FuzzyRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the payments that pass all of the checks."""
    return payments.join(
        find_ineligible_payments(payments, checks, rule), "txn_id", "left_anti"
    )
