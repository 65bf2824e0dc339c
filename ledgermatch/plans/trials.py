"""Test the matching rules on multiple datasets with injected defects.

All cases run in one Spark plan. The case number is part of every key, which keeps them isolated.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    build_dimension_grid,
    map_lookup,
    union_all,
)
from ledgermatch.operators import verification
from ledgermatch.operators.fuzzy import DEFAULT_RULE, FuzzyRule
from ledgermatch.operators.injection import (
    DefectPlan,
    LabelledLedgers,
    apply_defects,
    assign_defects,
)
from ledgermatch.operators.reconciliation import reconcile
from ledgermatch.schema import DEFECT_CLASSES
from ledgermatch.sources.versions import save_table
from ledgermatch.sources.workspace import materialize

_CASE_KEY = ["plan_no"]

# All defect classes combined under three seeds, then each class in isolation.
REGRESSION_CASES = (
    *(("ALL", DefectPlan(seed)) for seed in (7, 42, 2026)),
    *(
        (name, DefectPlan(91, {**dict.fromkeys(DEFECT_CLASSES, 0), name: 0.01}))
        for name in DEFECT_CLASSES
    ),
)


class RegressionError(AssertionError):
    """Raised when a regression case has false negatives or false positives."""


def _inject_plans(
    payments: DataFrame, plans: Sequence[DefectPlan]
) -> tuple[LabelledLedgers, int]:
    """Inject each plan's defects and return the labelled ledgers and the payment count."""
    # Repartition first, since each payment fans out to two rows per plan.
    num_partitions = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payments = materialize(payments.repartition(num_partitions, "txn_id"))
    payment_count = payments.count()
    return (
        apply_defects(assign_defects(payments, plans, payment_count), _CASE_KEY),
        payment_count,
    )


def run_regression_suite(
    payments: DataFrame,
    cases: Sequence[tuple[str, DefectPlan]] = REGRESSION_CASES,
    rule: FuzzyRule = DEFAULT_RULE,
) -> DataFrame:
    """Inject, reconcile and score each named case. `payments` must be valid injection input."""
    injected, payment_count = _inject_plans(payments, [plan for _, plan in cases])
    result = reconcile(
        injected.switch, injected.bank, rule=rule, scope=_CASE_KEY, store_matches=False
    )
    verdict_rows = verification.verdicts(
        injected.manifest, result.detections(), _CASE_KEY
    )
    scores = verification.confusion_counts(verdict_rows, _CASE_KEY)
    case_grid = build_dimension_grid(
        payments.sparkSession, plan_no=range(len(cases))
    ).filter(f"{payment_count} > 0")
    metrics = ("expected", "true_positives", "false_positives", "match_rows")
    totals = (f"coalesce(sum({name}), 0) AS {name}" for name in metrics)
    case_names = dict(enumerate(name for name, _ in cases))
    seeds = dict(enumerate(plan.seed for _, plan in cases))
    return materialize(
        aggregate(
            union_all(scores, result.match_counts(), case_grid), _CASE_KEY, *totals
        ).selectExpr(
            f"{map_lookup('plan_no', case_names)} AS case_name",
            f"{map_lookup('plan_no', seeds)} AS seed",
            f"{payment_count}L AS payments",
            *metrics,
            "true_positives = expected AND false_positives = 0 AS passes",
        )
    )


def require_passing(report: DataFrame) -> DataFrame:
    """Return a `run_regression_suite` report, or raise `RegressionError` listing failed cases."""
    if failed_cases := report.filter("NOT passes").collect():
        raise RegressionError(
            f"failed cases: {[case.asDict() for case in failed_cases]}"
        )
    return report


def run_rate_sweep(
    payments: DataFrame,
    rates_per_mille: Sequence[int],
    label_path: str,
    seed: int = 42,
    rule: FuzzyRule = DEFAULT_RULE,
) -> DataFrame:
    """Inject every class at each rate, save labels to `label_path`, and return per-class scores."""
    plans = [
        DefectPlan(seed, dict.fromkeys(DEFECT_CLASSES, Fraction(rate, 1000)))
        for rate in rates_per_mille
    ]
    rate_expr = (
        f"{map_lookup('plan_no', dict(enumerate(rates_per_mille)))} AS rate_per_mille"
    )
    injected, _ = _inject_plans(payments, plans)
    labels = save_table(injected.manifest.selectExpr(rate_expr, "*"), label_path)
    result = reconcile(
        injected.switch, injected.bank, rule=rule, scope=_CASE_KEY, store_matches=False
    )
    case_grid = build_dimension_grid(
        payments.sparkSession,
        plan_no=range(len(plans)),
        defect_class=[*DEFECT_CLASSES, "AMBIGUOUS"],
    )
    verdict_rows = union_all(
        verification.verdicts(labels, result.detections(), _CASE_KEY), case_grid
    )
    counts = verification.confusion_counts(verdict_rows, [rate_expr, "defect_class"])
    return verification.with_precision_recall(counts)
