"""Predict the probability that auditors will confirm an exception as a real defect."""

from itertools import product

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.references import canonical_utr
from ledgermatch.functions.rules import payee_prefix
from ledgermatch.models import logistic
from ledgermatch.operators.reconciliation import Reconciliation

# A signal's meaning depends on the exception class, so every feature is crossed with the class.
_SIGNALS = {
    "identified": "txn_id IS NOT NULL",
    "state": "if(status IN ('SETTLED', 'FAILED', 'PENDING'), status, 'other')",
    "bank_state": "bank_status IN ('SETTLED', 'REVERSED')",
    "complete": """amount_minor IS NOT NULL AND counterparty IS NOT NULL
        AND settlement_date IS NOT NULL""",
    "plausible_date": "abs(datediff(settlement_date, date(txn_time))) <= 1",
    "tidy_reference": f"utr = {canonical_utr('utr')}",
    "reference_length": "least(length(utr), 32)",
    "copies": "concat(least(switch_rows, 3), least(bank_rows, 3))",
    "same_payee": f"{payee_prefix('switch_counterparty')} = {payee_prefix('bank_counterparty')}",
    "day_shift": "sign(datediff(bank_settlement_date, switch_settlement_date))",
}
FEATURES = {
    f"class_{name}": f"concat(exception_class, ' ', coalesce(string({expr}), 'unknown'))"
    for name, expr in _SIGNALS.items()
}


def build_exception_evidence(result: Reconciliation) -> DataFrame:
    """Return exceptions with their source record columns. `result` must include `txn_time`.

    Unprefixed columns come from the switch record if present, otherwise from the bank record.
    """
    value_cols = ("amount_minor", "status", "counterparty", "txn_time")
    side_cols = product(("switch", "bank"), ("rows", "settlement_date", *value_cols))
    fallback_expr = "if(switch_record_id IS NULL, bank_{0}, switch_{0}) AS {0}".format
    exceptions = result.exceptions(keep=[f"{side}_{name}" for side, name in side_cols])
    return exceptions.selectExpr("*", *map(fallback_expr, ("utr", *value_cols)))


def with_labels(exceptions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `confirmed`, true if the manifest lists the exception's payment under the same class."""
    labels = (
        manifest.filter("txn_id IS NOT NULL")
        .selectExpr("txn_id", "defect_class AS exception_class", "true AS confirmed")
        .distinct()
    )
    joined = join_lookup(exceptions, labels, ["txn_id", "exception_class"], "left")
    return joined.fillna({"confirmed": False})


def train(labelled: DataFrame, path: str) -> None:
    """Train on labelled rows from `build_exception_evidence`."""
    logistic.train(labelled, FEATURES, "confirmed", path)


def score(exceptions: DataFrame, path: str) -> DataFrame:
    """Add `score` to rows from `build_exception_evidence`."""
    return logistic.score(exceptions, FEATURES, path, "score")
