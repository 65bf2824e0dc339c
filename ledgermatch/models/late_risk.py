"""Predict late settlement risk from a payment's switch record, before the bank reports it."""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import aggregate
from ledgermatch.functions.rules import payee_prefix
from ledgermatch.models import logistic
from ledgermatch.sources import files
from ledgermatch.sources.versions import VersionedFolder
from ledgermatch.sources.workspace import materialize

# Pseudocount of late payments that smooths each payee's late rate towards the overall rate.
PRIOR_LATE_PAYMENTS = 1

_HISTORY_SCHEMA = {
    "payee": "string",
    "late_rows": "bigint",
    "expected_late_rows": "double",
}

FEATURES = {
    "hour": "coalesce(string(hour(txn_time)), 'unknown')",
    "weekday": "string(weekday(txn_time))",
    "currency_group": "string(pmod(xxhash64(currency), 64))",
    "is_settled": "status <=> 'SETTLED'",
    "is_failed": "status <=> 'FAILED'",
    "is_due_same_day": "(settlement_date = date(txn_time)) IS TRUE",
    "has_gaps": "amount_minor IS NULL OR currency IS NULL OR payee IS NULL",
    "payee_lateness": f"""round(4 * ln(
        (coalesce(late_rows, 0) + {PRIOR_LATE_PAYMENTS})
        / (coalesce(expected_late_rows, 0) + {PRIOR_LATE_PAYMENTS}))) / 4""",
}


def with_labels(switch: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `labelled_late`, true if the manifest lists the payment as a LATE_SETTLEMENT."""
    labels = (
        manifest.filter("defect_class = 'LATE_SETTLEMENT' AND txn_id IS NOT NULL")
        .selectExpr("txn_id", "true AS labelled_late")
        .distinct()
    )
    return join_lookup(switch, labels, ["txn_id"], "left").fillna(
        {"labelled_late": False}
    )


def _with_history(df: DataFrame, folder: str) -> DataFrame:
    history = files.read_parquet(df.sparkSession, _HISTORY_SCHEMA, f"{folder}/payees")
    return join_lookup(
        df.selectExpr("*", f"{payee_prefix()} AS payee"), history, ["payee"], "left"
    )


def train(labelled: DataFrame, path: str) -> None:
    """Publish per-payee late payment history and a model trained on it and row-level features."""
    count_exprs = ("count_if(labelled_late) AS late_rows", "count(*) AS all_rows")
    payee_counts = materialize(
        aggregate(labelled, [f"{payee_prefix()} AS payee"], *count_exprs)
    )
    late_rate = payee_counts.selectExpr("sum(late_rows) / sum(all_rows)").scalar()
    history = payee_counts.withColumn(
        "expected_late_rows", payee_counts["all_rows"] * late_rate
    )
    with VersionedFolder(labelled.sparkSession, path).publish() as folder:
        files.write_parquet(history, f"{folder}/payees")
        # Avoid target leakage: exclude each row's label from its payee history, as at scoring time.
        examples = _with_history(labelled, folder).selectExpr(
            "* EXCEPT (late_rows)", "late_rows - int(labelled_late) AS late_rows"
        )
        logistic.train(examples, FEATURES, "labelled_late", f"{folder}/weights")


def score(switch: DataFrame, path: str) -> DataFrame:
    """Add `risk` to switch rows. Payees with no history are treated as average."""
    folder = VersionedFolder(switch.sparkSession, path).current_folder()
    scored = logistic.score(
        _with_history(switch, folder), FEATURES, f"{folder}/weights", "risk"
    )
    return scored.selectExpr(*switch.columns, "risk")
