"""Match probability model for switch-bank record pairs, trained on manual review decisions."""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import COLLECT_SALTS_EXPR, join_salted, with_salt
from ledgermatch.functions.expressions import aggregate
from ledgermatch.functions.references import (
    ascii_upper,
    canonical_utr,
    classify_utr_corruption,
)
from ledgermatch.functions.rules import payee_prefix
from ledgermatch.models import logistic
from ledgermatch.operators.corrections import RECORD_KEY

_COMPARISON_COLUMNS = (
    "utr, amount_minor, currency, status, counterparty, txn_time, settlement_date"
)
_AMOUNT_DIFF = "abs(double(switch.amount_minor) - bank.amount_minor)"
_TIME_DIFF = "abs(bank.txn_time - switch.txn_time)"

# Pairwise comparison features. IDs are excluded because they carry no signal about a payment.
FEATURES = {
    "reference_damage": classify_utr_corruption("switch.utr", "bank.utr"),
    "reference_edits": (
        f"string(levenshtein({canonical_utr('switch.utr')}, {canonical_utr('bank.utr')}, 2))"
    ),
    "amount_gap": f"""CASE
        WHEN {_AMOUNT_DIFF} = 0 THEN 'none'
        WHEN {_AMOUNT_DIFF} <= 0.05 * abs(double(switch.amount_minor)) THEN 'small'
        WHEN {_AMOUNT_DIFF} > 0 THEN 'large' END""",
    "clock_gap": f"""CASE
        WHEN {_TIME_DIFF} <= INTERVAL 5 SECONDS THEN 'seconds'
        WHEN {_TIME_DIFF} <= INTERVAL 5 MINUTES THEN 'minutes'
        WHEN bank.txn_time = date(switch.txn_time) THEN 'date only'
        WHEN date(bank.txn_time) = date(switch.txn_time) THEN 'same day'
        WHEN {_TIME_DIFF} IS NOT NULL THEN 'other day' END""",
    "day_shift": """string(width_bucket(
        datediff(bank.settlement_date, switch.settlement_date), -1, 3, 4))""",
    "same_payee": " = ".join(
        ascii_upper(payee_prefix(f"{side}.counterparty")) for side in ("switch", "bank")
    ),
    "same_name": "switch.counterparty = bank.counterparty",
    "same_currency": "switch.currency = bank.currency",
    "same_status": "switch.status = bank.status",
}


def with_records(decisions: DataFrame, records: DataFrame) -> DataFrame:
    """Attach `switch` and `bank` record structs, dropping decisions where either is missing."""
    decision_cols = [
        "decision_id",
        "switch_record_id",
        "bank_record_id",
        "verdict",
        "decided_at",
    ]
    decision_sides = decisions.selectExpr(
        *decision_cols,
        "stack(2, 'SWITCH', switch_record_id, 'BANK', bank_record_id) AS (side, record_id)",
    )
    decision_sides = with_salt(decision_sides, "decision_id")
    referenced_records = aggregate(decision_sides, RECORD_KEY, COLLECT_SALTS_EXPR).join(
        records.selectExpr(*RECORD_KEY, f"struct({_COMPARISON_COLUMNS}) AS record"),
        RECORD_KEY,
    )
    return aggregate(
        join_salted(decision_sides, referenced_records, RECORD_KEY),
        decision_cols,
        "max(record) FILTER (WHERE side = 'SWITCH') AS switch",
        "max(record) FILTER (WHERE side = 'BANK') AS bank",
    ).filter("switch IS NOT NULL AND bank IS NOT NULL")


def train(reviewed_pairs: DataFrame, path: str) -> None:
    """Train on the `with_records` rows that have a SAME or DIFFERENT verdict."""
    labelled = reviewed_pairs.filter("verdict IN ('SAME', 'DIFFERENT')")
    logistic.train(labelled, FEATURES, "verdict = 'SAME'", path)


def score(pairs: DataFrame, path: str) -> DataFrame:
    """Add `score` to rows that have a `switch` and a `bank` record."""
    return logistic.score(pairs, FEATURES, path, "score")
