"""Business rules for comparing ledger rows and assigning severities and aging buckets."""

from ledgermatch.functions.expressions import is_in
from ledgermatch.schema import MISSING_CLASSES

PAYEE_PREFIX_LENGTH = 16

HIGH_SEVERITY_CLASSES = ("AMOUNT_MISMATCH", "STATUS_MISMATCH", "DUPLICATE", "AMBIGUOUS")

SIDE_COUNT_EXPRS = (
    "count_if(side = 'SWITCH') AS switch_rows",
    "count_if(side = 'BANK') AS bank_rows",
)


def payee_prefix(
    counterparty: str = "counterparty", length: int = PAYEE_PREFIX_LENGTH
) -> str:
    """Extract a name's first `length` code points, shared by its branches and suffixed variants."""
    return f"left({counterparty}, {length:d})"


def pair_outcome(
    switch_prefix: str, bank_prefix: str, agreed: str = "EXACT_MATCH"
) -> str:
    """Classify a pair of rows with the same reference, using the given column prefixes.

    Mismatch precedence is amount, then status, then date. A null is neither a match nor a mismatch,
    so a pair with a null and no mismatch is UNDECIDED.
    """
    amount_matches, status_matches, date_matches = (
        f"{switch_prefix}{column} = {bank_prefix}{column}"
        for column in ("amount_minor", "status", "settlement_date")
    )
    return f"""CASE
        WHEN {amount_matches} AND {status_matches} AND {date_matches} THEN '{agreed}'
        WHEN NOT {amount_matches} THEN 'AMOUNT_MISMATCH'
        WHEN NOT {status_matches} THEN 'STATUS_MISMATCH'
        WHEN NOT {date_matches} THEN 'LATE_SETTLEMENT'
        ELSE 'UNDECIDED' END"""


def severity(exception_class: str) -> str:
    """Assign a severity: CRITICAL for missing funds, HIGH for disputed funds, otherwise MEDIUM."""
    return f"""CASE
        WHEN {is_in(exception_class, MISSING_CLASSES)} THEN 'CRITICAL'
        WHEN {is_in(exception_class, HIGH_SEVERITY_CLASSES)} THEN 'HIGH'
        ELSE 'MEDIUM' END"""


def aging_bucket(settlement_date: str, as_of: str) -> str:
    """Bucket an open item by age in days. Future dates map to '0-1d' and null dates to '8d+'."""
    age_days = f"datediff({as_of}, {settlement_date})"
    return f"CASE WHEN {age_days} <= 1 THEN '0-1d' WHEN {age_days} <= 7 THEN '2-7d' ELSE '8d+' END"


def side_totals(weight: str = "1") -> list[str]:
    """Build aggregates for each side's row count and signed amount, defaulting to zero."""
    return [
        f"coalesce(sum({value}) FILTER (WHERE side = '{side}'), 0) AS {side.lower()}_{name}"
        for name, value in (
            ("rows", weight),
            ("amount_minor", f"{weight} * amount_minor"),
        )
        for side in ("SWITCH", "BANK")
    ]
