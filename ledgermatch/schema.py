"""Schemas and enumerated values shared by all jobs."""

from collections.abc import Mapping


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to type names into a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


SWITCH = "SWITCH"
BANK = "BANK"
SIDES = (SWITCH, BANK)

# One physical row of either ledger. `record_id` is unique and non-null within a side, `utr` is the
# business key, and `txn_id` is an audit label that is never used for matching.
LEDGER_SCHEMA = {
    "record_id": "string",
    "txn_id": "bigint",
    "utr": "string",
    "amount_minor": "bigint",
    "currency": "string",
    "status": "string",
    "counterparty": "string",
    "txn_time": "timestamp_ntz",
    "settlement_date": "date",
}

# A ledger row with its ingestion timestamp.
RECEIVED_LEDGER_SCHEMA = {**LEDGER_SCHEMA, "received_at": "timestamp_ntz"}

# A raw feed message containing one ledger row, with every ledger column as a string.
FEED_MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "side": "string",
    **dict.fromkeys(LEDGER_SCHEMA, "string"),
    "received_at": "timestamp_ntz",
}

# A change record that inserts, replaces or deletes one ledger row.
CORRECTION_SCHEMA = {
    "change_id": "bigint",
    "side": "string",
    "is_delete": "boolean",
    **LEDGER_SCHEMA,
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

MATCH_SCHEMA = {
    "switch_txn_id": "bigint",
    "bank_txn_id": "bigint",
    "txn_id": "bigint",
    "switch_record_id": "string",
    "bank_record_id": "string",
    "switch_utr": "string",
    "bank_utr": "string",
    "amount_minor": "bigint",
    "status": "string",
    "counterparty": "string",
    "switch_settlement_date": "date",
    "bank_settlement_date": "date",
    "match_reason": "string",
    "detected_class": "string",
}

EXCEPTION_SCHEMA = {
    "txn_id": "bigint",
    "switch_record_id": "string",
    "bank_record_id": "string",
    "switch_utr": "string",
    "bank_utr": "string",
    "exception_class": "string",
    "detected_class": "string",
    "side": "string",
    "severity": "string",
    "aging_bucket": "string",
    "settlement_date": "date",
    "detail": "string",
}

MANIFEST_SCHEMA = {
    "txn_id": "bigint",
    "defect_class": "string",
    "side": "string",
    "detail": "string",
}

# The audit reason recorded for each match type.
MATCH_REASONS = {
    "EXACT_MATCH": "EXACT_UTR_AMOUNT_STATUS_DATE",
    "FUZZY_MATCH": "FUZZY_AMOUNT_DATE_COUNTERPARTY_PREFIX; closest-date-then-lowest-id",
}

# Maps each exception class to the description shown in the queue.
EXCEPTION_DETAILS = {
    "DUPLICATE": "repeated UTR excluded before matching",
    "AMOUNT_MISMATCH": "same UTR with different amount",
    "STATUS_MISMATCH": "same UTR with different status",
    "LATE_SETTLEMENT": "same UTR with different settlement date",
    "AMBIGUOUS": "multiple constrained fuzzy candidates; no automatic match",
    "MISSING_IN_BANK": "switch transaction has no bank counterpart after all passes",
    "MISSING_IN_SWITCH": "bank settlement has no switch counterpart after all passes",
}
EXCEPTION_CLASSES = tuple(EXCEPTION_DETAILS)
MISMATCH_CLASSES = ("AMOUNT_MISMATCH", "STATUS_MISMATCH", "LATE_SETTLEMENT")
MISSING_CLASSES = ("MISSING_IN_BANK", "MISSING_IN_SWITCH")

# The defect classes that can be injected, in quota allocation order.
DEFECT_CLASSES = (
    "MISSING_IN_BANK",
    "MISSING_IN_SWITCH",
    "DUPLICATE",
    "AMOUNT_MISMATCH",
    "STATUS_MISMATCH",
    "LATE_SETTLEMENT",
    "REFERENCE_MANGLED",
)
