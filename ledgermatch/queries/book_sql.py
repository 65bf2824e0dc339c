"""Reference implementation of the matching rules in DuckDB SQL, enumerating all candidate pairs."""


def literal_rows_sql(values) -> str:
    """Build an `unnest` expression that yields one row per string."""
    return f"unnest({list(values)})"


def fuzzy_outcomes_sql(max_days: int = 1, prefix_length: int = 16) -> str:
    """Build SQL adding `outcome`, ranked `options` and the top candidate `other` to `residuals`."""
    return f"""
    WITH ranked AS (
        SELECT r.side, r.record_id,
            list(o ORDER BY abs(o.settlement_date - r.settlement_date), o.record_id) AS options
        FROM residuals r JOIN residuals o
            ON r.side <> o.side AND r.amount_minor = o.amount_minor
            AND r.counterparty[:{prefix_length}] = o.counterparty[:{prefix_length}]
            AND o.settlement_date - r.settlement_date BETWEEN -{max_days} AND {max_days}
        GROUP BY ALL)
    SELECT r.*, coalesce(mine.options, []) AS options, mine.options[1] AS other,
        CASE WHEN len(mine.options) = 1 AND len(theirs.options) = 1 THEN 'FUZZY_MATCH'
            WHEN mine.options IS NOT NULL THEN 'AMBIGUOUS'
            ELSE 'MISSING_IN_' || if(r.side = 'BANK', 'SWITCH', 'BANK') END AS outcome
    FROM residuals r
    LEFT JOIN ranked mine USING (side, record_id)
    LEFT JOIN ranked theirs
        ON theirs.side <> r.side AND theirs.record_id = mine.options[1].record_id"""


def reconciliation_cte(
    switch: str = "switch_ledger",
    bank: str = "bank_settlement",
    as_of: str = "2025-03-31",
) -> str:
    """Build a WITH clause defining `fates` (one outcome per record), `matches` and `exceptions`."""
    return f"""
WITH records AS (
    SELECT 'SWITCH' AS side, * FROM {switch}
    UNION ALL BY NAME SELECT 'BANK' AS side, * FROM {bank}),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY side, utr) AS here,
        count(utr) OVER (PARTITION BY utr) - count(utr) OVER (PARTITION BY side, utr) AS there
    FROM records),
residuals AS (SELECT * FROM counted WHERE here = 1 AND there = 0),
withheld AS (SELECT * FROM counted WHERE here > 1 OR there > 1),
paired AS (
    SELECT r.*, o AS other, coalesce(
        if(r.amount_minor != o.amount_minor, 'AMOUNT_MISMATCH', NULL),
        if(r.status != o.status, 'STATUS_MISMATCH', NULL),
        if(r.settlement_date != o.settlement_date, 'LATE_SETTLEMENT', NULL),
        if(r.amount_minor = o.amount_minor AND r.status = o.status
            AND r.settlement_date = o.settlement_date, 'EXACT_MATCH', 'UNDECIDED')) AS outcome
    FROM counted r JOIN counted o ON r.utr = o.utr AND r.side <> o.side
    WHERE r.here = 1 AND o.here = 1),
leftovers AS ({fuzzy_outcomes_sql()}),
fates AS (
    SELECT * FROM paired
    UNION ALL BY NAME SELECT * EXCLUDE options FROM leftovers
    UNION ALL BY NAME SELECT *, 'DUPLICATE' AS outcome FROM withheld),
matches AS (
    SELECT txn_id AS switch_txn_id, other.txn_id AS bank_txn_id, txn_id,
        record_id AS switch_record_id, other.record_id AS bank_record_id,
        utr AS switch_utr, other.utr AS bank_utr, amount_minor, status, counterparty,
        settlement_date AS switch_settlement_date, other.settlement_date AS bank_settlement_date,
        if(outcome = 'EXACT_MATCH', 'EXACT_UTR_AMOUNT_STATUS_DATE',
            'FUZZY_AMOUNT_DATE_COUNTERPARTY_PREFIX; closest-date-then-lowest-id') AS match_reason,
        if(outcome = 'FUZZY_MATCH', 'REFERENCE_MANGLED', NULL) AS detected_class
    FROM fates WHERE side = 'SWITCH' AND outcome IN ('EXACT_MATCH', 'FUZZY_MATCH')),
classes (exception_class, fault, severity, detail) AS (VALUES
    ('DUPLICATE', NULL, 'HIGH', 'repeated UTR excluded before matching'),
    ('AMOUNT_MISMATCH', 'BOTH', 'HIGH', 'same UTR with different amount'),
    ('STATUS_MISMATCH', 'BOTH', 'HIGH', 'same UTR with different status'),
    ('LATE_SETTLEMENT', 'BOTH', 'MEDIUM', 'same UTR with different settlement date'),
    ('AMBIGUOUS', 'BOTH', 'HIGH', 'multiple constrained fuzzy candidates; no automatic match'),
    ('MISSING_IN_BANK', 'BANK', 'CRITICAL',
        'switch transaction has no bank counterpart after all passes'),
    ('MISSING_IN_SWITCH', 'SWITCH', 'CRITICAL',
        'bank settlement has no switch counterpart after all passes')),
findings AS (
    SELECT outcome AS exception_class, txn_id, settlement_date,
        record_id AS switch_record_id, utr AS switch_utr,
        other.record_id AS bank_record_id, other.utr AS bank_utr
    FROM fates WHERE side = 'SWITCH' AND outcome <> 'DUPLICATE'
    UNION ALL BY NAME
    SELECT outcome AS exception_class, txn_id, settlement_date,
        record_id AS bank_record_id, utr AS bank_utr
    FROM fates WHERE outcome = 'MISSING_IN_SWITCH'
    UNION ALL BY NAME
    SELECT 'DUPLICATE' AS exception_class,
        any_value(txn_id ORDER BY side DESC, txn_id) AS txn_id,
        any_value(settlement_date ORDER BY side DESC, settlement_date) AS settlement_date,
        min(record_id) FILTER (side = 'SWITCH') AS switch_record_id,
        min(utr) FILTER (side = 'SWITCH') AS switch_utr,
        min(record_id) FILTER (side = 'BANK') AS bank_record_id,
        min(utr) FILTER (side = 'BANK') AS bank_utr,
        if(utr IS NULL, 'BANK', if(min(side) = max(side), min(side), 'BOTH')) AS repeated_on
    FROM counted WHERE here > 1 GROUP BY utr, if(utr IS NULL, side, '')),
exceptions AS (
    SELECT txn_id, switch_record_id, bank_record_id, switch_utr, bank_utr, exception_class,
        exception_class AS detected_class, coalesce(fault, repeated_on) AS side, severity,
        if(settlement_date >= DATE '{as_of}' - 1, '0-1d',
            if(settlement_date >= DATE '{as_of}' - 7, '2-7d', '8d+')) AS aging_bucket,
        settlement_date, detail
    FROM findings JOIN classes USING (exception_class))
"""


RECONCILIATION_CTE = reconciliation_cte()

LEDGER_COLUMNS = (
    "record_id, txn_id, utr, amount_minor, currency, status, counterparty, txn_time, "
    "settlement_date"
)


def reconciliation_cte_from_records(records_sql: str) -> str:
    """Build `reconciliation_cte` from a query returning both ledgers with a `side` column."""
    switch, bank = (
        f"(SELECT {LEDGER_COLUMNS} FROM ({records_sql}) WHERE side = '{side}')"
        for side in ("SWITCH", "BANK")
    )
    return reconciliation_cte(switch, bank)


SIDE_TOTALS = """
    count(*) FILTER (side = 'SWITCH') AS switch_rows,
    count(*) FILTER (side = 'BANK') AS bank_rows,
    coalesce(sum(amount_minor) FILTER (side = 'SWITCH'), 0)::BIGINT AS switch_amount_minor,
    coalesce(sum(amount_minor) FILTER (side = 'BANK'), 0)::BIGINT AS bank_amount_minor"""
