"""DuckDB queries for the stored tables, each fully recomputed rather than updated incrementally."""

from ledgermatch.queries.book_sql import (
    LEDGER_COLUMNS,
    RECONCILIATION_CTE,
    reconciliation_cte,
    reconciliation_cte_from_records,
)


def _versions_sql(condition: str = "true") -> str:
    return f"""
    SELECT *, row_number() OVER history AS version_no, lead(changed_at) OVER history AS valid_to
    FROM (
        SELECT DISTINCT * FROM ledger_corrections WHERE side IN ('SWITCH', 'BANK') AND {condition}
        UNION ALL BY NAME SELECT *, 'SWITCH' AS side, false AS is_delete FROM switch_ledger
        UNION ALL BY NAME SELECT *, 'BANK' AS side, false AS is_delete FROM bank_settlement)
    WINDOW history AS (PARTITION BY side, record_id ORDER BY changed_at NULLS FIRST, change_id)"""


def _corrected_records_sql(condition: str = "true") -> str:
    return f"""
    SELECT side, {LEDGER_COLUMNS}, change_id FROM ({_versions_sql(condition)})
    WHERE valid_to ISNULL AND NOT is_delete"""


def _reconciliation_cte_as_of(as_of_date: str) -> str:
    switch_sql, bank_sql = (
        f"(SELECT * FROM {table} WHERE received_at::DATE <= DATE '{as_of_date}')"
        for table in ("switch_ledger", "bank_settlement")
    )
    return reconciliation_cte(switch_sql, bank_sql, as_of_date)


CORRECTED_RECORDS = _corrected_records_sql()

VERSION_HISTORY = f"""
SELECT side, record_id, version_no, change_id, is_delete, utr, amount_minor, status,
    settlement_date, changed_at AS valid_from, valid_to,
    valid_to ISNULL AND NOT is_delete AS is_current
FROM ({_versions_sql()})
"""

_MATCHES_BY_LOAD = " UNION ALL ".join(
    f"({_reconciliation_cte_as_of(as_of_date)} SELECT {load_no}::BIGINT AS load_no, * FROM matches)"
    for load_no, as_of_date in enumerate(
        ("2025-03-28", "2025-03-29", "2025-03-30", "9999-12-31"), start=1
    )
)

MATCH_LIFETIMES = f"""
SELECT switch_record_id, bank_record_id, match_reason, min(load_no) AS first_load,
    max(load_no) AS last_load, max(load_no) = 4 AS still_matched
FROM ({_MATCHES_BY_LOAD}) GROUP BY ALL
"""

MERGED_QUEUE = f"""
SELECT exception_class, switch_record_id, bank_record_id,
    if(count(*) OVER item = 2, 'OPEN', lone_state) AS state,
    txn_id, severity, aging_bucket, settlement_date
FROM (
    ({RECONCILIATION_CTE} SELECT 'RESOLVED' AS lone_state, * FROM exceptions)
    UNION ALL ({reconciliation_cte_from_records(CORRECTED_RECORDS)} SELECT 'NEW', * FROM exceptions))
WINDOW item AS (PARTITION BY exception_class, switch_record_id, bank_record_id)
QUALIFY lone_state = min(lone_state) OVER item
"""

_BEFORE_CLOSING_DAY = reconciliation_cte_from_records(
    _corrected_records_sql("received_at < DATE '2025-03-31'")
)

RESTATED_DATES = f"""
WITH former AS ({_BEFORE_CLOSING_DAY} SELECT * FROM matches),
latter AS ({reconciliation_cte_from_records(CORRECTED_RECORDS)} SELECT * FROM matches),
tagged AS (
    SELECT 'old' AS tag, * FROM former
    UNION ALL SELECT 'new', * FROM latter
    UNION ALL SELECT 'added', * FROM (FROM latter EXCEPT FROM former)
    UNION ALL SELECT 'removed', * FROM (FROM former EXCEPT FROM latter))
SELECT switch_settlement_date,
    count(*) FILTER (tag = 'old') AS old_rows, count(*) FILTER (tag = 'new') AS new_rows,
    count(*) FILTER (tag = 'added') AS added_rows,
    count(*) FILTER (tag = 'removed') AS removed_rows,
    bool_or(tag IN ('added', 'removed')) AS rewritten
FROM tagged GROUP BY ALL
"""

_QUEUES_BY_CLOSING = " UNION ALL ".join(
    f"({_reconciliation_cte_as_of(as_of_date)} SELECT DATE '{as_of_date}' AS as_of, * FROM exceptions)"
    for as_of_date in ("2025-02-14", "2025-02-28", "2025-03-14", "2025-03-31")
)

QUEUE_AT_CLOSINGS = f"""
SELECT as_of, past.exception_class, past.aging_bucket, count(*) AS exception_rows,
    count(whole.exception_class) AS still_open
FROM ({_QUEUES_BY_CLOSING}) past LEFT JOIN ({RECONCILIATION_CTE} SELECT * FROM exceptions) whole
    ON past.exception_class = whole.exception_class
    AND past.switch_record_id IS NOT DISTINCT FROM whole.switch_record_id
    AND past.bank_record_id IS NOT DISTINCT FROM whole.bank_record_id
GROUP BY ALL
"""

DECISION_OUTCOMES = f"""{RECONCILIATION_CTE},
standing AS (
    SELECT * FROM review_decisions
    QUALIFY row_number() OVER (PARTITION BY switch_record_id, bank_record_id
        ORDER BY decided_at DESC, decision_id DESC) = 1),
screened AS (
    SELECT switch_record_id, bank_record_id, decision_id, reviewer,
        CASE WHEN switch_record_id NOT IN (SELECT record_id FROM switch_ledger)
                OR bank_record_id NOT IN (SELECT record_id FROM bank_settlement)
                THEN 'UNKNOWN_RECORD'
            WHEN [switch_record_id, bank_record_id]
                IN (SELECT [m.switch_record_id, m.bank_record_id] FROM matches m) THEN 'CONFIRMED'
            WHEN switch_record_id IN (SELECT m.switch_record_id FROM matches m)
                OR bank_record_id IN (SELECT m.bank_record_id FROM matches m)
                THEN 'ALREADY_MATCHED' END AS refusal
    FROM standing WHERE verdict = 'SAME')
SELECT * EXCLUDE refusal, coalesce(refusal, if(
    count(*) OVER (PARTITION BY refusal, switch_record_id) > 1
    OR count(*) OVER (PARTITION BY refusal, bank_record_id) > 1, 'CONTESTED', 'APPLIED')) AS outcome
FROM screened
"""
