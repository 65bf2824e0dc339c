"""DuckDB SQL for the final results of the streaming jobs after all input is processed."""

from ledgermatch.queries.book_sql import RECONCILIATION_CTE, SIDE_TOTALS
from ledgermatch.queries.upkeep_sql import CORRECTED_RECORDS

REFERENCE_STATES = f"""{RECONCILIATION_CTE}
SELECT utr, count(*) FILTER (side = 'SWITCH') AS switch_rows,
    count(*) FILTER (side = 'BANK') AS bank_rows,
    CASE WHEN count(*) > 1 THEN replace(min(outcome), 'EXACT_MATCH', 'MATCHED')
        ELSE if(bank_rows = 0, 'AWAITING_BANK', 'AWAITING_SWITCH') END AS state,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fates WHERE utr NOTNULL GROUP BY utr
"""

PROVISIONAL_MATCHES = """
SELECT s.record_id AS switch_record_id, b.record_id AS bank_record_id, utr, amount_minor,
    greatest(s.received_at, b.received_at) AS confirmed_at
FROM switch_ledger s JOIN bank_settlement b USING (utr, amount_minor, status, settlement_date)
WHERE confirmed_at <= least(s.received_at, b.received_at) + INTERVAL 72 HOURS
"""

OVERDUE_ALERTS = f"""{RECONCILIATION_CTE},
watched AS (
    SELECT record_id AS switch_record_id, utr, amount_minor,
        received_at + INTERVAL 48 HOURS AS due_at,
        (SELECT min(received_at) FROM bank_settlement b WHERE b.utr = s.utr) AS bank_seen_at
    FROM switch_ledger s WHERE status = 'SETTLED' AND utr NOTNULL)
SELECT * FROM watched
WHERE (bank_seen_at ISNULL OR bank_seen_at > due_at)
    AND due_at < (SELECT max(received_at) FROM records)
"""

DUPLICATE_ALERTS = f"""{RECONCILIATION_CTE},
marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER postings + INTERVAL 24 HOURS, true)
        AS opens
    FROM records WHERE utr NOTNULL
    WINDOW postings AS (PARTITION BY side, utr ORDER BY received_at, record_id)),
bursts AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY side, utr ORDER BY received_at, record_id) AS burst
    FROM marked)
SELECT side, record_id, utr, received_at, first(record_id) OVER copies AS first_record_id,
    row_number() OVER copies AS copy_no
FROM bursts WINDOW copies AS (PARTITION BY side, utr, burst ORDER BY received_at, record_id)
QUALIFY copy_no > 1
"""

FAILURE_WINDOWS = """
SELECT time_bucket(INTERVAL 15 MINUTES, txn_time) - quarters * INTERVAL 15 MINUTES AS window_start,
    count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failed,
    failed / attempts AS failure_rate, attempts >= 20 AND failed * 10 >= attempts AS alarm
FROM switch_ledger, range(4) AS earlier (quarters) WHERE txn_time NOTNULL GROUP BY window_start
"""

DAILY_TOTALS = f"""
SELECT settlement_date, currency, {SIDE_TOTALS},
    switch_amount_minor - bank_amount_minor AS gap_minor
FROM ({CORRECTED_RECORDS}) GROUP BY settlement_date, currency
"""
