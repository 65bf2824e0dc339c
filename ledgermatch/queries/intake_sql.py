"""DuckDB reference queries for feed validation and input data quality checks."""

from ledgermatch.queries.book_sql import (
    LEDGER_COLUMNS,
    RECONCILIATION_CTE,
    reconciliation_cte_from_records,
)
from ledgermatch.schema import LEDGER_SCHEMA

LEDGER_ROWS = f"{RECONCILIATION_CTE} SELECT side, {LEDGER_COLUMNS} FROM records"

_VALIDATION_CTE = r"""
WITH parsed AS (
    SELECT DISTINCT *,
        if(regexp_full_match(txn_id, ' *[-+]?\d+ *'), try_cast(txn_id AS BIGINT), NULL) AS typed_id,
        if(regexp_full_match(amount_minor, ' *[-+]?\d+ *'), try_cast(amount_minor AS BIGINT), NULL)
            AS typed_amount,
        if(regexp_full_match(settlement_date, ' *\d{4}-\d\d-\d\d *')
            AND settlement_date NOT LIKE '%0000-%', try_cast(settlement_date AS DATE), NULL)
            AS typed_date,
        if(regexp_full_match(
                txn_time, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *')
            AND txn_time NOT LIKE '%0000-%', try_cast(txn_time AS TIMESTAMP), NULL) AS typed_time
    FROM ledger_feed),
checks AS (
    SELECT message_id, side, record_id, received_at, unnest([
        {field: 'side', raw_value: side, is_fine: side IN ('SWITCH', 'BANK')},
        {field: 'record_id', raw_value: record_id, is_fine: record_id NOTNULL},
        {field: 'txn_id', raw_value: txn_id, is_fine: txn_id ISNULL OR typed_id NOTNULL},
        {field: 'amount_minor', raw_value: amount_minor,
            is_fine: amount_minor ISNULL OR typed_amount NOTNULL},
        {field: 'txn_time', raw_value: txn_time, is_fine: txn_time ISNULL OR typed_time NOTNULL},
        {field: 'settlement_date', raw_value: settlement_date,
            is_fine: settlement_date ISNULL OR typed_date NOTNULL}], recursive := true)
    FROM parsed),
faults AS (SELECT * FROM checks WHERE is_fine IS NOT TRUE),
accepted AS (
    SELECT message_id, side, record_id, typed_id AS txn_id, utr, typed_amount AS amount_minor,
        currency, status, counterparty, typed_time AS txn_time, typed_date AS settlement_date,
        received_at
    FROM parsed ANTI JOIN faults USING (message_id))
"""

VALID_MESSAGES = f"{_VALIDATION_CTE} SELECT * FROM accepted"

TYPED_DELIVERIES = f"""{_VALIDATION_CTE}
SELECT side, record_id, typed_id AS txn_id, utr, typed_amount AS amount_minor, currency, status,
    counterparty, typed_time AS txn_time, typed_date AS settlement_date,
    (SELECT string_agg(field, ',' ORDER BY field) FROM faults f WHERE f.message_id = p.message_id)
        AS faults
FROM parsed p JOIN (SELECT message_id FROM ledger_feed) USING (message_id)
"""

CURRENT_FEED_RECORDS = f"""{_VALIDATION_CTE}
SELECT side, {LEDGER_COLUMNS}, message_id FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY side, record_id ORDER BY received_at DESC, message_id DESC) = 1
"""

FEED_REJECTS = f"""{_VALIDATION_CTE}
SELECT message_id, field, raw_value, EXISTS (
    SELECT * FROM accepted a
    WHERE a.side = f.side AND a.record_id = f.record_id AND a.received_at >= f.received_at
) AS repaired
FROM faults f
"""

FEED_OUTCOMES = f"""{reconciliation_cte_from_records(CURRENT_FEED_RECORDS)}
SELECT switch_record_id, bank_record_id, txn_id, exception_class AS outcome, severity, aging_bucket
FROM exceptions
UNION ALL
SELECT switch_record_id, bank_record_id, txn_id, match_reason[:5] || '_MATCH', NULL, NULL
FROM matches
"""

LEDGER_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name}))
            AS top_value_rows,
        if({dtype == "string"}, count(*) FILTER ({name}::TEXT = ''), NULL) AS empty_rows,
        if({dtype == "string"},
            count(*) FILTER ({name}::TEXT LIKE ' %' OR {name}::TEXT LIKE '% '), NULL)
            AS padded_rows,
        if({dtype == "string"}, coalesce(max(length({name}::TEXT)), 0), NULL) AS max_length
    FROM {table}"""
    for side, table in (("SWITCH", "switch_ledger"), ("BANK", "bank_settlement"))
    for name, dtype in LEDGER_SCHEMA.items()
)

BATCH_CONTROL_TOTALS = """
WITH batches AS (
    SELECT batch_id, declared_rows, count(record_id) AS loaded_rows, declared_amount_minor,
        coalesce(sum(amount_minor), 0)::BIGINT AS loaded_amount_minor,
        count(t.batch_id) AS trailers
    FROM (SELECT DISTINCT * FROM settlement_batches) t FULL JOIN bank_settlement USING (batch_id)
    GROUP BY ALL)
SELECT * EXCLUDE trailers,
    CASE WHEN trailers = 0 THEN 'NO_TRAILER'
        WHEN declared_rows ISNULL OR declared_amount_minor ISNULL THEN 'UNDECLARED'
        WHEN loaded_rows = 0 THEN 'EMPTY'
        WHEN loaded_rows != declared_rows THEN 'COUNT_DIFFERS'
        WHEN loaded_amount_minor != declared_amount_minor THEN 'AMOUNT_DIFFERS'
        ELSE 'OK' END AS verdict
FROM batches
"""

SETTLEMENT_FILE_ALARMS = """
WITH trailers AS (SELECT DISTINCT * FROM settlement_batches),
days AS (SELECT settlement_date AS due FROM switch_ledger UNION SELECT business_date FROM trailers),
counts AS (
    SELECT due AS business_date,
        (SELECT count(*) FROM switch_ledger WHERE settlement_date = due) AS switch_rows,
        (SELECT count(*) FROM trailers t WHERE t.business_date = due) AS batches,
        (SELECT count(*) FROM trailers t WHERE t.business_date = due
            AND t.received_at::DATE > due + 1) AS late_batches,
        (SELECT count(*) FROM bank_settlement JOIN trailers t USING (batch_id)
            WHERE t.business_date = due) AS bank_rows
    FROM days WHERE due NOTNULL)
SELECT *, CASE WHEN batches = 0 THEN 'FILE_MISSING' WHEN bank_rows = 0 THEN 'BANK_INPUT_EMPTY'
    WHEN late_batches = batches THEN 'FILE_LATE' END AS alarm
FROM counts
"""
