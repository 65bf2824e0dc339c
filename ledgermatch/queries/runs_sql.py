"""DuckDB SQL for the outputs of a reconciliation run."""

from ledgermatch.queries.book_sql import RECONCILIATION_CTE

MATCHES = f"{RECONCILIATION_CTE} SELECT * FROM matches"

EXCEPTIONS = f"{RECONCILIATION_CTE} SELECT * FROM exceptions"

UNGRADED_EXCEPTIONS = f"""
SELECT * EXCLUDE (detected_class, severity, aging_bucket) FROM ({EXCEPTIONS})
"""

EXCEPTION_SEVERITIES = (
    f"SELECT * EXCLUDE (detected_class, aging_bucket) FROM ({EXCEPTIONS})"
)

EXCEPTION_AGES = f"SELECT * EXCLUDE (detected_class, severity) FROM ({EXCEPTIONS})"

OUTCOMES = f"""{RECONCILIATION_CTE}
SELECT switch_record_id, bank_record_id, txn_id, exception_class AS outcome, severity, aging_bucket
FROM exceptions
UNION ALL
SELECT switch_record_id, bank_record_id, txn_id, match_reason[:5] || '_MATCH', NULL, NULL
FROM matches
"""

DETECTIONS_CTE = f"""{RECONCILIATION_CTE},
reported AS (
    SELECT txn_id, detected_class FROM exceptions
    UNION ALL SELECT txn_id, detected_class FROM matches WHERE detected_class NOTNULL),
detected AS (SELECT DISTINCT txn_id, detected_class AS defect_class FROM reported),
labelled AS (SELECT DISTINCT txn_id, defect_class FROM defect_manifest)
"""

RUN_SUMMARY = f"""{DETECTIONS_CTE},
totals AS (
    SELECT (SELECT count(*) FROM switch_ledger) AS switch_rows,
        (SELECT count(*) FROM bank_settlement) AS bank_rows,
        (SELECT count(*) FROM matches) AS match_rows,
        (SELECT count(*) FROM exceptions) AS exception_rows)
SELECT detected_class, count(detected_class) AS class_rows, totals.*,
    match_rows / greatest(switch_rows, 1) AS match_rate,
    if(bank_rows = 0, 'BANK_INPUT_EMPTY', NULL) AS file_level_alarm
FROM totals LEFT JOIN reported ON true GROUP BY ALL
"""

DETECTIONS = (
    f"{DETECTIONS_CTE} SELECT txn_id, detected_class AS defect_class FROM reported"
)

CLASS_COUNTS = (
    f"SELECT detected_class, class_rows FROM ({RUN_SUMMARY}) WHERE class_rows > 0"
)

ROW_COUNTS = f"""
SELECT DISTINCT switch_rows, bank_rows, match_rows, exception_rows FROM ({RUN_SUMMARY})
"""

MATCH_RATE = f"SELECT DISTINCT switch_rows, match_rows, match_rate FROM ({RUN_SUMMARY})"

EMPTY_BANK_ALARM = f"SELECT DISTINCT bank_rows, file_level_alarm FROM ({RUN_SUMMARY})"
