"""DuckDB reference queries for injection eligibility and the scores expected of correct rules."""

from ledgermatch.queries.book_sql import literal_rows_sql
from ledgermatch.schema import DEFECT_CLASSES

CLEAN_LEDGERS = """
SELECT 'SWITCH' AS side, printf('S-%012d', txn_id) AS record_id, * FROM clean_payments
UNION ALL SELECT 'BANK', printf('B-%012d', txn_id), * FROM clean_payments
"""

DEFAULT_QUOTAS = f"""
SELECT {literal_rows_sql(DEFECT_CLASSES)} AS defect_class, count(*) // 200 AS labels FROM clean_payments
"""

INELIGIBLE_PAYMENTS = """
WITH payments AS (
    SELECT *, if(txn_id % 2 = 0, lower(utr), left(utr, -4)) AS mangled FROM clean_payments),
spellings AS (SELECT txn_id, unnest([utr, mangled]) AS spelling FROM payments),
flagged AS (
    SELECT txn_id, status = 'FAILED' AS already_failed, utr = mangled AS mangle_has_no_effect,
        txn_id IN (
            SELECT a.txn_id FROM spellings a JOIN spellings b USING (spelling)
            WHERE a.txn_id <> b.txn_id) AS reference_clash,
        txn_id IN (
            SELECT txn_id FROM payments QUALIFY count(*) OVER (
                PARTITION BY amount_minor, counterparty[:16] ORDER BY settlement_date
                RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY FOLLOWING) > 1
        ) AS has_lookalike
    FROM payments)
SELECT * FROM flagged
WHERE already_failed OR mangle_has_no_effect OR reference_clash OR has_lookalike
"""

_ELIGIBLE_COUNTS_CTE = f"""
WITH fit AS (
    SELECT count(*) AS n, n // 200 AS half_percent, n // 100 AS one_percent
    FROM clean_payments ANTI JOIN ({INELIGIBLE_PAYMENTS}) USING (txn_id)),
classes AS (SELECT {literal_rows_sql(DEFECT_CLASSES)} AS defect_class)
"""

PERFECT_CLASS_SCORES = f"""{_ELIGIBLE_COUNTS_CTE}
SELECT defect_class, half_percent AS expected, half_percent AS actual,
    half_percent AS true_positives, 0::BIGINT AS false_positives,
    1::DOUBLE AS recall, 1::DOUBLE AS precision, n AS payments,
    n - 6 * half_percent AS match_rows, 6 * half_percent AS exception_rows, true AS passes
FROM fit, classes WHERE half_percent > 0
"""

PERFECT_CASE_SCORES = f"""{_ELIGIBLE_COUNTS_CTE},
cases AS (
    SELECT 'ALL' AS case_name, unnest([7, 42, 2026]) AS seed, n,
        7 * half_percent AS labels, half_percent AS rescued
    FROM fit
    UNION ALL
    SELECT defect_class, 91, n, one_percent, if(defect_class = 'REFERENCE_MANGLED', one_percent, 0)
    FROM fit, classes)
SELECT case_name, seed::BIGINT AS seed, n AS payments, labels AS expected,
    labels AS true_positives, 0::BIGINT AS false_positives,
    n - labels + rescued AS match_rows, true AS passes
FROM cases WHERE n > 0
"""
