"""DuckDB SQL for the reporting queries."""

from string import ascii_lowercase, ascii_uppercase

from ledgermatch.queries.book_sql import (
    RECONCILIATION_CTE,
    SIDE_TOTALS,
    fuzzy_outcomes_sql,
)

RULE_SENSITIVITY = RECONCILIATION_CTE + " UNION ALL ".join(
    f"""
    SELECT {days}::BIGINT AS max_days, {length}::BIGINT AS prefix_length,
        coalesce(sum(len(options)) FILTER (side = 'BANK'), 0)::BIGINT AS candidate_pairs,
        count(*) FILTER (side = 'BANK' AND outcome = 'FUZZY_MATCH') AS fuzzy_matches,
        count(*) FILTER (side = 'BANK' AND outcome = 'FUZZY_MATCH' AND txn_id != other.txn_id)
            AS wrong_matches,
        count(*) FILTER (side = 'SWITCH' AND outcome = 'AMBIGUOUS') AS ambiguous,
        count(*) FILTER (outcome = 'MISSING_IN_BANK') AS missing_in_bank,
        count(*) FILTER (outcome = 'MISSING_IN_SWITCH') AS missing_in_switch
    FROM ({fuzzy_outcomes_sql(days, length)})"""
    for days in range(4)
    for length in (8, 16, 24)
)

RULE_CHANGE_IMPACT = f"""{RECONCILIATION_CTE}
SELECT side, record_id,
    regexp_replace(tight.outcome, '_IN_.*', '') AS old_outcome,
    regexp_replace(loose.outcome, '_IN_.*', '') AS new_outcome,
    if(tight.outcome = 'FUZZY_MATCH', tight.other.record_id, NULL) AS old_partner,
    if(loose.outcome = 'FUZZY_MATCH', loose.other.record_id, NULL) AS new_partner
FROM leftovers tight JOIN ({fuzzy_outcomes_sql(3, 12)}) loose USING (side, record_id)
WHERE tight.outcome != loose.outcome
"""

_UPPER = f"translate({{}}, '{ascii_lowercase}', '{ascii_uppercase}')".format
_CANONICAL = "upper(regexp_replace({}, '[^0-9a-zA-Z]', '', 'g'))".format

FUZZY_MATCH_AUDIT = f"""{RECONCILIATION_CTE}
SELECT switch_record_id, bank_record_id, switch_utr, bank_utr,
    CASE WHEN switch_utr ISNULL OR bank_utr ISNULL THEN 'ABSENT'
        WHEN {_UPPER("switch_utr")} = {_UPPER("bank_utr")} THEN 'CASE'
        WHEN {_CANONICAL("switch_utr")} = {_CANONICAL("bank_utr")} THEN 'PUNCTUATION'
        WHEN switch_utr ^@ bank_utr THEN 'TRUNCATED'
        WHEN bank_utr ^@ switch_utr THEN 'EXTENDED' ELSE 'OTHER' END AS damage,
    bank_settlement_date - switch_settlement_date AS day_shift,
    switch_txn_id = bank_txn_id AS same_payment
FROM matches WHERE detected_class NOTNULL
"""

MATCH_CONFLICTS = f"""{RECONCILIATION_CTE}
SELECT switch_record_id, bank_record_id, match_reason,
    coalesce(s.currency != b.currency, false) AS currency_differs,
    coalesce(s.status != b.status, false) AS status_differs,
    coalesce(s.counterparty[:16] != b.counterparty[:16], false) AS payee_differs,
    coalesce(s.txn_time::DATE != b.txn_time::DATE, false) AS txn_day_differs
FROM matches JOIN switch_ledger s ON s.record_id = switch_record_id
JOIN bank_settlement b ON b.record_id = bank_record_id
WHERE currency_differs OR status_differs OR payee_differs OR txn_day_differs
"""

RECORD_DISPOSITION = f"""{RECONCILIATION_CTE}
SELECT side, record_id, outcome,
    if(outcome = 'AMBIGUOUS', NULL, other.record_id) AS partner_record_id
FROM fates
"""

BALANCE_PROOF = f"""{RECONCILIATION_CTE}
SELECT *, switch_amount_minor - bank_amount_minor AS difference_minor,
    (sum(switch_amount_minor - bank_amount_minor) OVER (PARTITION BY currency))::BIGINT
        AS currency_difference_minor
FROM (SELECT currency, outcome, {SIDE_TOTALS} FROM fates GROUP BY ALL)
"""

DAILY_MATCH_TREND = f"""{RECONCILIATION_CTE},
days AS (
    SELECT settlement_date, count(*) AS switch_rows,
        count(*) FILTER (outcome = 'EXACT_MATCH') AS exact_matches,
        count(*) FILTER (outcome = 'FUZZY_MATCH') AS fuzzy_matches,
        (exact_matches + fuzzy_matches) / switch_rows AS match_rate
    FROM fates WHERE side = 'SWITCH' AND settlement_date NOTNULL GROUP BY settlement_date)
SELECT *,
    (SELECT sum(exact_matches + fuzzy_matches) / sum(switch_rows) FROM days w
        WHERE d.settlement_date - w.settlement_date BETWEEN 0 AND 6) AS week_match_rate,
    match_rate - (SELECT match_rate FROM days y WHERE y.settlement_date = d.settlement_date - 1)
        AS rate_change
FROM days d
"""

COUNTERPARTY_SCORECARD = f"""{RECONCILIATION_CTE},
attempts AS (
    SELECT counterparty[:16] AS payee,
        if(outcome IN ('EXACT_MATCH', 'FUZZY_MATCH'), NULL, outcome) AS problem,
        count(*) OVER (PARTITION BY counterparty[:16], outcome) AS alike
    FROM fates WHERE side = 'SWITCH')
SELECT payee, count(*) AS switch_rows, count(problem) AS unmatched_rows,
    (count(*) - count(problem)) / count(*) AS match_rate,
    any_value(problem ORDER BY alike DESC, problem) AS main_problem,
    rank() OVER (ORDER BY count(problem) DESC) AS problem_rank
FROM attempts GROUP BY payee
"""

EXCEPTION_AGING_REPORT = f"""{RECONCILIATION_CTE}
SELECT coalesce(severity, 'ALL') AS severity, coalesce(exception_class, 'ALL') AS exception_class,
    coalesce(aging_bucket, 'ALL') AS aging_bucket, count(*) AS exception_rows,
    count(*) - count(settlement_date) AS undated_rows, min(settlement_date) AS oldest_date
FROM exceptions
GROUP BY GROUPING SETS (ROLLUP (severity, exception_class, aging_bucket), (aging_bucket))
"""

_AT_RISK_CTE = f"""{RECONCILIATION_CTE},
at_risk AS (
    SELECT e.*, if(s.record_id NOTNULL, s.currency, b.currency) AS currency,
        abs(CASE WHEN exception_class = 'AMOUNT_MISMATCH' THEN s.amount_minor - b.amount_minor
            WHEN s.record_id NOTNULL THEN s.amount_minor ELSE b.amount_minor END) AS at_risk_minor
    FROM exceptions e LEFT JOIN switch_ledger s ON s.record_id = switch_record_id
    LEFT JOIN bank_settlement b ON b.record_id = bank_record_id)
"""

EXCEPTION_WORKLIST = f"""{_AT_RISK_CTE}
SELECT severity, currency,
    row_number() OVER (PARTITION BY severity, currency
        ORDER BY at_risk_minor DESC, settlement_date, switch_record_id, bank_record_id) AS priority,
    exception_class, switch_record_id, bank_record_id, settlement_date, at_risk_minor
FROM at_risk WHERE currency NOTNULL AND at_risk_minor NOTNULL QUALIFY priority <= 50
"""

EXCEPTION_EXPOSURE = f"""{_AT_RISK_CTE},
valued AS (
    SELECT *, at_risk_minor * if(currency = 'INR', 1, (
        SELECT inr_rate FROM fx_rates q
        WHERE q.currency = e.currency AND rate_date <= settlement_date
            AND inr_rate > 0 AND isfinite(inr_rate)
        ORDER BY rate_date DESC, quote_id DESC LIMIT 1)) AS worth
    FROM at_risk e)
SELECT exception_class, aging_bucket, count(*) AS exception_rows,
    count(*) - count(worth) AS unpriced_rows, coalesce(sum(worth), 0) AS exposure_inr_minor
FROM valued GROUP BY ALL
"""

EXCEPTION_SPIKES = f"""{RECONCILIATION_CTE},
counts AS (
    SELECT settlement_date, exception_class, count(detail) AS exception_rows
    FROM (SELECT DISTINCT settlement_date FROM records WHERE settlement_date NOTNULL)
    JOIN (SELECT DISTINCT exception_class FROM exceptions) ON true
    LEFT JOIN exceptions USING (settlement_date, exception_class) GROUP BY ALL),
centred AS (
    SELECT *, median(exception_rows) OVER (PARTITION BY exception_class) AS usual_rows FROM counts)
SELECT *,
    median(abs(exception_rows - usual_rows)) OVER (PARTITION BY exception_class) AS usual_deviation,
    (exception_rows - usual_rows) / greatest(usual_deviation, 1) AS score, score > 5 AS is_spike
FROM centred
"""

AMOUNT_MISMATCH_CAUSES = f"""{RECONCILIATION_CTE},
disputes AS (
    SELECT record_id AS switch_record_id, other.record_id AS bank_record_id,
        amount_minor::HUGEINT AS sent, other.amount_minor::HUGEINT AS paid,
        (sent - paid)::BIGINT AS difference_minor, term_id,
        if(term_id ISNULL, NULL,
            floor(abs(sent) * coalesce(fee_bps, 0) * 0.0001) + coalesce(fixed_fee_minor, 0)
        )::BIGINT AS expected_fee_minor
    FROM paired p
    LEFT JOIN fee_terms t ON t.counterparty = p.counterparty AND valid_from <= settlement_date
    WHERE side = 'SWITCH' AND outcome = 'AMOUNT_MISMATCH'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, term_id DESC) = 1)
SELECT * EXCLUDE (sent, paid),
    CASE WHEN sent = -paid THEN 'SIGN'
        WHEN sent * 100 = paid OR paid * 100 = sent THEN 'MINOR_UNIT'
        WHEN difference_minor IN (1, -1) THEN 'ROUNDING'
        WHEN difference_minor = expected_fee_minor THEN 'FEE' ELSE 'UNEXPLAINED' END AS cause
FROM disputes
"""

DUPLICATE_CAUSES = f"""{RECONCILIATION_CTE}
SELECT side, utr, count(*) AS copies, count(DISTINCT [counterparty[:16]]) AS payees,
    CASE WHEN payees > 1 THEN 'REUSED_REFERENCE'
        WHEN count(DISTINCT [amount_minor::TEXT, currency]) = 1 THEN 'RETRY'
        ELSE 'AMOUNTS_VARY' END AS cause,
    if(cause = 'RETRY', (copies - 1) * min(amount_minor), NULL) AS excess_amount_minor,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM counted WHERE here > 1 AND utr NOTNULL GROUP BY side, utr
"""

COUNTERPARTY_RUNNING_GAP = f"""{RECONCILIATION_CTE},
days AS (
    SELECT counterparty[:16] AS payee, currency, settlement_date, {SIDE_TOTALS} FROM records
    WHERE status = 'SETTLED' AND counterparty NOTNULL AND currency NOTNULL
        AND amount_minor NOTNULL AND settlement_date NOTNULL
    GROUP BY ALL)
SELECT * EXCLUDE (switch_rows, bank_rows), switch_amount_minor - bank_amount_minor AS gap_minor,
    (sum(gap_minor) OVER (PARTITION BY payee, currency ORDER BY settlement_date))::BIGINT
        AS running_gap_minor
FROM days
"""

UNPAIRED_BACKLOG = f"""{RECONCILIATION_CTE},
firsts AS (SELECT side, utr, min(received_at)::DATE AS seen FROM records GROUP BY ALL),
waits AS (
    SELECT a.side AS present, a.seen AS began, coalesce(b.seen, DATE 'infinity') AS ended
    FROM firsts a LEFT JOIN firsts b ON a.utr = b.utr AND a.side != b.side
    WHERE a.utr NOTNULL AND ended > began),
lines AS (
    SELECT DISTINCT received_at::DATE AS arrival_date, unnest(['SWITCH', 'BANK']) AS waiting_for
    FROM records)
SELECT arrival_date, waiting_for,
    count(*) FILTER (began = arrival_date) AS opened,
    count(*) FILTER (ended = arrival_date) AS cleared,
    count(*) FILTER (began <= arrival_date AND ended > arrival_date) AS backlog,
    count(*) FILTER (began <= arrival_date - 8 AND ended > arrival_date) AS aged_backlog
FROM lines LEFT JOIN waits ON present != waiting_for GROUP BY ALL
"""

SETTLEMENT_LAG_PROFILE = f"""{RECONCILIATION_CTE},
lags AS (
    SELECT currency, hour(txn_time) AS txn_hour, other.settlement_date - settlement_date AS delay
    FROM paired WHERE side = 'SWITCH')
SELECT currency, txn_hour, count(*) AS pairs, count(*) FILTER (delay < 0) AS early_pairs,
    count(*) FILTER (delay > 0) AS late_pairs, late_pairs / pairs AS late_share,
    list(delay ORDER BY delay)[(50 * pairs + 99) // 100] AS p50_lag_days,
    list(delay ORDER BY delay)[(95 * pairs + 99) // 100] AS p95_lag_days,
    list(delay ORDER BY delay)[(99 * pairs + 99) // 100] AS p99_lag_days
FROM lags WHERE delay NOTNULL AND txn_hour NOTNULL GROUP BY currency, txn_hour
"""
