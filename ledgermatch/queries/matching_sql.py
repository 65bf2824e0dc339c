"""DuckDB reference queries for the stages of the matching pipeline."""

from ledgermatch.queries.book_sql import LEDGER_COLUMNS, RECONCILIATION_CTE
from ledgermatch.queries.runs_sql import MATCHES, UNGRADED_EXCEPTIONS

_UNGRADED = f"{UNGRADED_EXCEPTIONS} WHERE exception_class"

DUPLICATE_EXCEPTIONS = f"{_UNGRADED} = 'DUPLICATE'"

MISMATCH_EXCEPTIONS = (
    f"{_UNGRADED} IN ('AMOUNT_MISMATCH', 'STATUS_MISMATCH', 'LATE_SETTLEMENT')"
)

AMBIGUOUS_EXCEPTIONS = f"{_UNGRADED} = 'AMBIGUOUS'"

MISSING_EXCEPTIONS = f"{_UNGRADED} LIKE 'MISSING%'"

MISSING_IN_BANK = f"{_UNGRADED} = 'MISSING_IN_BANK'"

MISSING_IN_SWITCH = f"{_UNGRADED} = 'MISSING_IN_SWITCH'"

EXACT_MATCHES = f"{MATCHES} WHERE detected_class ISNULL"

FUZZY_MATCHES = f"{MATCHES} WHERE detected_class NOTNULL"

REPEATED_REFERENCES = f"{RECONCILIATION_CTE} SELECT DISTINCT utr FROM withheld"

REPEATED_GROUPS = f"""{RECONCILIATION_CTE}
SELECT side, utr, here AS copies, min(COLUMNS(['txn_id', 'record_id', 'settlement_date']))
FROM withheld WHERE here > 1 GROUP BY side, utr, here
"""

ADMITTED_RECORDS = f"""{RECONCILIATION_CTE}
SELECT side, {LEDGER_COLUMNS} FROM fates WHERE outcome != 'DUPLICATE'
"""

DUPLICATE_FLAGS = f"""{RECONCILIATION_CTE}
SELECT side, record_id, utr, here AS utr_count, there AS other_side_count FROM counted
"""

QUARANTINED_RECORDS = f"""{RECONCILIATION_CTE}
SELECT side, {LEDGER_COLUMNS},
    if(utr IS NULL, 'NULL_UTR', if(here > 1, 'REPEATED_HERE', 'REPEATED_OPPOSITE')) AS reason
FROM withheld
"""

EXACT_PAIRS = f"""{RECONCILIATION_CTE}
SELECT record_id AS switch_record_id, other.record_id AS bank_record_id,
    txn_id AS switch_txn_id, other.txn_id AS bank_txn_id,
    utr AS switch_utr, other.utr AS bank_utr,
    amount_minor AS switch_amount_minor, other.amount_minor AS bank_amount_minor,
    status AS switch_status, other.status AS bank_status,
    counterparty AS switch_counterparty, other.counterparty AS bank_counterparty,
    settlement_date AS switch_settlement_date, other.settlement_date AS bank_settlement_date
FROM paired WHERE side = 'SWITCH'
"""

EXACT_RESIDUALS = f"{RECONCILIATION_CTE} SELECT side, {LEDGER_COLUMNS} FROM residuals"

CANDIDATE_DEGREES = f"""{RECONCILIATION_CTE}
SELECT side, record_id, len(options) AS candidates,
    len([o FOR o IN options IF o.settlement_date = leftovers.settlement_date])
        AS same_day_candidates
FROM leftovers
"""

CANDIDATE_SHORTLIST = f"""{RECONCILIATION_CTE}
SELECT s.record_id AS switch_record_id, b.record_id AS bank_record_id,
    s.txn_id AS switch_txn_id, b.txn_id AS bank_txn_id, s.utr AS switch_utr, b.utr AS bank_utr,
    s.amount_minor, s.status, s.counterparty,
    s.settlement_date AS switch_settlement_date, b.settlement_date AS bank_settlement_date,
    abs(s.settlement_date - b.settlement_date) AS date_distance, candidate_rank,
    len(s.options) AS switch_candidates, len(b.options) AS bank_candidates
FROM leftovers s, range(1, 4) AS ranks (candidate_rank), leftovers b
WHERE s.side = 'SWITCH' AND b.side = 'BANK' AND b.record_id = s.options[candidate_rank].record_id
"""

BEST_CANDIDATES = f"""
SELECT * EXCLUDE candidate_rank FROM ({CANDIDATE_SHORTLIST}) WHERE candidate_rank = 1
"""

CANDIDATE_DAYS = f"""{RECONCILIATION_CTE},
couples AS (SELECT *, unnest(options) AS b FROM leftovers WHERE side = 'SWITCH'),
days AS (
    SELECT record_id AS switch_record_id, amount_minor, counterparty[:16] AS payee,
        settlement_date AS switch_settlement_date, b.settlement_date AS bank_settlement_date,
        abs(b.settlement_date - settlement_date) AS date_distance,
        count(*) AS bank_rows, min(b.record_id) AS first_bank_record_id
    FROM couples GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY switch_record_id ORDER BY date_distance, first_bank_record_id)
    AS day_rank
FROM days
"""

RECORDS_WITH_CANDIDATES = f"""{RECONCILIATION_CTE}
SELECT side, record_id FROM leftovers WHERE len(options) > 0
"""

RECORDS_WITHOUT_CANDIDATES = f"""{RECONCILIATION_CTE}
SELECT side, {LEDGER_COLUMNS} FROM leftovers WHERE len(options) = 0
"""
