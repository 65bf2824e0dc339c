"""DuckDB SQL for match proposals, using exhaustive pairwise comparison."""

from ledgermatch.queries.book_sql import RECONCILIATION_CTE

_SIDES_CTE = f"""{RECONCILIATION_CTE},
s AS (SELECT * FROM leftovers WHERE side = 'SWITCH'),
b AS (SELECT * FROM leftovers WHERE side = 'BANK')
"""

DUPLICATE_PAIRING = f"""{RECONCILIATION_CTE},
copies AS (
    SELECT *, if(amount_minor ISNULL OR status ISNULL OR settlement_date ISNULL, NULL,
        row_number() OVER (PARTITION BY side, utr, amount_minor, status, settlement_date
            ORDER BY received_at, record_id)) AS copy_no
    FROM withheld WHERE utr NOTNULL),
mirrored AS (SELECT * REPLACE (if(side = 'BANK', 'SWITCH', 'BANK') AS side) FROM copies)
SELECT side, copies.record_id, utr, copy_no, mirrored.record_id AS partner_record_id
FROM copies LEFT JOIN mirrored USING (side, utr, amount_minor, status, settlement_date, copy_no)
"""

SPLIT_SETTLEMENTS = f"""{RECONCILIATION_CTE}
SELECT s.utr, s.record_id AS switch_record_id, s.amount_minor AS switch_amount_minor,
    count(*) AS bank_rows, coalesce(sum(b.amount_minor), 0)::BIGINT AS bank_amount_minor,
    max(b.settlement_date) AS last_settlement_date,
    CASE WHEN s.amount_minor ISNULL OR count(b.amount_minor) < count(*) THEN 'UNKNOWN'
        WHEN sum(b.amount_minor) = s.amount_minor THEN 'SPLIT'
        WHEN bool_and(b.amount_minor = s.amount_minor) THEN 'REPEATED'
        WHEN sum(b.amount_minor) < s.amount_minor THEN 'SHORT' ELSE 'OVER' END AS verdict
FROM counted s JOIN bank_settlement b USING (utr)
WHERE side = 'SWITCH' AND here = 1 AND there > 1 GROUP BY s.utr, s.record_id, s.amount_minor
"""

NEAR_MISSES = f"""{_SIDES_CTE},
gaps AS (
    SELECT s.record_id AS switch_record_id, b.record_id AS bank_id,
        b.settlement_date - s.settlement_date AS days, b.amount_minor - s.amount_minor AS money
    FROM s LEFT JOIN b
        ON b.outcome = 'MISSING_IN_SWITCH' AND b.counterparty[:16] = s.counterparty[:16]
    WHERE s.outcome = 'MISSING_IN_BANK')
SELECT switch_record_id,
    first(bank_id ORDER BY abs(days), bank_id) FILTER (money = 0 AND days NOTNULL)
        AS date_miss_record_id,
    first(days ORDER BY abs(days), bank_id) FILTER (money = 0) AS day_gap,
    first(bank_id ORDER BY abs(money), bank_id) FILTER (days = 0 AND money NOTNULL)
        AS amount_miss_record_id,
    first(money ORDER BY abs(money), bank_id) FILTER (days = 0) AS amount_gap_minor
FROM gaps GROUP BY ALL
"""

CANONICAL_PAIRS = f"""{RECONCILIATION_CTE},
spelled AS (
    SELECT *, upper(regexp_replace(utr, '[^0-9a-zA-Z]', '', 'g')) AS canonical_utr FROM residuals
    QUALIFY count(*) OVER (PARTITION BY side, canonical_utr) = 1)
SELECT s.record_id AS switch_record_id, b.record_id AS bank_record_id, canonical_utr,
    s.utr AS switch_utr, b.utr AS bank_utr,
    coalesce(s.amount_minor = b.amount_minor AND s.status = b.status
        AND s.settlement_date = b.settlement_date, false) AS values_agree
FROM spelled s JOIN spelled b USING (canonical_utr)
WHERE s.side = 'SWITCH' AND b.side = 'BANK' AND canonical_utr != ''
"""

TRUNCATED_PAIRS = f"""{_SIDES_CTE}
SELECT b.record_id AS bank_record_id, b.utr AS bank_utr, count(*) AS completions,
    if(completions = 1, min(s.record_id), NULL) AS switch_record_id,
    if(completions = 1, min(s.utr), NULL) AS switch_utr,
    if(completions = 1, coalesce(bool_or(s.amount_minor = b.amount_minor), false), NULL)
        AS same_amount
FROM b JOIN s ON s.utr[:10] = b.utr[:10] AND s.utr ^@ b.utr
WHERE length(b.utr) >= 10 GROUP BY b.record_id, b.utr
"""

# DuckDB's edit distance counts bytes, so first map each pair's code points to single bytes.
TYPO_PAIRS = f"""{_SIDES_CTE},
couples AS (
    SELECT s.record_id AS switch_record_id, b.record_id AS bank_record_id,
        s.utr AS switch_utr, b.utr AS bank_utr,
        coalesce(s.amount_minor = b.amount_minor, false) AS same_amount,
        if(strlen(s.utr || b.utr) = length(s.utr || b.utr), '',
            array_to_string(list_distinct(string_split(s.utr || b.utr, '')), '')) AS alphabet
    FROM s JOIN b ON abs(length(s.utr) - length(b.utr)) <= 2
    WHERE length(s.utr) >= 10 AND length(b.utr) >= 10),
codes AS (SELECT string_agg(chr(code::INT), '') AS bytes FROM range(1, 128) AS ascii (code))
SELECT switch_record_id, bank_record_id, switch_utr, bank_utr,
    CASE WHEN alphabet = '' THEN levenshtein(switch_utr, bank_utr) ELSE levenshtein(
        translate(switch_utr, alphabet, bytes), translate(bank_utr, alphabet, bytes)
    ) END AS edit_distance,
    same_amount
FROM couples, codes WHERE edit_distance <= 2
"""

NETTED_SETTLEMENTS = f"""{_SIDES_CTE},
payments AS (
    SELECT *, (sum(amount_minor) OVER payee_day)::BIGINT AS net_amount_minor,
        count(*) OVER payee_day AS netted_rows
    FROM s WHERE status = 'SETTLED' AND amount_minor NOTNULL
    WINDOW payee_day AS (PARTITION BY counterparty[:16], currency, settlement_date))
SELECT p.record_id AS switch_record_id, b.record_id AS bank_record_id, p.amount_minor,
    net_amount_minor, netted_rows
FROM payments p JOIN b
    ON b.status = 'SETTLED' AND b.amount_minor = net_amount_minor AND b.currency = p.currency
    AND b.counterparty[:16] = p.counterparty[:16] AND b.settlement_date = p.settlement_date
WHERE netted_rows > 1 QUALIFY count(*) OVER (PARTITION BY p.record_id) = 1
"""

AMBIGUITY_CLUSTERS = f"""
WITH RECURSIVE links AS (
    {RECONCILIATION_CTE} SELECT side, record_id, unnest(options) AS other FROM leftovers),
reached (origin, side, record_id) AS (
    SELECT record_id, side, record_id FROM links WHERE side = 'SWITCH'
    UNION
    SELECT origin, other.side, other.record_id FROM reached JOIN links USING (side, record_id)),
members AS (SELECT side, record_id, min(origin) AS case_id FROM reached GROUP BY ALL)
SELECT *, count(*) FILTER (side = 'SWITCH') OVER (PARTITION BY case_id) AS switch_records,
    count(*) FILTER (side = 'BANK') OVER (PARTITION BY case_id) AS bank_records
FROM members QUALIFY switch_records + bank_records > 2
"""

ALIAS_GROUPS = f"""
WITH RECURSIVE links AS ({RECONCILIATION_CTE}
    SELECT DISTINCT counterparty AS spelling, other.counterparty AS variant FROM paired
    WHERE amount_minor = other.amount_minor AND spelling != variant
        AND spelling != '' AND variant != ''),
reached (counterparty, spelling) AS (
    SELECT spelling, spelling FROM links
    UNION SELECT counterparty, variant FROM reached JOIN links USING (spelling)),
usage AS ({RECONCILIATION_CTE} SELECT counterparty AS spelling, count(*) AS n FROM records GROUP BY ALL)
SELECT counterparty, min(n) FILTER (spelling = counterparty) AS name_rows,
    first(spelling ORDER BY n DESC, spelling) AS main_name, count(*) AS group_names
FROM reached JOIN usage USING (spelling) GROUP BY counterparty
"""
