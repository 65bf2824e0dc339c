"""Record-level handling of duplicate references: quarantine, root causes and recovery.

Every function takes the records of both ledgers, as returned by `union_ledgers`.
"""

from pyspark.sql import DataFrame

from ledgermatch.distributed.ordered import with_row_number
from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import aggregate, over_clause
from ledgermatch.functions.rules import SIDE_COUNT_EXPRS, payee_prefix
from ledgermatch.operators.exact import REFERENCE_HASH, REFERENCE_KEY

_IS_DUPLICATE = "switch_rows > 1 OR bank_rows > 1"


def _reference_counts(records: DataFrame) -> DataFrame:
    return aggregate(records, [REFERENCE_HASH, "utr"], *SIDE_COUNT_EXPRS)


def join_reference_attributes(
    records: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join records to a lookup table that has at most one row per reference."""
    keyed = records.selectExpr("*", REFERENCE_HASH)
    return join_lookup(keyed, attributes, REFERENCE_KEY, how).drop("reference_hash")


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return each distinct `utr` duplicated on either side. Duplicate nulls yield a single null."""
    return _reference_counts(records).filter(_IS_DUPLICATE).selectExpr("utr").distinct()


def summarize_duplicates(records: DataFrame) -> DataFrame:
    """Return the row count (`copies`) and minimum ids and date per side and duplicate reference.

    The three minimums are computed independently, so they may come from different rows.
    """
    min_exprs = (
        f"min({name}) AS {name}" for name in ("txn_id", "record_id", "settlement_date")
    )
    groups = aggregate(
        records, [REFERENCE_HASH, "side", "utr"], "count(*) AS copies", *min_exprs
    )
    return groups.filter("copies > 1").drop("reference_hash")


def flag_duplicates(records: DataFrame) -> DataFrame:
    """Add the row counts of each record's reference on its own side and on the other side.

    Nearly all references occur once on each side, so only the others are joined back.
    """
    irregular_counts = _reference_counts(records).filter(
        "switch_rows <> 1 OR bank_rows <> 1"
    )
    return join_reference_attributes(records, irregular_counts, "left").selectExpr(
        *records.columns,
        "coalesce(if(side = 'SWITCH', switch_rows, bank_rows), 1) AS utr_count",
        "coalesce(if(side = 'SWITCH', bank_rows, switch_rows), 1) AS other_side_count",
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Return the records excluded from matching, with a `reason` column.

    A reference duplicated on one side is quarantined on both, because there is no way to determine
    which duplicate the single row on the other side belongs to.
    """
    duplicate_counts = _reference_counts(records).filter(_IS_DUPLICATE)
    return join_reference_attributes(records, duplicate_counts).selectExpr(
        *records.columns,
        """CASE
            WHEN utr IS NULL THEN 'NULL_UTR'
            WHEN if(side = 'SWITCH', switch_rows, bank_rows) > 1 THEN 'REPEATED_HERE'
            ELSE 'REPEATED_OPPOSITE' END AS reason""",
    )


def exclude_duplicates(records: DataFrame) -> DataFrame:
    """Return the records eligible for matching: the complement of `quarantine`."""
    duplicate_counts = _reference_counts(records).filter(_IS_DUPLICATE)
    return join_reference_attributes(records, duplicate_counts, "left_anti")


def classify_duplicate_causes(records: DataFrame) -> DataFrame:
    """Classify each side's duplicate references as RETRY, REUSED_REFERENCE or AMOUNTS_VARY."""
    postings = records.filter("utr IS NOT NULL").selectExpr(
        "side",
        "record_id",
        "utr",
        "counterparty",
        "amount_minor",
        "currency",
        "received_at",
    )
    payee_stats = aggregate(
        quarantine(postings),
        ["utr", "side", f"{payee_prefix()} AS payee"],
        "count(*) AS copies",
        "min(struct(amount_minor, currency)) AS lowest",
        "max(struct(amount_minor, currency)) AS highest",
        "min(received_at) AS first_received_at",
        "max(received_at) AS last_received_at",
    )
    reference_stats = aggregate(
        payee_stats,
        ["utr", "side"],
        "sum(copies) AS copies",
        "count(*) AS payees",
        """CASE
            WHEN count(*) > 1 THEN 'REUSED_REFERENCE'
            WHEN min(lowest) = max(highest) THEN 'RETRY'
            ELSE 'AMOUNTS_VARY' END AS cause""",
        "min(lowest).amount_minor AS amount_minor",
        "min(first_received_at) AS first_received_at",
        "max(last_received_at) AS last_received_at",
    )
    return reference_stats.filter("copies > 1").selectExpr(
        "side",
        "utr",
        "copies",
        "payees",
        "cause",
        "if(cause = 'RETRY', (copies - 1) * amount_minor, NULL) AS excess_amount_minor",
        "first_received_at",
        "last_received_at",
    )


def pair_duplicates(records: DataFrame) -> DataFrame:
    """Pair the n-th switch duplicate of a payment with its n-th bank duplicate, in arrival order.

    Duplicates are matched on reference, amount, status and date. Surplus rows, and rows with a null
    in any of these columns, remain unpaired.
    """
    payment_key = ("utr", "amount_minor", "status", "settlement_date")
    order_by = ("received_at", "record_id")
    quarantined = quarantine(
        records.filter("utr IS NOT NULL").selectExpr("side", *payment_key, *order_by)
    )
    numbered = with_row_number(
        quarantined.drop("reason"), [*payment_key, "side"], order_by, "place"
    )
    pair_window = over_clause([*payment_key, "place"])
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in payment_key)
    partner_id_expr = f"""if(side = 'SWITCH',
        max(if(side = 'BANK', record_id, NULL)) {pair_window},
        max(if(side = 'SWITCH', record_id, NULL)) {pair_window})"""
    return numbered.selectExpr(
        "side",
        "record_id",
        "utr",
        f"if({has_complete_key}, place, NULL) AS copy_no",
        f"if({has_complete_key}, {partner_id_expr}, NULL) AS partner_record_id",
    )


def classify_split_settlements(records: DataFrame) -> DataFrame:
    """Check whether each reference with one switch row and several bank rows is a split settlement."""
    switch_filter = "FILTER (WHERE side = 'SWITCH')"
    bank_filter = "FILTER (WHERE side = 'BANK')"
    reference_stats = aggregate(
        records.filter("utr IS NOT NULL"),
        [REFERENCE_HASH, "utr"],
        f"count(*) {switch_filter} AS switch_rows",
        f"min(record_id) {switch_filter} AS switch_record_id",
        f"min(amount_minor) {switch_filter} AS switch_amount_minor",
        f"count(*) {bank_filter} AS bank_rows",
        f"coalesce(sum(amount_minor) {bank_filter}, 0) AS bank_amount_minor",
        f"max(settlement_date) {bank_filter} AS last_settlement_date",
        "bool_or(amount_minor IS NULL) AS has_unknown_amount",
        "min(amount_minor) = max(amount_minor) AS amounts_are_equal",
    )
    return reference_stats.filter("switch_rows = 1 AND bank_rows > 1").selectExpr(
        "* EXCEPT (reference_hash, switch_rows, has_unknown_amount, amounts_are_equal)",
        """CASE
            WHEN has_unknown_amount THEN 'UNKNOWN'
            WHEN bank_amount_minor = switch_amount_minor THEN 'SPLIT'
            WHEN amounts_are_equal THEN 'REPEATED'
            WHEN bank_amount_minor < switch_amount_minor THEN 'SHORT'
            ELSE 'OVER' END AS verdict""",
    )
