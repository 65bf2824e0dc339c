"""Exact matching pass: aggregate both ledgers into one row per reference.

A single aggregation detects duplicate references, pairs the unique ones and isolates unmatched rows,
so each ledger is shuffled once and no join is needed. Partial aggregation mitigates skew from hot
keys. The same aggregation runs on a stream, and summaries of separate loads can be merged.

The result is a DataFrame of items. Each item holds a reference's `outcome` and its two records, in
columns prefixed `switch_` and `bank_`. `scope` lists extra grouping columns that partition the rows
into independent reconciliations.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate, is_in, over_clause
from ledgermatch.functions.rules import pair_outcome
from ledgermatch.schema import BANK, LEDGER_SCHEMA, MISSING_CLASSES, SWITCH

# The ledger columns that matching reads or reports.
MATCHING_COLUMNS = (
    "record_id",
    "txn_id",
    "utr",
    "amount_minor",
    "status",
    "counterparty",
    "settlement_date",
)

# Null references count as duplicates within a side but must never match across sides, so they are
# hashed by side. The hash comes first in the key because references share long prefixes, which
# makes them slow to sort.
REFERENCE_KEY = ("reference_hash", "utr")
REFERENCE_HASH = "xxhash64(coalesce(utr, side)) AS reference_hash"

IS_EXACT_MATCH = "outcome = 'EXACT_MATCH'"
IS_RESIDUAL = is_in("outcome", (*MISSING_CLASSES, "FUZZY_MATCH", "AMBIGUOUS"))

# A null record id in an item means that side has no record, so input rows must have an id.
_REQUIRED_ID = (
    "coalesce(record_id, raise_error('a ledger row has no record_id')) AS record_id"
)


def union_ledgers(
    switch: DataFrame, bank: DataFrame, columns: Iterable[str] = LEDGER_SCHEMA
) -> DataFrame:
    """Union both ledgers, adding a `side` column that identifies each record's source."""
    # Spark preserves bucketing by reference through the union only if the column is re-aliased.
    columns = ["utr AS utr" if name == "utr" else name for name in columns]
    return switch.selectExpr(f"'{SWITCH}' AS side", *columns).union(
        bank.selectExpr(f"'{BANK}' AS side", *columns)
    )


def summarize_references(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate records into one mergeable summary per reference.

    For each side, the summary holds the row count, the minimum `txn_id` and `settlement_date`, and a
    `first` struct with the other columns of the row with the lowest `record_id`. For a single row
    these are its own values; for duplicates they are the values reported in the exception.
    """
    excluded = ("side", "utr", "record_id", "txn_id", "settlement_date", *scope)
    struct_fields = ", ".join(
        [_REQUIRED_ID, *(name for name in records.columns if name not in excluded)]
    )
    agg_exprs = []
    for side, side_condition in (("switch", "is_switch"), ("bank", "NOT is_switch")):
        agg_exprs.append(f"count_if({side_condition}) AS {side}_rows")
        agg_exprs += [
            f"min({name}) FILTER (WHERE {side_condition}) AS {side}_{name}"
            for name in ("first", "txn_id", "settlement_date")
        ]
    keyed = records.selectExpr(
        "*",
        REFERENCE_HASH,
        f"side = '{SWITCH}' AS is_switch",
        f"struct({struct_fields}) AS first",
    )
    return aggregate(keyed, [*REFERENCE_KEY, *scope], *agg_exprs)


def _merge_exprs(summaries: DataFrame, window: str = "") -> list[str]:
    return [
        f"{'sum' if name.endswith('_rows') else 'min'}({name}) {window} AS {name}"
        for name in summaries.columns
        if name.startswith(("switch_", "bank_"))
    ]


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one summary per reference."""
    return aggregate(summaries, REFERENCE_KEY, *_merge_exprs(summaries))


def running_summaries(summaries: DataFrame, period_col: str) -> DataFrame:
    """Return a cumulative summary per reference and period, valid until `next_period`, if any."""
    window = over_clause(REFERENCE_KEY, period_col, "ROWS UNBOUNDED PRECEDING")
    next_period = (
        f"lead({period_col}) {over_clause(REFERENCE_KEY, period_col)} AS next_period"
    )
    return summaries.selectExpr(
        *REFERENCE_KEY, period_col, next_period, *_merge_exprs(summaries, window)
    )


def classify_references(summaries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert reference summaries into items with an `outcome`.

    The outcome is DUPLICATE, the result of comparing a pair, or a missing class if the reference has
    only one row. Missing classes are provisional until the fuzzy pass runs. A DUPLICATE item has
    record columns populated only for the sides that contain duplicates.
    """
    struct_fields = summaries.schema["switch_first"].dataType.names
    flatten_exprs, record_exprs = [], []
    for side, other_side in (("switch", "bank"), ("bank", "switch")):
        flatten_exprs.append(f"utr AS {side}_utr")
        flatten_exprs += [
            f"{side}_first.{name} AS {side}_{name}" for name in struct_fields
        ]
        include_side = f"{side}_rows > 1 OR ({side}_rows = 1 AND {other_side}_rows < 2)"
        record_exprs += [
            f"if({include_side}, {side}_{name}, NULL) AS {side}_{name}"
            for name in ("utr", *struct_fields, "txn_id", "settlement_date")
        ]
    return summaries.selectExpr("*", *flatten_exprs).selectExpr(
        *scope,
        *REFERENCE_KEY,
        "switch_rows",
        "bank_rows",
        f"""CASE
            WHEN switch_rows > 1 OR bank_rows > 1 THEN 'DUPLICATE'
            WHEN bank_rows = 0 THEN 'MISSING_IN_BANK'
            WHEN switch_rows = 0 THEN 'MISSING_IN_SWITCH'
            ELSE {pair_outcome("switch_", "bank_")} END AS outcome""",
        *record_exprs,
    )


def exact_pass(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one item per reference in the output of `union_ledgers`; see `classify_references`."""
    return classify_references(summarize_references(records, scope), scope)


def exact_pairs(items: DataFrame) -> DataFrame:
    """Return the items whose reference occurs once on each side, whether or not the values match."""
    return items.filter("switch_rows = 1 AND bank_rows = 1")


def residuals(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract records whose reference occurs only once, as ledger rows with a `side` column."""
    columns = (
        name.removeprefix("bank_") for name in items.columns if name.startswith("bank_")
    )
    own_side_expr = "if(switch_record_id IS NOT NULL, {}, {}) AS {}".format
    return items.filter(IS_RESIDUAL).selectExpr(
        *keep,
        own_side_expr(f"'{SWITCH}'", f"'{BANK}'", "side"),
        *(
            own_side_expr(f"switch_{name}", f"bank_{name}", name)
            for name in columns
            if name != "rows"
        ),
    )


def find_residuals(records: DataFrame) -> DataFrame:
    """Find residuals directly from the records, avoiding the cost of classifying pairs."""
    struct_fields = ", ".join(name for name in records.columns if name != "utr")
    keyed = records.selectExpr(
        REFERENCE_HASH, "utr", f"struct({struct_fields}) AS record"
    )
    references = aggregate(
        keyed, REFERENCE_KEY, "count(*) AS holders", "min(record) AS record"
    )
    return (
        references.filter("holders = 1")
        .select("utr", "record.*")
        .selectExpr(*records.columns)
    )
