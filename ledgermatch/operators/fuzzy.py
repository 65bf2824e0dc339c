"""Fuzzy matching pass: match residuals whose reference was corrupted.

Two residuals from opposite sides are candidates when they share a blocking key (amount and payee)
and their dates are within tolerance. Candidate pairs grow quadratically for a fixed-price payee, so
they are never enumerated. Instead, residuals are aggregated into cells, one per amount, payee and
day. Rows on the same side of a cell have the same candidates, which are counted with a range window
over neighbouring days. The window frame holds at most one row per calendar day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import COLLECT_SALTS_EXPR, join_salted, with_salt
from ledgermatch.functions.expressions import aggregate, over_clause
from ledgermatch.functions.rules import (
    PAYEE_PREFIX_LENGTH,
    SIDE_COUNT_EXPRS,
    payee_prefix,
)
from ledgermatch.operators.exact import REFERENCE_HASH

BLOCK_KEY = ("amount_minor", "payee")
CELL_KEY = (*BLOCK_KEY, "day")
HAS_CELL_KEY = "amount_minor IS NOT NULL AND payee IS NOT NULL AND day IS NOT NULL"


@dataclass(frozen=True)
class FuzzyRule:
    """Fuzzy matching tolerances: the maximum date difference and the payee prefix length to compare."""

    max_days: int = 1
    prefix_length: int = PAYEE_PREFIX_LENGTH

    def __post_init__(self):
        if self.max_days < 0 or self.prefix_length < 1:
            raise ValueError("max_days must be at least 0 and prefix_length at least 1")


DEFAULT_RULE = FuzzyRule()


def with_cell_key(df: DataFrame, rule: FuzzyRule = DEFAULT_RULE) -> DataFrame:
    """Add `payee` and `day`, which together with the amount form the cell key."""
    return df.selectExpr(
        "*",
        f"{payee_prefix(length=rule.prefix_length)} AS payee",
        "unix_date(settlement_date) AS day",
    )


def date_range_window(max_days: int, scope: Sequence[str] = ()) -> str:
    """Build an OVER clause covering cells in the same block within `max_days` of the current cell."""
    frame = f"RANGE BETWEEN {max_days:d} PRECEDING AND {max_days:d} FOLLOWING"
    return over_clause([*scope, *BLOCK_KEY], "day", frame)


def aggregate_cells(
    df: DataFrame, *agg_exprs: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cell, with `switch_rows`, `bank_rows` and any additional aggregates."""
    return aggregate(
        df.filter(HAS_CELL_KEY), [*CELL_KEY, *scope], *SIDE_COUNT_EXPRS, *agg_exprs
    )


def with_candidate_counts(
    cells: DataFrame, max_days: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Add candidate counts and one-to-one match flags to each cell.

    `switch_candidates` is the candidate count of each switch row in the cell. `switch_is_matched` is
    true if that row and a bank row are each other's only candidate, which holds exactly when its
    candidates' own candidate counts sum to one. The `bank_` columns are symmetric.
    """
    window = date_range_window(max_days, scope)
    return cells.selectExpr(
        "*",
        f"sum(bank_rows) {window} AS switch_candidates",
        f"sum(switch_rows) {window} AS bank_candidates",
    ).selectExpr(
        "*",
        f"sum(bank_rows * least(bank_candidates, 2)) {window} = 1 AS switch_is_matched",
        f"sum(switch_rows * least(switch_candidates, 2)) {window} = 1 AS bank_is_matched",
    )


def own_side_column(name: str) -> str:
    """Build an expression that selects `switch_<name>` or `bank_<name>` based on the row's side."""
    return f"if(side = 'SWITCH', switch_{name}, bank_{name})"


def fuzzy_pass(
    residuals: DataFrame, rule: FuzzyRule = DEFAULT_RULE, scope: Sequence[str] = ()
) -> DataFrame:
    """Classify each residual as FUZZY_MATCH, AMBIGUOUS, MISSING_IN_BANK or MISSING_IN_SWITCH.

    Rows match only if they are each other's only candidate; date distance is never a tie-breaker.
    Adds `outcome`, `candidates`, `same_day_candidates` and, for a match, `partner_record_id`. A
    switch row also gets `best`: its top candidate record, by date distance and then lowest id.
    """
    excluded = {"side", "record_id", *scope}
    struct_fields = ", ".join(
        ["record_id", *(name for name in residuals.columns if name not in excluded)]
    )
    salted = with_salt(with_cell_key(residuals, rule), "record_id")
    cells = aggregate_cells(
        salted,
        "min(record_id) FILTER (WHERE side = 'SWITCH') AS first_switch_id",
        f"min(struct({struct_fields})) FILTER (WHERE side = 'BANK') AS first_bank",
        COLLECT_SALTS_EXPR,
        scope=scope,
    )
    window = date_range_window(rule.max_days, scope)
    by_distance = (
        "r -> struct(abs(unix_date(r.settlement_date) - day) AS distance, r AS record)"
    )
    candidate_cells = (
        with_candidate_counts(cells, rule.max_days, scope)
        .selectExpr(
            "*",
            f"min(first_switch_id) {window} AS suitor_id",
            f"collect_list(first_bank) {window} AS options",
        )
        .filter("switch_candidates > 0 AND bank_candidates > 0")
        .selectExpr("*", f"array_min(transform(options, {by_distance})).record AS best")
    )
    partner_id_expr = "if(side = 'SWITCH', best.record_id, suitor_id)"
    return join_salted(salted, candidate_cells, [*CELL_KEY, *scope], "left").selectExpr(
        *residuals.columns,
        f"""CASE
            WHEN {own_side_column("is_matched")} THEN 'FUZZY_MATCH'
            WHEN {own_side_column("candidates")} > 0 THEN 'AMBIGUOUS'
            WHEN side = 'SWITCH' THEN 'MISSING_IN_BANK'
            ELSE 'MISSING_IN_SWITCH' END AS outcome""",
        f"coalesce({own_side_column('candidates')}, 0) AS candidates",
        "coalesce(if(side = 'SWITCH', bank_rows, switch_rows), 0) AS same_day_candidates",
        f"if({own_side_column('is_matched')}, {partner_id_expr}, NULL) AS partner_record_id",
        "if(side = 'SWITCH', best, NULL) AS best",
    )


def to_fuzzy_items(fuzzy_results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert `fuzzy_pass` output to items, using a switch row's best candidate as its bank record."""
    columns = fuzzy_results.schema["best"].dataType.names
    return fuzzy_results.selectExpr(
        *scope,
        REFERENCE_HASH,
        "utr",
        "if(side = 'SWITCH', 1L, 0L) AS switch_rows",
        "if(side = 'BANK', 1L, 0L) AS bank_rows",
        "outcome",
        *(f"if(side = 'SWITCH', {name}, NULL) AS switch_{name}" for name in columns),
        *(f"if(side = 'BANK', {name}, best.{name}) AS bank_{name}" for name in columns),
    )


def residuals_with_candidates(
    residuals: DataFrame, rule: FuzzyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the residuals that have a candidate. These are matched or ambiguous, never missing."""
    return (
        fuzzy_pass(residuals, rule)
        .filter("candidates > 0")
        .selectExpr(*residuals.columns)
    )


def residuals_without_candidates(
    residuals: DataFrame, rule: FuzzyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the residuals with no candidates, which neither pass can match."""
    return (
        fuzzy_pass(residuals, rule)
        .filter("candidates = 0")
        .selectExpr(*residuals.columns)
    )


def candidate_days(residuals: DataFrame, rule: FuzzyRule = DEFAULT_RULE) -> DataFrame:
    """Summarize all candidate pairs in linear size, as one row per switch residual and bank day.

    `bank_rows` counts the record's candidates on that day: all bank residuals with the same amount
    and payee. Days are ranked for review by date distance and then by lowest bank record id.
    """
    salted = with_salt(with_cell_key(residuals, rule), "record_id")
    first_bank_id_expr = "min(record_id) FILTER (WHERE side = 'BANK') AS first_id"
    bank_day_expr = "if(bank_rows > 0, struct(day, first_id, bank_rows), NULL)"
    by_distance = (
        "o -> struct(abs(o.day - day) AS distance, o.first_id AS first_id, o AS cell)"
    )
    cells = (
        aggregate_cells(salted, first_bank_id_expr, COLLECT_SALTS_EXPR)
        .selectExpr(
            "*",
            f"collect_list({bank_day_expr}) {date_range_window(rule.max_days)} AS offers",
        )
        .filter("switch_rows > 0 AND size(offers) > 0")
        .selectExpr(
            *CELL_KEY,
            "salts",
            f"sort_array(transform(offers, {by_distance})) AS ranked",
        )
    )
    return (
        join_salted(salted.filter("side = 'SWITCH'"), cells, CELL_KEY)
        .selectExpr("*", "posexplode(ranked) AS (place, offer)")
        .selectExpr(
            "record_id AS switch_record_id",
            "amount_minor",
            "payee",
            "settlement_date AS switch_settlement_date",
            "date_from_unix_date(offer.cell.day) AS bank_settlement_date",
            "bigint(offer.distance) AS date_distance",
            "offer.cell.bank_rows",
            "offer.first_id AS first_bank_record_id",
            "bigint(place + 1) AS day_rank",
        )
    )


def get_top_candidates(
    residuals: DataFrame, length: int = 3, rule: FuzzyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the top `length` candidates per switch residual, by date distance and then bank record id.

    Only the first `length` bank rows of a cell can qualify, and Spark applies that limit before the
    shuffle. The candidate counts still include all candidates.
    """
    salted = with_salt(with_cell_key(residuals, rule), "record_id")
    top_bank_records = aggregate(
        salted.filter(f"side = 'BANK' AND {HAS_CELL_KEY}")
        .selectExpr("*", f"row_number() {over_clause(CELL_KEY, 'record_id')} AS place")
        .filter(f"place <= {length:d}"),
        CELL_KEY,
        "collect_list(struct(record_id, txn_id, utr, settlement_date)) AS leaders",
    )
    to_candidate = "r -> struct(r AS bank, bank_candidates)"
    by_distance = """o -> struct(
        cast(abs(unix_date(o.bank.settlement_date) - day) AS bigint) AS date_distance,
        o.bank AS bank,
        o.bank_candidates AS bank_candidates)"""
    cells = aggregate_cells(salted, COLLECT_SALTS_EXPR).join(
        top_bank_records, list(CELL_KEY), "left"
    )
    top_candidates = (
        with_candidate_counts(cells, rule.max_days)
        .selectExpr("*", f"transform(leaders, {to_candidate}) AS own_offers")
        .selectExpr(
            "*",
            f"flatten(collect_list(own_offers) {date_range_window(rule.max_days)}) AS offers",
        )
        .filter("switch_rows > 0 AND switch_candidates > 0")
        .selectExpr(
            *CELL_KEY,
            "salts",
            "switch_candidates",
            f"slice(sort_array(transform(offers, {by_distance})), 1, {length:d}) AS shortlist",
        )
    )
    return (
        join_salted(salted.filter("side = 'SWITCH'"), top_candidates, CELL_KEY)
        .selectExpr("*", "posexplode(shortlist) AS (place, offer)")
        .selectExpr(
            "record_id AS switch_record_id",
            "offer.bank.record_id AS bank_record_id",
            "txn_id AS switch_txn_id",
            "offer.bank.txn_id AS bank_txn_id",
            "utr AS switch_utr",
            "offer.bank.utr AS bank_utr",
            "amount_minor",
            "status",
            "counterparty",
            "settlement_date AS switch_settlement_date",
            "offer.bank.settlement_date AS bank_settlement_date",
            "offer.date_distance",
            "cast(place + 1 AS bigint) AS candidate_rank",
            "switch_candidates",
            "offer.bank_candidates",
        )
    )
