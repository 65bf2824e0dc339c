"""Validate manual review decisions on record pairs and convert them to matches."""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup, with_group_totals
from ledgermatch.functions.expressions import aggregate, union_all
from ledgermatch.operators.corrections import RECORD_KEY
from ledgermatch.schema import MATCH_SCHEMA
from ledgermatch.sources.workspace import materialize

MANUAL_REASON = "MANUAL_DECISION"

_PAIR_KEY = ("switch_record_id", "bank_record_id")
_DECISION_COLUMNS = (*_PAIR_KEY, "decision_id", "reviewer")
_UNPIVOT_SIDES_EXPR = """stack(2,
    'SWITCH', switch_record_id, bank_record_id,
    'BANK', bank_record_id, switch_record_id) AS (side, record_id, partner_id)"""


def get_active_links(decisions: DataFrame) -> DataFrame:
    """Return the record pairs whose latest verdict is SAME."""
    latest_expr = "max(struct(decided_at, decision_id, verdict, reviewer)) AS latest"
    latest = aggregate(decisions, _PAIR_KEY, latest_expr).selectExpr(
        *_PAIR_KEY, "latest.*"
    )
    return latest.filter("verdict = 'SAME'").selectExpr(*_DECISION_COLUMNS)


def evaluate_decisions(
    decisions: DataFrame, records: DataFrame, matches: DataFrame
) -> DataFrame:
    """Assign an `outcome` to each active link, given the automatic `matches`.

    UNKNOWN_RECORD, CONFIRMED and ALREADY_MATCHED links are no-ops. The remaining links are
    CONTESTED if they share a record and APPLIED otherwise, so no record is matched twice.
    """
    link_sides = materialize(get_active_links(decisions)).selectExpr(
        "*", _UNPIVOT_SIDES_EXPR
    )
    known_records = union_all(
        records.selectExpr(*RECORD_KEY), matches.selectExpr(_UNPIVOT_SIDES_EXPR)
    )
    match_status = aggregate(
        join_lookup(
            known_records, link_sides.selectExpr(*RECORD_KEY).distinct(), RECORD_KEY
        ),
        RECORD_KEY,
        "true AS is_known",
        "max(partner_id) AS matched_id",
    )
    checked_links = aggregate(
        join_lookup(link_sides, match_status, RECORD_KEY, "left"),
        _DECISION_COLUMNS,
        """CASE
            WHEN count(is_known) < 2 THEN 'UNKNOWN_RECORD'
            WHEN bool_or(matched_id = partner_id) THEN 'CONFIRMED'
            WHEN count(matched_id) > 0 THEN 'ALREADY_MATCHED' END AS refusal""",
    )
    link_counts = with_group_totals(
        materialize(checked_links).selectExpr("*", _UNPIVOT_SIDES_EXPR),
        RECORD_KEY,
        "count_if(refusal IS NULL) AS open_claims",
        identity="decision_id",
    )
    outcome_expr = (
        "coalesce(refusal, if(max(open_claims) > 1, 'CONTESTED', 'APPLIED')) AS outcome"
    )
    return aggregate(link_counts, [*_DECISION_COLUMNS, "refusal"], outcome_expr).drop(
        "refusal"
    )


def build_manual_matches(
    evaluated_links: DataFrame, switch: DataFrame, bank: DataFrame
) -> DataFrame:
    """Convert APPLIED links to match rows, recording the decision ID in the audit reason."""
    side_cols = ("record_id", "txn_id", "utr", "settlement_date")
    return (
        evaluated_links.filter("outcome = 'APPLIED'")
        .join(
            switch.selectExpr("*", *(f"{name} AS switch_{name}" for name in side_cols)),
            "switch_record_id",
        )
        .join(
            bank.selectExpr(*(f"{name} AS bank_{name}" for name in side_cols)),
            "bank_record_id",
        )
        .selectExpr(
            "*",
            f"concat('{MANUAL_REASON} ', decision_id) AS match_reason",
            "cast(NULL AS string) AS detected_class",
        )
        .selectExpr(*MATCH_SCHEMA)
    )
