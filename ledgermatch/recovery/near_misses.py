"""Find near misses: bank rows that fail a switch row's candidate rule on date or amount alone."""

from pyspark.sql import DataFrame

from ledgermatch.distributed.ordered import RunningAggregate, with_running_aggregates
from ledgermatch.functions.expressions import aggregate
from ledgermatch.operators.fuzzy import (
    DEFAULT_RULE,
    HAS_CELL_KEY,
    FuzzyRule,
    with_cell_key,
)


def find_near_misses(unmatched: DataFrame, rule: FuzzyRule = DEFAULT_RULE) -> DataFrame:
    """For each unmatched switch row, find the payee's nearest bank row by date and by amount.

    `unmatched` holds the residuals without a candidate, so no switch and bank rows match on both.
    Each search partitions by one value and sorts both sides by the other; the nearest neighbour is
    the preceding or following bank row. Ties are broken by lowest record id.
    """
    points = (
        with_cell_key(unmatched, rule)
        .filter(f"side = 'SWITCH' OR ({HAS_CELL_KEY})")
        .selectExpr(
            "side",
            "record_id",
            "payee",
            """stack(2,
                'date', amount_minor, bigint(day),
                'amount', bigint(day), amount_minor) AS (axis, fixed, position)""",
        )
    )

    def bank_row_expr(rank_expr: str) -> str:
        return (
            f"if(side = 'BANK', struct({rank_expr} AS rank, record_id, position), NULL)"
        )

    def near_miss_expr(neighbour_col: str) -> str:
        gap_expr = f"{neighbour_col}.position - position"
        fields = f"abs({gap_expr}) AS distance, {neighbour_col}.record_id AS record_id, {gap_expr} AS gap"
        return f"if({gap_expr} IS NULL, NULL, struct({fields}))"

    points_with_neighbours = with_running_aggregates(
        points,
        ["fixed", "payee", "axis"],
        ["position", "record_id"],
        RunningAggregate("below", "min", bank_row_expr("~position")),
        RunningAggregate("above", "min", bank_row_expr("position"), ahead=True),
    )
    nearest_expr = f"min(least({near_miss_expr('below')}, {near_miss_expr('above')}))"
    return aggregate(
        points_with_neighbours.filter("side = 'SWITCH'"),
        ["record_id"],
        f"{nearest_expr} FILTER (WHERE axis = 'date') AS by_date",
        f"{nearest_expr} FILTER (WHERE axis = 'amount') AS by_amount",
    ).selectExpr(
        "record_id AS switch_record_id",
        "by_date.record_id AS date_miss_record_id",
        "by_date.gap AS day_gap",
        "by_amount.record_id AS amount_miss_record_id",
        "by_amount.gap AS amount_gap_minor",
    )
