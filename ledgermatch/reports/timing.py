"""Timing differences between switch and bank. All window functions run over daily aggregates."""

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    array_literal,
    over_clause,
    union_all,
)
from ledgermatch.functions.rules import payee_prefix, side_totals
from ledgermatch.schema import SIDES

AGED_AFTER_DAYS = 8
LAG_PERCENTILES = (50, 95, 99)


def compute_running_gap(records: DataFrame) -> DataFrame:
    """Compute the daily and cumulative settled gap (switch minus bank) per payee and currency."""
    settled = records.filter("status = 'SETTLED'").dropna(
        subset=["counterparty", "currency", "amount_minor", "settlement_date"]
    )
    daily_totals = aggregate(
        settled,
        [f"{payee_prefix()} AS payee", "currency", "settlement_date"],
        *side_totals(),
    )
    gap_expr = "switch_amount_minor - bank_amount_minor"
    return daily_totals.selectExpr(
        "* EXCEPT (switch_rows, bank_rows)",
        f"{gap_expr} AS gap_minor",
        f"sum({gap_expr}) {over_clause(['payee', 'currency'], 'settlement_date')} AS running_gap_minor",
    )


def compute_unpaired_backlog(records: DataFrame) -> DataFrame:
    """Count opened, cleared, outstanding and aged references per arrival date and missing side."""
    first_arrivals = aggregate(
        records.filter("utr IS NOT NULL"),
        ["utr"],
        "min(date(received_at)) FILTER (WHERE side = 'SWITCH') AS switch_day",
        "min(date(received_at)) FILTER (WHERE side = 'BANK') AS bank_day",
    )
    unpaired_intervals = aggregate(
        first_arrivals.filter("NOT switch_day <=> bank_day"),
        [
            "if(bank_day IS NULL OR switch_day < bank_day, 'BANK', 'SWITCH') AS waiting_for",
            "least(switch_day, bank_day) AS began",
            "if(switch_day <> bank_day, greatest(switch_day, bank_day), NULL) AS ended",
        ],
        "count(*) AS n",
    )
    aged_date = f"date_add(began, {AGED_AFTER_DAYS})"
    aged_count = f"if(ended IS NULL OR ended > {aged_date}, n, 0)"
    backlog_deltas = unpaired_intervals.selectExpr(
        "waiting_for",
        f"""stack(3,
            began, n, 0L, 0L,
            {aged_date}, 0L, 0L, {aged_count},
            ended, 0L, n, -{aged_count}) AS (arrival_date, opened, cleared, aged)""",
    ).filter("arrival_date IS NOT NULL")
    date_side_grid = (
        records.selectExpr("date(received_at) AS arrival_date")
        .distinct()
        .selectExpr(
            "*",
            f"explode({array_literal(SIDES)}) AS waiting_for",
            "true AS has_arrivals",
        )
    )
    daily_totals = aggregate(
        union_all(backlog_deltas, date_side_grid),
        ["arrival_date", "waiting_for"],
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("opened", "cleared", "aged")
        ),
        "bool_or(has_arrivals) AS has_arrivals",
    )
    running_window = over_clause(["waiting_for"], "arrival_date")
    return (
        daily_totals.selectExpr(
            "*",
            f"sum(opened - cleared) {running_window} AS backlog",
            f"sum(aged) {running_window} AS aged_backlog",
        )
        .filter("has_arrivals")
        .drop("aged", "has_arrivals")
    )


def compute_lag_profile(pairs: DataFrame) -> DataFrame:
    """Summarize bank settlement lag in days by currency and hour, with exact percentiles."""
    group_columns = ["currency", "txn_hour"]
    lags = pairs.selectExpr(
        "switch_currency AS currency",
        "bigint(hour(switch_txn_time)) AS txn_hour",
        "bigint(datediff(bank_settlement_date, switch_settlement_date)) AS lag",
    ).filter("txn_hour IS NOT NULL AND lag IS NOT NULL")
    histogram = aggregate(lags, [*group_columns, "lag"], "count(*) AS n").selectExpr(
        "*",
        f"sum(n) {over_clause(group_columns, 'lag')} AS at_most",
        f"sum(n) {over_clause(group_columns)} AS total",
    )
    return aggregate(
        histogram,
        group_columns,
        "sum(n) AS pairs",
        "sum(if(lag < 0, n, 0)) AS early_pairs",
        "sum(if(lag > 0, n, 0)) AS late_pairs",
        "sum(if(lag > 0, n, 0)) / sum(n) AS late_share",
        *(
            f"min(lag) FILTER (WHERE 100 * at_most >= {percentile} * total) AS p{percentile}_lag_days"
            for percentile in LAG_PERCENTILES
        ),
    )
