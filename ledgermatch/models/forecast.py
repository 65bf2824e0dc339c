"""Daily bank row count forecasts, used to detect incomplete files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    array_literal,
    literal,
    over_clause,
)

# Days below this fraction of their weekday's median row count are assumed to be missing a file
# and are excluded from training.
COMPLETE_DAY_SHARE = 0.5


def daily_volumes(bank: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count `actual_rows` per currency and day in the inclusive range, omitting empty days."""
    date_filter = (
        f"settlement_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    filtered = bank.filter(f"currency IS NOT NULL AND {date_filter}")
    return aggregate(
        filtered, ["currency", "settlement_date"], "count(*) AS actual_rows"
    )


def forecast_volumes(volumes: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Predict `forecast_rows` per currency from `start_date`, using earlier `daily_volumes`.

    Each weekday has its own level. A currency's levels share one relative growth rate, fitted by
    least squares within weekdays. Later volumes are not fitted, only reported as `actual_rows`.
    """
    is_past = f"settlement_date < {literal(start_date)}"
    history = volumes.filter(is_past)
    totals = aggregate(
        history, ["settlement_date"], "sum(actual_rows) AS total"
    ).selectExpr(
        "*", f"median(total) {over_clause(['weekday(settlement_date)'])} AS usual"
    )
    complete_days = totals.filter(f"total >= {COMPLETE_DAY_SHARE} * usual").collect()
    forecast_dates = [start_date + timedelta(days=offset) for offset in range(days)]
    calendar = array_literal(
        [*(row.settlement_date for row in complete_days), *forecast_dates]
    )
    series = (
        history.selectExpr("currency")
        .distinct()
        .selectExpr("currency", f"explode({calendar}) AS settlement_date")
        .join(volumes, ["currency", "settlement_date"], "left")
        .fillna({"actual_rows": 0})
        .selectExpr(
            "*",
            "unix_date(settlement_date) AS day",
            f"if({is_past}, actual_rows, NULL) AS volume",
        )
    )
    # Order the window frames so that floating-point sums are deterministic.
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    by_weekday = over_clause(
        ["currency", "weekday(settlement_date)"], "day", full_frame
    )
    by_currency = over_clause(["currency"], "day", full_frame)
    return (
        series.selectExpr(
            "*",
            f"avg(volume) {by_weekday} AS level",
            f"day - avg(if({is_past}, day, NULL)) {by_weekday} AS elapsed",
        )
        .selectExpr(
            "*",
            f"""coalesce(try_divide(
                sum(level * elapsed * (volume - level)) {by_currency},
                sum(if({is_past}, pow(level * elapsed, 2), NULL)) {by_currency}), 0) AS growth""",
            f"avg(volume) {by_currency} AS overall_level",
        )
        .filter(f"NOT {is_past}")
        .selectExpr(
            "currency",
            "settlement_date",
            "actual_rows",
            "greatest(coalesce(level * (1 + growth * elapsed), overall_level), 0) AS forecast_rows",
        )
    )
