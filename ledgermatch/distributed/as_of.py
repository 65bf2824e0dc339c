"""As-of joins against effective-dated schedules, such as rates or fees."""

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate, over_clause, union_all


def join_as_of(
    daily_df: DataFrame, schedule_df: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Add the latest schedule `entry` for the same key on or before each row's date, or null.

    `schedule_df` has the columns `key_col`, `date_col` and `entry`; ties on a date resolve to the
    maximum entry. Aggregate `daily_df` by key and date first, so that each window partition holds
    only a few rows per calendar day regardless of payment volume and no broadcast is needed.
    """
    valid_schedule_df = schedule_df.filter(
        f"{key_col} IS NOT NULL AND {date_col} IS NOT NULL"
    )
    timeline_df = union_all(
        aggregate(
            valid_schedule_df, [key_col, date_col], "max(entry) AS entry"
        ).selectExpr("*", "false AS is_lookup"),
        daily_df.selectExpr("*", "true AS is_lookup"),
    )
    window = over_clause(
        [key_col], f"{date_col}, is_lookup", "ROWS UNBOUNDED PRECEDING"
    )
    return (
        timeline_df.selectExpr(
            *daily_df.columns, "is_lookup", f"last(entry, true) {window} AS entry"
        )
        .filter("is_lookup")
        .drop("is_lookup")
    )
