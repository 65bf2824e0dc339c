"""Summary metrics for a reconciliation run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate, ordered_map, union_all

EMPTY_BANK_ALARM = "BANK_INPUT_EMPTY"

_ROW_SOURCES = ("switch", "bank", "match", "exception")


def row_counts(
    switch: DataFrame,
    bank: DataFrame,
    matches: DataFrame,
    exceptions: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows of both inputs and both outputs, optionally grouped `by` shared output columns."""
    tagged = union_all(
        switch.selectExpr("'switch' AS origin"),
        bank.selectExpr("'bank' AS origin"),
        matches.selectExpr("'match' AS origin", *by),
        exceptions.selectExpr("'exception' AS origin", *by),
    )
    count_exprs = (
        f"count_if(origin = '{source}') AS {source}_rows" for source in _ROW_SOURCES
    )
    return aggregate(tagged, by, *count_exprs)


def class_counts(detections: DataFrame) -> DataFrame:
    """Count detections per class, sorted by class. Classes with no detections are omitted."""
    counts = aggregate(
        detections, ["defect_class AS detected_class"], "count(*) AS class_rows"
    )
    return counts.orderBy("detected_class")


def with_match_rate(counts: DataFrame) -> DataFrame:
    """Add `match_rate`: matches divided by switch rows (including duplicates), or 0 if there are none."""
    return counts.selectExpr(
        "*", "coalesce(try_divide(match_rows, switch_rows), 0D) AS match_rate"
    )


def with_empty_bank_alarm(counts: DataFrame) -> DataFrame:
    """Add `file_level_alarm`, which is null unless the bank input is empty."""
    alarm_expr = f"if(bank_rows = 0, '{EMPTY_BANK_ALARM}', NULL) AS file_level_alarm"
    return counts.selectExpr("*", alarm_expr)


def summarize(
    switch: DataFrame, bank: DataFrame, matches: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Return one row with a run's row counts, detections per class, match rate and file-level alarm."""
    totals = row_counts(
        switch, bank, matches, exceptions, by=["detected_class"]
    ).selectExpr(
        *(
            f"coalesce(sum({source}_rows), 0) AS {source}_rows"
            for source in _ROW_SOURCES
        ),
        f"{ordered_map('detected_class', 'match_rows + exception_rows')} AS per_class_counts",
    )
    return with_empty_bank_alarm(with_match_rate(totals))
