"""End-to-end reconciliation runs, from input files to matches, exceptions and summary metrics."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import union_all
from ledgermatch.operators import classify, summary
from ledgermatch.plans.jobs import current_run, run_job
from ledgermatch.queries import book
from ledgermatch.schema import SIDES
from ledgermatch.sources.workspace import new_work_folder


def run_reconciliation_job(spark: SparkSession, data_dir: str) -> str:
    """Run the reconciliation job on the ledgers in `data_dir` and return its output root."""
    output_root = new_work_folder(spark, "run")
    run_job(spark, output_root, book.AS_OF, input_folder=data_dir)
    return output_root


def union_outcomes(matches: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Union matches and exceptions into one DataFrame with an `outcome` column."""
    id_columns = ("switch_record_id", "bank_record_id", "txn_id")
    outcome_expr = "if(detected_class IS NULL, 'EXACT_MATCH', 'FUZZY_MATCH') AS outcome"
    return union_all(
        matches.selectExpr(*id_columns, outcome_expr),
        exceptions.selectExpr(
            *id_columns, "exception_class AS outcome", "severity", "aging_bucket"
        ),
    )


def _explode_class_counts(report: DataFrame) -> DataFrame:
    return report.selectExpr(
        "*", "explode_outer(per_class_counts) AS (detected_class, tally)"
    ).selectExpr(
        "detected_class",
        "coalesce(tally, 0) AS class_rows",
        "switch_rows",
        "bank_rows",
        "match_rows",
        "exception_rows",
        "match_rate",
        "file_level_alarm",
    )


def _get_inputs_and_outputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    result = book.build_reconciliation(spark, data_dir, store_matches=True)
    ledgers = (result.records.filter(f"side = '{side}'") for side in SIDES)
    return [*ledgers, result.matches(), result.exceptions()]


def reconcile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation and return its saved summary, with one row per detected class."""
    return _explode_class_counts(
        current_run(spark, run_reconciliation_job(spark, data_dir)).summary()
    )


def reconcile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation and return its saved exact and fuzzy matches with match reasons."""
    return current_run(spark, run_reconciliation_job(spark, data_dir)).matches()


def reconcile_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation and return its saved exceptions with class, severity and age."""
    return current_run(spark, run_reconciliation_job(spark, data_dir)).exceptions()


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches and exceptions in one DataFrame without publishing a run."""
    result = book.build_reconciliation(spark, data_dir, store_matches=True)
    return union_outcomes(result.matches(), result.exceptions())


def all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact and fuzzy matches without publishing a run."""
    return book.build_reconciliation(spark, data_dir, store_matches=True).matches()


def all_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exceptions from all passes, before severity and aging are added."""
    return classify.exception_rows(book.build_reconciliation(spark, data_dir).contested)


def exception_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exception with the severity of its class."""
    return classify.with_severity(all_exceptions(spark, data_dir))


def exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exception with its aging bucket as of the closing date."""
    return classify.with_aging(all_exceptions(spark, data_dir), book.AS_OF)


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ID and class of each match or exception that reports a defect."""
    return book.build_reconciliation(spark, data_dir).detections()


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count output rows per defect class, ordered by class."""
    return summary.class_counts(detections(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switch, bank, match and exception row counts."""
    return summary.row_counts(*_get_inputs_and_outputs(spark, data_dir))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of all switch rows that are matched."""
    return summary.with_match_rate(
        book.build_reconciliation(spark, data_dir).match_counts()
    )


def empty_bank_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank row count, with a file-level alarm if the bank input is empty."""
    counts = book.records(spark, data_dir).selectExpr(
        "count_if(side = 'BANK') AS bank_rows"
    )
    return summary.with_empty_bank_alarm(counts)


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same summary as `reconcile_run` without publishing a run."""
    return _explode_class_counts(
        summary.summarize(*_get_inputs_and_outputs(spark, data_dir))
    )
