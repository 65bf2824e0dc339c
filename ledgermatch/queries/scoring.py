"""Score a reconciliation against the auditors' defect labels, step by step or end to end."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import union_all
from ledgermatch.operators import verification
from ledgermatch.plans import jobs
from ledgermatch.queries import book, runs
from ledgermatch.sources.ledgers import read_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "defect_manifest")


def explode_class_scores(report: DataFrame) -> DataFrame:
    """Explode a single-row verification report into one row per defect class."""
    return report.selectExpr(
        "*", "explode(per_class) AS (defect_class, scores)"
    ).selectExpr("defect_class", "scores.*", "total_false_positives", "passes")


def verify_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and verify a run, returning per-class precision and recall and its pass/fail status."""
    output_root = runs.run_reconciliation_job(spark, data_dir)
    jobs.verify_job(spark, output_root, label_folder=data_dir)
    return explode_class_scores(jobs.current_run(spark, output_root).verification())


def verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same scores as `verify_run` without saving a run, for rule tuning."""
    result = book.build_reconciliation(spark, data_dir)
    outputs = result.fuzzy_matches(), result.exceptions()
    return explode_class_scores(
        verification.verify(_read_labels(spark, data_dir), *outputs)
    )


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ID and class of each saved label, match and exception to verify."""
    run = jobs.current_run(spark, runs.run_reconciliation_job(spark, data_dir))
    labels, matches, exceptions = jobs.scan_results(run, label_folder=data_dir)
    detection_exprs = ("txn_id", "detected_class AS defect_class")
    return union_all(
        labels.selectExpr("'manifest' AS artifact", "txn_id", "defect_class"),
        matches.selectExpr("'matches' AS artifact", *detection_exprs),
        exceptions.selectExpr("'exceptions' AS artifact", *detection_exprs),
    )


def detection_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (transaction, class) pairs with `is_labelled` and `is_detected` flags."""
    return verification.detection_sets(
        _read_labels(spark, data_dir), runs.detections(spark, data_dir)
    )


def class_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labelled or detected classes that a report must cover."""
    return detection_sets(spark, data_dir).selectExpr("defect_class").distinct()


def verification_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true positives, false positives and misses by transaction to debug verification."""
    return verification.verdicts(
        _read_labels(spark, data_dir), runs.detections(spark, data_dir)
    )


def true_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections that have a matching label."""
    return (
        verification_details(spark, data_dir)
        .filter("verdict = 'TRUE_POSITIVE'")
        .drop("verdict")
    )


def false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections that have no matching label."""
    return (
        verification_details(spark, data_dir)
        .filter("verdict = 'FALSE_POSITIVE'")
        .drop("verdict")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels, detections, true positives and false positives per defect class."""
    return verification.confusion_counts(verification_details(spark, data_dir))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per defect class."""
    return verification.with_precision_recall(confusion_counts(spark, data_dir))


def verification_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row result that passes only with no false positives or false negatives."""
    return verification.verification_gate(confusion_counts(spark, data_dir))


def detection_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of labelled versus detected defect classes."""
    return verification.build_confusion_matrix(
        _read_labels(spark, data_dir), runs.detections(spark, data_dir)
    )
