"""Evaluate the defects detected by a reconciliation against ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    ordered_map,
    over_clause,
    union_all,
)

CLASS_SCORES_SCHEMA = {
    "expected": "bigint",
    "actual": "bigint",
    "true_positives": "bigint",
    "false_positives": "bigint",
    "recall": "double",
    "precision": "double",
}


def detections(matches: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return the `txn_id` and `defect_class` of every output row that reports a defect."""
    columns = ("txn_id", "detected_class AS defect_class")
    combined = matches.selectExpr(*columns).union(exceptions.selectExpr(*columns))
    return combined.filter("defect_class IS NOT NULL")


def detection_sets(
    labels: DataFrame, detected: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per payment and defect class, with `is_labelled` and `is_detected` flags.

    Labels and detections with a null `txn_id` never match each other and remain separate rows.
    """
    return aggregate(
        _union_labels_and_detections(labels, detected, scope),
        [
            *scope,
            "txn_id",
            "defect_class",
            "txn_id IS NULL AND is_label AS is_anonymous_label",
        ],
        "bool_or(is_label) AS is_labelled",
        "bool_or(NOT is_label) AS is_detected",
    ).drop("is_anonymous_label")


def _union_labels_and_detections(
    labels: DataFrame, detected: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    columns = [*scope, "txn_id", "defect_class"]
    return union_all(
        labels.selectExpr(*columns, "true AS is_label"),
        detected.selectExpr(*columns, "false AS is_label"),
    )


def verdicts(
    labels: DataFrame, detected: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Classify each (payment, defect class) pair as TRUE_POSITIVE, FALSE_POSITIVE or MISSED."""
    return detection_sets(labels, detected, scope).selectExpr(
        "* EXCEPT (is_labelled, is_detected)",
        """CASE
            WHEN NOT is_detected THEN 'MISSED'
            WHEN is_labelled THEN 'TRUE_POSITIVE'
            ELSE 'FALSE_POSITIVE' END AS verdict""",
    )


def confusion_counts(
    verdict_rows: DataFrame, keys: Sequence[str] = ("defect_class",)
) -> DataFrame:
    """Count labels, detections, and true and false positives in `verdicts` output, by `keys`."""
    return aggregate(
        verdict_rows,
        keys,
        "count_if(verdict <> 'FALSE_POSITIVE') AS expected",
        "count_if(verdict <> 'MISSED') AS actual",
        "count_if(verdict = 'TRUE_POSITIVE') AS true_positives",
        "count_if(verdict = 'FALSE_POSITIVE') AS false_positives",
    )


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add `recall` and `precision` columns to the output of `confusion_counts`.

    Recall is 1 when there are no labels. When there are no detections, precision is 0 if there are
    labels and 1 otherwise.
    """
    return counts.selectExpr(
        "*",
        "coalesce(try_divide(true_positives, expected), 1D) AS recall",
        "coalesce(try_divide(true_positives, actual), if(expected = 0, 1D, 0D)) AS precision",
    )


def verification_gate(scores: DataFrame, *measures: str) -> DataFrame:
    """Aggregate scores into one row. A run `passes` if it has no false negatives or positives."""
    return scores.selectExpr(
        *measures,
        "coalesce(sum(false_positives), 0) AS total_false_positives",
        "count_if(true_positives < expected OR false_positives > 0) = 0 AS passes",
    )


def verify(labels: DataFrame, matches: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return one row with the `per_class` scores, sorted by class, and the pass/fail result."""
    verdict_rows = verdicts(labels, detections(matches, exceptions))
    per_class = ordered_map("defect_class", f"struct({', '.join(CLASS_SCORES_SCHEMA)})")
    scores = with_precision_recall(confusion_counts(verdict_rows))
    return verification_gate(scores, f"{per_class} AS per_class")


def build_confusion_matrix(labels: DataFrame, detected: DataFrame) -> DataFrame:
    """Count payments by labelled and detected class, using NONE where either is missing."""

    def build_classes_expr(condition: str) -> str:
        class_set = f"collect_set(defect_class) FILTER (WHERE {condition})"
        return f"if(size({class_set}) = 0, array('NONE'), {class_set})"

    payments = aggregate(
        _union_labels_and_detections(labels, detected).filter("txn_id IS NOT NULL"),
        ["txn_id"],
        f"{build_classes_expr('is_label')} AS labelled",
        f"{build_classes_expr('NOT is_label')} AS detected",
    )
    class_pairs = payments.selectExpr(
        "explode(labelled) AS labelled_class", "detected"
    ).selectExpr("labelled_class", "posexplode(detected) AS (place, detected_class)")
    # The denominator uses only the first detected class, so each payment counts once per label.
    return aggregate(
        class_pairs,
        ["labelled_class", "detected_class"],
        "count(*) AS transactions",
        "count_if(place = 0) AS counted_here",
    ).selectExpr(
        "* EXCEPT (counted_here)",
        f"transactions / sum(counted_here) {over_clause(['labelled_class'])} AS share_of_label",
    )
