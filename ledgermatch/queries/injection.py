"""Queries that validate the matching rules by injecting labelled defects into clean payments."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.distributed.ordered import with_row_number
from ledgermatch.functions.expressions import aggregate, literal, map_lookup
from ledgermatch.operators import injection
from ledgermatch.operators.exact import union_ledgers
from ledgermatch.operators.preconditions import (
    filter_eligible_payments,
    find_ineligible_payments,
)
from ledgermatch.operators.verification import CLASS_SCORES_SCHEMA
from ledgermatch.plans import jobs, trials
from ledgermatch.queries import book
from ledgermatch.queries.scoring import explode_class_scores
from ledgermatch.schema import SIDES
from ledgermatch.sources.files import read_parquet
from ledgermatch.sources.ledgers import read_ledgers, read_table
from ledgermatch.sources.workspace import stage, new_work_folder

SEED = 42

_REGRESSION_REPORT_SCHEMA = {
    "defect_class": "string",
    **CLASS_SCORES_SCHEMA,
    "payments": "bigint",
    "match_rows": "bigint",
    "exception_rows": "bigint",
    "passes": "boolean",
}


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clean_payments")


def _apply_injector(
    injector: injection.Injector, spark: SparkSession, data_dir: str
) -> DataFrame:
    assignments = assign_defects(spark, data_dir)
    return union_ledgers(
        *(
            injection.build_ledger_with_defects(assignments, side, (), [injector])
            for side in SIDES
        )
    )


def ledger_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments as two ledgers that are identical except for their record IDs."""
    payments = _read_payments(spark, data_dir)
    return union_ledgers(*(injection.with_record_id(payments, side) for side in SIDES))


def assign_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with its assigned defect and side, if any, at the default rates."""
    payments = _read_payments(spark, data_dir)
    plans = [injection.DefectPlan(SEED)]
    return injection.assign_defects(payments, plans, payments.count()).drop("plan_no")


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ledgers with only missing-row defects injected."""
    return _apply_injector(injection.inject_missing, spark, data_dir)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ledgers with only duplicate rows injected."""
    return _apply_injector(injection.inject_duplicates, spark, data_dir)


def inject_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ledgers with only amount and status mismatches injected."""
    return _apply_injector(injection.inject_value_mismatch, spark, data_dir)


def inject_late_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ledgers with only late bank settlement dates injected."""
    return _apply_injector(injection.inject_late_settlement, spark, data_dir)


def inject_mangled_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ledgers with only mangled bank references injected."""
    return _apply_injector(injection.inject_mangled_reference, spark, data_dir)


def defect_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label for each payment assigned a defect at the default rates."""
    return injection.defect_manifest(assign_defects(spark, data_dir))


def injection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments assigned to each of the seven defect classes at the default rates."""
    return injection.injection_counts(defect_manifest(spark, data_dir))


def sink_labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save injected ledgers in record order and their labels separately, and return the ledgers."""
    root = new_work_folder(spark, "injection")
    jobs.inject_job(_read_payments(spark, data_dir), root, SEED)
    return book.records(spark, jobs.resolve_dataset_folders(spark, root)[0])


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects at the default rates and join each payment to a summary of its saved rows."""
    payments = _read_payments(spark, data_dir)
    root = new_work_folder(spark, "injection")
    jobs.inject_job(payments, root, SEED)
    switch, bank = (
        aggregate(
            ledger,
            ["txn_id"],
            f"count(*) AS {side}_rows",
            f"max(struct({columns})) AS {side}",
        )
        for ledger, side, columns in zip(
            read_ledgers(spark, jobs.resolve_dataset_folders(spark, root)[0]),
            ("switch", "bank"),
            ("record_id, status", "record_id, utr, amount_minor, settlement_date"),
        )
    )
    return (
        payments.join(jobs.read_injected_labels(spark, root), "txn_id", "left")
        .join(switch, "txn_id", "left")
        .join(bank, "txn_id", "left")
        .selectExpr(
            "txn_id",
            "utr",
            "amount_minor",
            "status",
            "settlement_date",
            "defect_class",
            "coalesce(switch_rows, 0) AS switch_rows",
            "coalesce(bank_rows, 0) AS bank_rows",
            "switch.record_id AS switch_record_id",
            "bank.record_id AS bank_record_id",
            "switch.status AS switch_status",
            "bank.utr AS bank_utr",
            "bank.amount_minor AS bank_amount_minor",
            "bank.settlement_date AS bank_settlement_date",
        )
    )


def injected_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects at per-class rates and return the saved labels, numbered within each class."""
    root = new_work_folder(spark, "injection")
    rates = {"DUPLICATE": 0.02, "REFERENCE_MANGLED": 0.05, "LATE_SETTLEMENT": 0.01}
    counts = jobs.inject_job(_read_payments(spark, data_dir), root, seed=7, rates=rates)
    labels = jobs.read_injected_labels(spark, root)
    return with_row_number(labels, ["defect_class"], ["txn_id"], "label_no").selectExpr(
        "defect_class",
        "label_no",
        f"{map_lookup('defect_class', counts)} AS class_labels",
        "txn_id",
        "side",
        "detail",
    )


def inject_reconcile_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects into eligible payments, reconcile the saved ledgers, and verify the run."""
    payments = stage(filter_eligible_payments(_read_payments(spark, data_dir)))
    payment_count = payments.count()
    if payment_count == 0:
        return read_parquet(spark, _REGRESSION_REPORT_SCHEMA)
    root = new_work_folder(spark, "proof")
    jobs.inject_job(payments, root, SEED)
    summary = jobs.run_job(spark, root, book.AS_OF)
    jobs.verify_job(spark, root)
    return (
        explode_class_scores(jobs.current_run(spark, root).verification())
        .selectExpr(
            "*",
            f"{literal(payment_count)} AS payments",
            f"{literal(summary['match_rows'])} AS match_rows",
            f"{literal(summary['exception_rows'])} AS exception_rows",
        )
        .selectExpr(*_REGRESSION_REPORT_SCHEMA)
    )


def injection_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments for which an injected defect would have no effect or be misclassified."""
    return find_ineligible_payments(_read_payments(spark, data_dir))


def rule_regression_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the rules with three seeds and each defect class in isolation. Raise on failure."""
    return trials.require_passing(
        trials.run_regression_suite(
            filter_eligible_payments(_read_payments(spark, data_dir))
        )
    )


def defect_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and precision at increasing defect rates, including lookalike payments."""
    exclusion_flags = ("already_failed", "mangle_has_no_effect", "reference_clash")
    payments = filter_eligible_payments(
        _read_payments(spark, data_dir), exclusion_flags
    )
    return trials.run_rate_sweep(
        payments, (5, 20, 50, 100), new_work_folder(spark, "sweep-labels"), SEED
    )
