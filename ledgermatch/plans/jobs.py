"""Defect injection, reconciliation and verification jobs that share a root folder.

    data/input/     the two ledgers, which are a run's only inputs
    data/oracle/    the defect labels, read only by verification
    data/injected/  alternative to the above: one folder with `input` and `oracle` per injection
    data/output/    one folder per run; the latest completed run is current

Each run stores its matches, exceptions, summary and verification reports in its own folder. A
completed run therefore replaces them atomically, and an interrupted run replaces nothing. The same
applies to injections.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import classify, exact, injection, verification
from ledgermatch.operators.fuzzy import DEFAULT_RULE, FuzzyRule
from ledgermatch.operators.reconciliation import resolve_residuals
from ledgermatch.operators.summary import summarize
from ledgermatch.schema import EXCEPTION_SCHEMA, MANIFEST_SCHEMA, MATCH_SCHEMA, to_ddl
from ledgermatch.session import run_concurrently
from ledgermatch.sources import files
from ledgermatch.sources.ledgers import (
    BANK_FILE,
    MANIFEST_FILE,
    SWITCH_FILE,
    normalize_ledger,
    read_ledgers,
)
from ledgermatch.sources.versions import VersionedFolder
from ledgermatch.sources.workspace import materialize

INPUT_FOLDER = "data/input"
LABEL_FOLDER = "data/oracle"
INJECTED_FOLDER = "data/injected"
OUTPUT_FOLDER = "data/output"

MATCHES_FILE = "matches.parquet"
EXCEPTIONS_FILE = "exceptions.parquet"
SUMMARY_FILE = "summary.json"
VERIFICATION_FILE = "verification.json"

SUMMARY = {
    "switch_rows": "bigint",
    "bank_rows": "bigint",
    "match_rows": "bigint",
    "exception_rows": "bigint",
    "match_rate": "double",
    "per_class_counts": "map<string, bigint>",
    "file_level_alarm": "string",
    "wall_clock_seconds": "double",
}

VERIFICATION = {
    "per_class": f"map<string, struct<{to_ddl(verification.CLASS_SCORES_SCHEMA)}>>",
    "total_false_positives": "bigint",
    "passes": "boolean",
}


@dataclass(frozen=True)
class StoredRun:
    """The stored results of one run."""

    spark: SparkSession
    folder: str

    @property
    def verifications(self) -> VersionedFolder:
        """The versioned folder containing this run's verification reports."""
        return VersionedFolder(self.spark, f"{self.folder}/verification")

    def matches(self) -> DataFrame:
        """Read the matches, which are partitioned by `pass` (1 for exact, 2 for fuzzy)."""
        return files.read_parquet(
            self.spark, MATCH_SCHEMA, f"{self.folder}/{MATCHES_FILE}"
        ).select(*MATCH_SCHEMA)

    def exceptions(self) -> DataFrame:
        """Read the exception queue."""
        return files.read_parquet(
            self.spark, EXCEPTION_SCHEMA, f"{self.folder}/{EXCEPTIONS_FILE}"
        )

    def summary(self) -> DataFrame:
        """Read the summary as one row."""
        return files.read_report(self.spark, f"{self.folder}/{SUMMARY_FILE}", SUMMARY)

    def verification(self) -> DataFrame:
        """Read the latest verification report as one row. Raises `FileNotFoundError` if missing."""
        path = f"{self.verifications.current_folder()}/{VERIFICATION_FILE}"
        return files.read_report(self.spark, path, VERIFICATION)


def current_run(spark: SparkSession, root: str) -> StoredRun:
    """Return the latest completed run under `root`. Raises `FileNotFoundError` if there is none."""
    return StoredRun(
        spark, VersionedFolder(spark, f"{root}/{OUTPUT_FOLDER}").current_folder()
    )


def resolve_dataset_folders(spark: SparkSession, root: str) -> tuple[str, str]:
    """Return the ledger and label folders under `root`, falling back to the latest injection."""
    injected = VersionedFolder(spark, f"{root}/{INJECTED_FOLDER}").latest()
    if injected and not files.exists(spark, f"{root}/{INPUT_FOLDER}"):
        return f"{injected.folder}/input", f"{injected.folder}/oracle"
    return f"{root}/{INPUT_FOLDER}", f"{root}/{LABEL_FOLDER}"


def run_job(
    spark: SparkSession,
    root: str,
    as_of: date | None = None,
    rule: FuzzyRule = DEFAULT_RULE,
    *,
    input_folder: str | None = None,
) -> dict:
    """Call `publish_run` on the ledgers in `input_folder`, defaulting to those under `root`."""
    ledgers = read_ledgers(
        spark, input_folder or resolve_dataset_folders(spark, root)[0]
    )
    return publish_run(*ledgers, root, as_of, rule)


def publish_run(
    switch: DataFrame,
    bank: DataFrame,
    root: str,
    as_of: date | None = None,
    rule: FuzzyRule = DEFAULT_RULE,
    on_saved: Callable[[str], None] = lambda name: None,
) -> dict:
    """Reconcile two normalized ledgers, publish the results under `root`, and return the summary.

    Args:
        as_of: the date used to calculate exception age; defaults to today.
        on_saved: called with the name of each output file once it is written.
    """
    spark = switch.sparkSession
    start_time = time.monotonic()
    as_of = as_of or date.today()
    items = exact.exact_pass(exact.union_ledgers(switch, bank, exact.MATCHING_COLUMNS))
    with VersionedFolder(spark, f"{root}/{OUTPUT_FOLDER}").publish() as folder:
        matches_path = f"{folder}/{MATCHES_FILE}"
        exact_matches, remaining_items = _save_exact_matches(items, matches_path, rule)
        fuzzy_matches = classify.match_rows(remaining_items)
        exceptions = classify.grade_exceptions(
            classify.exception_rows(remaining_items), as_of
        )

        def write_remaining_outputs() -> None:
            files.write_parquet(
                fuzzy_matches, files.partition_path(matches_path, "pass", "2")
            )
            on_saved(MATCHES_FILE)
            files.write_parquet(exceptions, f"{folder}/{EXCEPTIONS_FILE}")
            on_saved(EXCEPTIONS_FILE)

        def compute_summary() -> dict:
            return files.collect_report(
                summarize(switch, bank, exact_matches.union(fuzzy_matches), exceptions)
            )

        summary, _ = run_concurrently(spark, compute_summary, write_remaining_outputs)
        summary["wall_clock_seconds"] = time.monotonic() - start_time
        files.write_report(spark, f"{folder}/{SUMMARY_FILE}", summary)
        on_saved(SUMMARY_FILE)
    return summary


def _save_exact_matches(
    items: DataFrame, matches_path: str, rule: FuzzyRule
) -> tuple[DataFrame, DataFrame]:
    """Write exact matches to a new table. Return them and the other items after fuzzy matching.

    Exact matches go directly to their final partition, so most of the data is shuffled and written
    only once. The other items are staged in the null partition, which is deleted after matching.
    """
    spark = items.sparkSession
    rows = classify.to_match_layout(items)
    flagged = rows.selectExpr("*", "if(match_reason IS NULL, NULL, 1) AS pass")
    files.write_partitioned(flagged, matches_path, "pass")
    stored_rows = files.read_parquet(
        spark, {**MATCH_SCHEMA, "pass": "int"}, matches_path
    )
    unmatched = classify.from_match_layout(stored_rows.filter("pass IS NULL"))
    remaining_items = materialize(resolve_residuals(unmatched, rule))
    filesystem, staging_path = files.resolve_path(
        spark, files.partition_path(matches_path, "pass", None)
    )
    filesystem.delete(staging_path, True)
    return stored_rows.filter("pass = 1").drop("pass"), remaining_items


def scan_results(
    run: StoredRun, label_folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the labels and the run's matches and exceptions. All three must exist."""
    manifest_path = f"{label_folder}/{MANIFEST_FILE}"
    output_paths = (f"{run.folder}/{name}" for name in (MATCHES_FILE, EXCEPTIONS_FILE))
    files.require_paths(run.spark, manifest_path, *output_paths)
    return run.spark.read.parquet(manifest_path), run.matches(), run.exceptions()


def verify_job(
    spark: SparkSession, root: str, *, label_folder: str | None = None
) -> tuple[dict, bool]:
    """Score the current run against the labels and save the report.

    Returns the report and whether the run passed. The report is saved even if verification fails.
    """
    run = current_run(spark, root)
    results = scan_results(run, label_folder or resolve_dataset_folders(spark, root)[1])
    report = files.collect_report(verification.verify(*results))
    with run.verifications.publish() as folder:
        files.write_report(spark, f"{folder}/{VERIFICATION_FILE}", report)
    return report, report["passes"]


def inject_job(
    payments: DataFrame, root: str, seed: int, rates: Mapping[str, float] | None = None
) -> dict[str, int]:
    """Write ledgers with injected defects and a separate label table; return the count per class.

    The three tables are published atomically, so an interrupted injection is safe to retry. Raises
    `FileExistsError` if `root` has its own ledgers or labels, since they may be real data.
    """
    spark = payments.sparkSession
    plan = injection.DefectPlan(seed, rates or {})
    dataset_paths = (f"{root}/{INPUT_FOLDER}", f"{root}/{LABEL_FOLDER}")
    if existing_paths := [path for path in dataset_paths if files.exists(spark, path)]:
        raise FileExistsError(
            f"inject into another root; these exist: {', '.join(existing_paths)}"
        )
    tables = injection.inject_defects(
        normalize_ledger(payments, injection.PAYMENT), plan
    )
    sort_keys_by_path = {
        f"input/{SWITCH_FILE}": ["record_id"],
        f"input/{BANK_FILE}": ["record_id"],
        f"oracle/{MANIFEST_FILE}": ["txn_id", "defect_class"],
    }
    with VersionedFolder(spark, f"{root}/{INJECTED_FOLDER}").publish() as folder:
        writes = (
            partial(files.write_ordered, table, f"{folder}/{path}", sort_keys)
            for table, (path, sort_keys) in zip(tables, sort_keys_by_path.items())
        )
        run_concurrently(spark, *writes)
    return dict(
        sorted(injection.injection_counts(read_injected_labels(spark, root)).collect())
    )


def read_injected_labels(spark: SparkSession, root: str) -> DataFrame:
    """Read the labels that `inject_job` wrote under `root`."""
    return files.read_parquet(
        spark,
        MANIFEST_SCHEMA,
        f"{resolve_dataset_folders(spark, root)[1]}/{MANIFEST_FILE}",
    )
