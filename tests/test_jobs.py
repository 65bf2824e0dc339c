"""End-to-end tests for the run, verify and inject jobs and their CLI commands."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgermatch import current_run, inject_job, publish_run, run_job, verify_job
from ledgermatch.cli import main
from ledgermatch.operators import verification
from ledgermatch.plans import jobs
from ledgermatch.queries.streams_sql import DAILY_TOTALS
from ledgermatch.schema import DEFECT_CLASSES, EXCEPTION_SCHEMA, MATCH_SCHEMA
from ledgermatch.sources import files
from ledgermatch.sources.ledgers import BANK_FILE, MANIFEST_FILE, SWITCH_FILE
from ledgermatch.streaming.monitors import DailyTotals
from tests.support import (
    BASE_DATE,
    assert_equals_sql,
    make_distinct_payments,
    make_df,
    ledgers,
    make_record,
    tuples,
)

MATCHING_RECORDS = [make_record("S-1", "A"), make_record("B-1", "A")]
UNSETTLED_RECORDS = [
    make_record("S-2", "B", txn_id=2),
    make_record("S-3", "C"),
    make_record("S-4", "C"),
]


def write_inputs(spark, input_dir, records, labels=()):
    for ledger_df, file_name in zip(ledgers(spark, records), (SWITCH_FILE, BANK_FILE)):
        ledger_df.write.parquet(f"{input_dir}/{file_name}")
    schema = {"txn_id": "bigint", "defect_class": "string"}
    manifest_df = make_df(spark, [dict(zip(schema, label)) for label in labels], schema)
    manifest_df.write.parquet(f"{input_dir}/{MANIFEST_FILE}")
    return str(input_dir)


def open_parquet_files(path):
    return [pq.ParquetFile(part) for part in sorted(Path(path).rglob("*.parquet"))]


def test_run_writes_zstd_parquet_and_json_summary(spark, tmp_path):
    write_inputs(
        spark, tmp_path / jobs.INPUT_FOLDER, MATCHING_RECORDS + UNSETTLED_RECORDS
    )
    summary = run_job(spark, str(tmp_path), BASE_DATE)
    run_dir = Path(current_run(spark, str(tmp_path)).folder)

    assert json.loads((run_dir / jobs.SUMMARY_FILE).read_text()) == summary
    assert summary.pop("wall_clock_seconds") > 0
    assert list(summary["per_class_counts"]) == ["DUPLICATE", "MISSING_IN_BANK"]
    assert summary == {
        "switch_rows": 4,
        "bank_rows": 1,
        "match_rows": 1,
        "exception_rows": 2,
        "per_class_counts": {"DUPLICATE": 1, "MISSING_IN_BANK": 1},
        "match_rate": 0.25,
        "file_level_alarm": None,
    }
    expected_files = {jobs.MATCHES_FILE, jobs.EXCEPTIONS_FILE, jobs.SUMMARY_FILE}
    assert {path.name for path in run_dir.glob("[!.]*")} == expected_files
    for name, schema in (
        (jobs.MATCHES_FILE, MATCH_SCHEMA),
        (jobs.EXCEPTIONS_FILE, EXCEPTION_SCHEMA),
    ):
        assert spark.read.parquet(str(run_dir / name)).count() == (
            1 if schema is MATCH_SCHEMA else 2
        )
        assert {
            tuple(part.schema_arrow.names)
            for part in open_parquet_files(run_dir / name)
        } == {tuple(schema)}
        nonempty_metadata = (
            part.metadata
            for part in open_parquet_files(run_dir / name)
            if part.metadata.num_rows
        )
        assert {
            metadata.row_group(0).column(0).compression
            for metadata in nonempty_metadata
        } == {"ZSTD"}


@pytest.mark.parametrize(
    ("rows", "alarm", "classes"),
    [
        (UNSETTLED_RECORDS, "BANK_INPUT_EMPTY", {"DUPLICATE": 1, "MISSING_IN_BANK": 1}),
        (MATCHING_RECORDS[1:], None, {"MISSING_IN_SWITCH": 1}),
        ([], "BANK_INPUT_EMPTY", {}),
    ],
    ids=["bank", "switch", "both"],
)
def test_run_handles_empty_ledgers(spark, tmp_path, rows, alarm, classes):
    summary = run_job(
        spark, str(tmp_path), input_folder=write_inputs(spark, tmp_path, rows)
    )
    assert (summary["file_level_alarm"], summary["per_class_counts"]) == (
        alarm,
        classes,
    )
    assert summary["match_rate"] == 0
    matches_table = pq.read_table(
        f"{current_run(spark, str(tmp_path)).folder}/{jobs.MATCHES_FILE}"
    )
    assert (matches_table.num_rows, matches_table.column_names) == (
        0,
        [*MATCH_SCHEMA, "pass"],
    )


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_job(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        verify_job(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_run_is_published_atomically(spark, tmp_path):
    root = str(tmp_path)
    first_input_dir = write_inputs(spark, tmp_path / "earlier", UNSETTLED_RECORDS)
    second_input_dir = write_inputs(spark, tmp_path / "later", MATCHING_RECORDS)
    run_job(spark, root, input_folder=first_input_dir)
    verify_job(spark, root, label_folder=first_input_dir)
    first_run = current_run(spark, root)

    def interrupt(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_run(*ledgers(spark, MATCHING_RECORDS), root, on_saved=interrupt)
    assert current_run(spark, root) == first_run
    assert (first_run.matches().count(), first_run.verification().count()) == (0, 1)

    run_job(spark, root, input_folder=second_input_dir)
    second_run = current_run(spark, root)
    assert (second_run.matches().count(), second_run.exceptions().count()) == (1, 0)
    with pytest.raises(FileNotFoundError):
        second_run.verification()
    with pytest.raises(FileNotFoundError, match=MANIFEST_FILE):
        verify_job(spark, root)


def test_report_is_saved_to_verified_run_despite_concurrent_rerun(
    spark, tmp_path, monkeypatch
):
    root = write_inputs(spark, tmp_path, MATCHING_RECORDS)
    original_verify = verification.verify
    run_job(spark, root, input_folder=root)
    verified_run = current_run(spark, root)

    def rerun_then_verify(*args):
        run_job(spark, root, input_folder=root)
        return original_verify(*args)

    monkeypatch.setattr(verification, "verify", rerun_then_verify)
    verify_job(spark, root, label_folder=root)
    assert (
        verified_run.verifications.latest()
        and not current_run(spark, root).verifications.latest()
    )


def test_inject_writes_sorted_files(spark, tmp_path):
    payments_df = make_distinct_payments(spark, 2000).repartition(5)
    counts = inject_job(payments_df, str(tmp_path), seed=5, rates={"DUPLICATE": 0})
    assert counts == {**dict.fromkeys(DEFECT_CLASSES, 10), "DUPLICATE": 0}
    input_dir, label_dir = jobs.resolve_dataset_folders(spark, str(tmp_path))
    for path, sort_column in (
        (f"{input_dir}/{SWITCH_FILE}", "record_id"),
        (f"{input_dir}/{BANK_FILE}", "record_id"),
        (f"{label_dir}/{MANIFEST_FILE}", "txn_id"),
    ):
        values = [
            v
            for part in open_parquet_files(path)
            for v in part.read()[sort_column].to_pylist()
        ]
        assert values and values == sorted(values)


def test_inject_rejects_root_with_existing_ledgers(spark, tmp_path):
    write_inputs(spark, tmp_path / jobs.INPUT_FOLDER, MATCHING_RECORDS)
    with pytest.raises(FileExistsError):
        inject_job(make_distinct_payments(spark, 400), str(tmp_path), seed=6)


def test_interrupted_inject_publishes_nothing_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    payments_df = make_distinct_payments(spark, 400)
    original_write = files.write_ordered

    def write_switch_only(df, path, sort_by):
        if not path.endswith(SWITCH_FILE):
            raise InterruptedError
        original_write(df, path, sort_by)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_ordered", write_switch_only)
        inject_job(payments_df, root, seed=5)
    with pytest.raises(FileNotFoundError):
        run_job(spark, root)
    inject_job(payments_df, root, seed=5)
    counts = inject_job(payments_df, root, seed=6, rates={"DUPLICATE": 0.1})
    assert (
        run_job(spark, root)["per_class_counts"] == counts and counts["DUPLICATE"] == 40
    )


def test_cli_daily_totals_requires_initial_ledgers_and_matches_sql(
    spark, small_book, tmp_path
):
    totals_dir = f"{tmp_path}/totals"
    inbox_dir = f"{tmp_path}/inbox"
    spark.read.parquet(f"{small_book}/ledger_corrections.parquet").write.parquet(
        inbox_dir
    )
    command = [
        "stream",
        "monitors.DailyTotals",
        totals_dir,
        f"--inbox=corrections={inbox_dir}",
    ]
    with pytest.raises(FileNotFoundError, match="no ledgers"):
        main(command)
    assert main([*command, "--ledgers", small_book]) == main(command) == 0
    assert (
        assert_equals_sql(
            DailyTotals(spark, totals_dir).result(), DAILY_TOTALS, small_book
        )
        > 0
    )


def test_cli_inject_run_and_verify(spark, tmp_path, capsys):
    root = str(tmp_path)
    payments_path = f"{tmp_path}/payments"
    status_with_failures = F.expr("if(txn_id < 100, 'FAILED', status)")
    make_distinct_payments(spark, 500).withColumn(
        "status", status_with_failures
    ).write.parquet(payments_path)

    def run_cli(*args):
        assert main(args) == 0
        return json.loads(capsys.readouterr().out)

    options = ("--seed=8", "--rate=DUPLICATE=0.1", "--skip-unfit")
    counts = run_cli("inject", root, "--payments", payments_path, *options)
    assert counts["DUPLICATE"] == 40
    assert run_cli("run", root, "--as-of=2025-03-31")["per_class_counts"] == counts
    assert run_cli("verify", root)["passes"]


def test_cli_failed_verification_saves_report_and_exits_with_one(spark, tmp_path):
    root = write_inputs(
        spark, tmp_path, UNSETTLED_RECORDS, labels=[(2, "MISSING_IN_BANK")]
    )
    assert main(["run", root, "--input", root]) == 0
    assert main(["verify", root, "--labels", root]) == 1
    report_df = current_run(spark, root).verification()
    assert tuples(report_df, "passes", "total_false_positives") == {(False, 1): 1}


def test_cli_query_writes_result(spark, small_book, tmp_path):
    options = ["--tables", small_book, "--output", f"{tmp_path}/profile"]
    assert main(["query", "intake.ledger_profile", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 18
    with pytest.raises(SystemExit):
        main(["query", "intake.no_such_thing", *options])
