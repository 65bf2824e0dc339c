"""Test streaming jobs with out-of-order input and a mid-batch failure."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgermatch import read_ledgers
from ledgermatch.cli import main
from ledgermatch.queries import intake_sql, runs_sql, streams_sql
from ledgermatch.queries.book import AS_OF
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA
from ledgermatch.sources import files
from ledgermatch.sources.ledgers import read_table
from ledgermatch.streaming.alerts import DuplicateAlerts, OverdueAlerts
from ledgermatch.streaming.ingest import FeedIngest
from ledgermatch.streaming.matching import LiveExceptionQueue, ProvisionalMatches
from ledgermatch.streaming.monitors import DailyTotals, FailureWindows, ReferenceState
from tests.support import assert_equals_sql, ledgers, make_record, tuples

TABLES = {
    "switch": "switch_ledger",
    "bank": "bank_settlement",
    "feed": "ledger_feed",
    "corrections": "ledger_corrections",
}

EXPECTED_SQL_BY_JOB = {
    FeedIngest: intake_sql.VALID_MESSAGES,
    ReferenceState: streams_sql.REFERENCE_STATES,
    ProvisionalMatches: streams_sql.PROVISIONAL_MATCHES,
    OverdueAlerts: streams_sql.OVERDUE_ALERTS,
    DuplicateAlerts: streams_sql.DUPLICATE_ALERTS,
    FailureWindows: streams_sql.FAILURE_WINDOWS,
    DailyTotals: streams_sql.DAILY_TOTALS,
    LiveExceptionQueue: runs_sql.EXCEPTIONS,
}


def fail_after_first_write(job):
    """Fail the next micro-batch after it publishes one table but before Spark commits the batch."""
    original_write_text = files.write_text

    def write_then_fail(*args):
        original_write_text(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up()


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
def test_job_handles_out_of_order_input_and_mid_batch_failure(
    spark, odd_book, tmp_path, kind
):
    options = {"as_of": AS_OF} if kind is LiveExceptionQueue else {}
    make_job = partial(kind, spark, str(tmp_path), **options)
    if kind is DailyTotals:
        make_job().create(*read_ledgers(spark, odd_book))
    for batch_index in range(3):
        for source in kind.sources:
            source_df = read_table(spark, odd_book, TABLES[source])
            batch_filter = (
                f"pmod(hash('{source}', _metadata.row_index), 3) = {batch_index}"
            )
            make_job().deliver(source, source_df.filter(batch_filter))
        if batch_index == 1:
            fail_after_first_write(make_job())
        make_job().catch_up()
    assert (
        assert_equals_sql(make_job().result(), EXPECTED_SQL_BY_JOB[kind], odd_book) > 0
    )


def test_live_queue_is_updated_after_each_batch(spark, tmp_path):
    input_dirs = {
        source: f"{tmp_path}/landing/{source}" for source in ("switch", "bank")
    }
    job = LiveExceptionQueue(spark, f"{tmp_path}/job", inboxes=input_dirs)
    for source, ledger_df in zip(
        input_dirs, ledgers(spark, [make_record("S-1", "A")], RECEIVED_LEDGER_SCHEMA)
    ):
        ledger_df.write.parquet(input_dirs[source])
    query = job.start()

    def await_exception_classes():
        query.processAllAvailable()
        return sorted(
            name for (name,) in tuples(job.result(), "exception_class").elements()
        )

    try:
        assert await_exception_classes() == ["MISSING_IN_BANK"]
        for row, expected_classes in (
            (make_record("B-1", "a"), []),
            (make_record("B-2", "rival"), ["AMBIGUOUS"]),
            (make_record("B-3", "A"), ["MISSING_IN_SWITCH", "MISSING_IN_SWITCH"]),
        ):
            job.deliver("bank", ledgers(spark, [row], RECEIVED_LEDGER_SCHEMA)[1])
            assert await_exception_classes() == expected_classes
    finally:
        query.stop()


def test_live_queue_handles_null_utrs_duplicate_rows_and_empty_batch(spark, tmp_path):
    job = LiveExceptionQueue(spark, str(tmp_path), AS_OF)
    null_fields = {"amount_minor": None, "counterparty": None, "settlement_date": None}
    batches = [
        [
            make_record("S-1", None),
            make_record("S-2", "", amount_minor=2),
            make_record("S-3", "C", **null_fields),
        ],
        [],
        [
            make_record("S-1", None),
            make_record("B-2", "", amount_minor=2),
            make_record("B-4", None, **null_fields),
        ],
    ]
    for rows in batches:
        for source, ledger_df in zip(
            job.sources, ledgers(spark, rows, RECEIVED_LEDGER_SCHEMA)
        ):
            job.deliver(source, ledger_df)
        job.catch_up()
    assert tuples(
        job.result(), "exception_class", "switch_record_id", "bank_record_id"
    ) == {
        ("DUPLICATE", "S-1", None): 1,
        ("MISSING_IN_BANK", "S-3", None): 1,
        ("MISSING_IN_SWITCH", None, "B-4"): 1,
    }


def test_stream_command_processes_available_input_files(spark, tmp_path):
    switch_df, _ = ledgers(
        spark, [make_record("S-1", "A", status="FAILED")], RECEIVED_LEDGER_SCHEMA
    )
    switch_df.write.parquet(f"{tmp_path}/landing")
    job_dir = f"{tmp_path}/job"
    inbox_arg = f"switch={tmp_path}/landing"
    assert (
        main(["stream", "monitors.FailureWindows", job_dir, "--inbox", inbox_arg]) == 0
    )
    assert tuples(FailureWindows(spark, job_dir).result(), "attempts", "failed") == {
        (1, 1): 4
    }
