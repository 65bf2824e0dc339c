"""Backfill the streaming jobs from stored tables.

Each table is replayed one period at a time, in arrival order. The job stops after each period and
resumes from its checkpoint for the next.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.queries import book
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA
from ledgermatch.sources.ledgers import read_ledgers, read_table
from ledgermatch.sources.workspace import new_work_folder
from ledgermatch.streaming.alerts import DuplicateAlerts, OverdueAlerts
from ledgermatch.streaming.ingest import FeedIngest
from ledgermatch.streaming.job import StreamJob
from ledgermatch.streaming.matching import LiveExceptionQueue, ProvisionalMatches
from ledgermatch.streaming.monitors import DailyTotals, FailureWindows, ReferenceState

DELIVERY_CUTOFFS = (date(2025, 3, 1), date(2025, 3, 24))


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    switch, bank = read_ledgers(job.spark, data_dir, RECEIVED_LEDGER_SCHEMA)
    return job.backfill(DELIVERY_CUTOFFS, switch=switch, bank=bank)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store each valid feed message exactly once, deduplicating redeliveries."""
    job = FeedIngest(spark, new_work_folder(spark, "feed-ingest"))
    return job.backfill(
        DELIVERY_CUTOFFS, feed=read_table(spark, data_dir, "ledger_feed")
    )


def stream_reference_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current reconciliation state of each reference."""
    return _backfill(
        ReferenceState(spark, new_work_folder(spark, "reference-state")), data_dir
    )


def stream_provisional_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit provisional matches as matching bank rows arrive, ahead of the full batch run."""
    return _backfill(
        ProvisionalMatches(spark, new_work_folder(spark, "provisional")), data_dir
    )


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on settled payments with no bank row within 48 hours, with any late arrival time."""
    return _backfill(OverdueAlerts(spark, new_work_folder(spark, "overdue")), data_dir)


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on records that duplicate a reference on the same side within 24 hours."""
    return _backfill(
        DuplicateAlerts(spark, new_work_folder(spark, "repeats")), data_dir
    )


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the switch failure rate over sliding windows and flag outages."""
    job = FailureWindows(spark, new_work_folder(spark, "failures"))
    return job.backfill(
        DELIVERY_CUTOFFS, switch=read_table(spark, data_dir, "switch_ledger")
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain switch and bank totals per day and currency from a stream of corrections."""
    job = DailyTotals(spark, new_work_folder(spark, "daily-totals"))
    job.create(*read_ledgers(spark, data_dir))
    corrections = read_table(spark, data_dir, "ledger_corrections")
    return job.backfill(DELIVERY_CUTOFFS, corrections=corrections)


def stream_exception_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the exception queue by opening, reclassifying and closing items as rows arrive."""
    job = LiveExceptionQueue(spark, new_work_folder(spark, "live-queue"), book.AS_OF)
    return _backfill(job, data_dir)
