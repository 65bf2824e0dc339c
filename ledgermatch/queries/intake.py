"""Queries for ledger ingestion and pre-run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import feed
from ledgermatch.plans.feed import load_feed
from ledgermatch.plans.jobs import current_run, run_job
from ledgermatch.queries import book
from ledgermatch.queries.runs import union_outcomes
from ledgermatch.reports import controls
from ledgermatch.schema import LEDGER_SCHEMA
from ledgermatch.sources import ledgers
from ledgermatch.sources.ledgers import read_table
from ledgermatch.sources.versions import save_table
from ledgermatch.sources.workspace import new_work_folder


def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both ledger files with only the nine typed columns used by a run."""
    return book.records(spark, data_dir)


def normalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every text feed delivery to the ledger schema and list its invalid fields."""
    deliveries = feed.nullify_invalid_values(read_table(spark, data_dir, "ledger_feed"))
    return ledgers.normalize_ledger(
        deliveries, {"side": "string", **LEDGER_SCHEMA, "faults": "string"}
    )


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text feed into one typed ledger per side and return each record's latest version."""
    folder = load_feed(
        read_table(spark, data_dir, "ledger_feed"), new_work_folder(spark, "feed")
    )
    return book.records(spark, folder, {**LEDGER_SCHEMA, "message_id": "bigint"})


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the rejected fields of each message, for reporting to the senders."""
    rejects = feed.get_rejected_fields(read_table(spark, data_dir, "ledger_feed"))
    return save_table(rejects, new_work_folder(spark, "rejects"))


def reconcile_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reconcile the text feed, returning one row per saved match or exception."""
    root = new_work_folder(spark, "feed-run")
    input_folder = load_feed(read_table(spark, data_dir, "ledger_feed"), f"{root}/feed")
    run_job(spark, root, book.AS_OF, input_folder=input_folder)
    run = current_run(spark, root)
    return union_outcomes(run.matches(), run.exceptions())


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both ledgers for nulls, skew, and empty or padded strings."""
    return controls.ledger_profile(book.records(spark, data_dir))


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each bank batch for completeness against its trailer's row count and total amount."""
    table_names = ("bank_settlement", "settlement_batches")
    return controls.check_batch_control_totals(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def settlement_file_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day whose bank settlement file is missing, empty or late."""
    table_names = ("switch_ledger", "bank_settlement", "settlement_batches")
    return controls.check_settlement_files(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
