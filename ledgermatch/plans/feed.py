"""Ingest a batch of untyped ledger messages."""

from functools import partial

from pyspark.sql import DataFrame

from ledgermatch.operators import feed
from ledgermatch.schema import BANK, FEED_MESSAGE_SCHEMA, SWITCH
from ledgermatch.session import run_concurrently
from ledgermatch.sources import files
from ledgermatch.sources.ledgers import BANK_FILE, SWITCH_FILE, require_columns
from ledgermatch.sources.versions import VersionedFolder

QUARANTINE_FILE = "quarantine.parquet"


def load_feed(messages: DataFrame, path: str) -> str:
    """Atomically publish one typed ledger per side and the quarantined messages at `path`.

    Returns the published folder, which `run_job` accepts as its input folder.
    """
    require_columns(messages, FEED_MESSAGE_SCHEMA)
    spark = messages.sparkSession
    tables = {
        name: feed.get_latest_records(messages.filter(f"side = '{side}'")).drop("side")
        for side, name in ((SWITCH, SWITCH_FILE), (BANK, BANK_FILE))
    }
    tables[QUARANTINE_FILE] = feed.get_invalid_messages(messages)
    with VersionedFolder(spark, path).publish() as folder:
        writes = (
            partial(files.write_parquet, table, f"{folder}/{name}")
            for name, table in tables.items()
        )
        run_concurrently(spark, *writes)
    return folder
