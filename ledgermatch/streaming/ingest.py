"""Streaming validation of the raw ledger feed."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import feed
from ledgermatch.schema import FEED_MESSAGE_SCHEMA
from ledgermatch.sources.tables import AppendTable
from ledgermatch.sources.workspace import stage
from ledgermatch.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Deduplicates messages, stores valid ones as typed rows and quarantines the rest unchanged.

    A message can be redelivered at any time, so deduplication state is kept without a watermark.
    """

    sources = {"feed": FEED_MESSAGE_SCHEMA}

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.messages = AppendTable(
            spark, f"{folder}/messages", feed.TYPED_MESSAGE_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", FEED_MESSAGE_SCHEMA
        )

    def stream(self) -> DataFrame:
        return self.read("feed").dropDuplicates(["message_id"])

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        staged_df = stage(batch_df, self.spark)
        self.messages.append(batch_number, feed.parse_valid_messages(staged_df))
        self.quarantine.append(batch_number, staged_df.filter(feed.IS_INVALID))

    def result(self) -> DataFrame:
        return self.messages.read()
