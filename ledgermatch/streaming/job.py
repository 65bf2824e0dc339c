"""Base class for streaming jobs: file sources, checkpoints, exactly-once batches and backfill."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.operators.exact import union_ledgers
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA, to_ddl
from ledgermatch.session import default_settings, run_concurrently
from ledgermatch.sources.files import write_parquet
from ledgermatch.sources.ledgers import arrival_periods
from ledgermatch.sources.workspace import short_lived_stages

# Late rows are never dropped, so state never expires and must be kept on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams Parquet files from one input folder per source and maintains tables in `folder`.

    Spark's checkpoint records the files in each micro-batch, and table writes are idempotent per
    batch number. A job can therefore be stopped at any point and restarted on the same folder.
    """

    sources: Mapping[str, Mapping[str, str]] = {
        "switch": RECEIVED_LEDGER_SCHEMA,
        "bank": RECEIVED_LEDGER_SCHEMA,
    }
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inboxes: Mapping[str, str] | None = None,
        max_files_per_batch: int = 10_000,
    ):
        """Initialize the job. Sources not in `inboxes` are read from `<folder>/inbox/<source>`."""
        self.spark = spark
        self.folder = folder
        self.inboxes = {source: f"{folder}/inbox/{source}" for source in self.sources}
        self.inboxes.update(inboxes or {})
        self.max_files_per_batch = max_files_per_batch

    def read(self, source: str) -> DataFrame:
        """Read a source as a streaming DataFrame with its declared schema."""
        return (
            self.spark.readStream.schema(to_ddl(self.sources[source]))
            .option("maxFilesPerTrigger", self.max_files_per_batch)
            .parquet(self.inboxes[source])
        )

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process, by default the union of both ledgers."""
        return union_ledgers(
            self.read("switch"), self.read("bank"), RECEIVED_LEDGER_SCHEMA
        )

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        """Apply a micro-batch to the job's tables. `batch_number` starts at 1.

        A stateful stream must evaluate the batch exactly once, even if it is already committed.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last committed batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. `trigger` is forwarded to `DataStreamWriter.trigger`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stages(self.spark):
                self.store(batch_df, batch_id + 1)

        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        with default_settings(self.spark, STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def deliver(self, source: str, df: DataFrame) -> None:
        """Append rows to a source's input folder as new files."""
        write_parquet(
            df.selectExpr(*self.sources[source]), self.inboxes[source], append=True
        )

    def backfill(self, cutoff_dates: Sequence[date], **tables: DataFrame) -> DataFrame:
        """Replay historical tables one `received_at` range at a time, and return the result."""
        for predicate in arrival_periods(cutoff_dates):
            write_tasks = (
                partial(self.deliver, source, df.filter(predicate))
                for source, df in tables.items()
            )
            run_concurrently(self.spark, *write_tasks)
            self.catch_up()
        return self.result()
