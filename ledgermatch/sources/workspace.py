"""Checkpointing and staging of intermediate results on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources.files import resolve_path, write_parquet, write_partitioned

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_in_block: ContextVar[list[str]] = ContextVar("staged_in_block")


def _get_application_folder(spark: SparkSession) -> str:
    """This application's own folder inside the one that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    if shared_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        filesystem, hadoop_path = resolve_path(spark, shared_dir)
        if not checkpoint_dir.startswith(
            filesystem.makeQualified(hadoop_path).toString()
        ):
            sc.setCheckpointDir(shared_dir)
    elif not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermatch-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, for plans that read it several times."""
    _get_application_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a staging table and read it back in `spark` or its own session.

    A checkpoint inherits its plan's size estimate, whereas a table reports its actual size.
    Use this in loops, where estimates compound, and where join planning needs accurate statistics.
    """
    spark = spark or df.sparkSession
    folder = new_work_folder(spark, "stage")
    write_parquet(df, folder)
    _staged_in_block.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stage_split(df: DataFrame, condition: str) -> tuple[DataFrame, DataFrame]:
    """Stage a DataFrame in one pass, returning the rows that match `condition` and the rest."""
    spark = df.sparkSession
    flagged_df = df.selectExpr("*", f"int(({condition}) IS TRUE) AS part")
    folder = new_work_folder(spark, "stage")
    write_partitioned(flagged_df, folder, "part")
    staged_df = spark.read.schema(flagged_df.schema).parquet(folder)
    return staged_df.filter("part = 1").drop("part"), staged_df.filter("part = 0").drop(
        "part"
    )


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by `stage` (but not `stage_split`) inside the block.

    Long-running jobs wrap each batch in this to keep their work folder from growing.
    """
    staged_folders = []
    token = _staged_in_block.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in staged_folders:
            filesystem, hadoop_path = resolve_path(spark, folder)
            filesystem.delete(hadoop_path, True)
