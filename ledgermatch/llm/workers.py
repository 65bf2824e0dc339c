"""Configuration for the Python workers that run this package's Arrow UDFs."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import quote_identifier

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and add this package to the workers' PYTHONPATH.

    A batch size already set on the session is preserved. The path covers local runs and clusters
    that mount the code; elsewhere, install the package or ship it with `--py-files`.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def apply_text_kernel(
    docs: DataFrame,
    text_col: str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `kernel` to `text_col` as an Arrow UDF, passing nulls as empty strings."""
    configure_workers(docs.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        return kernel(texts.cast(pa.string()).fill_null(""))

    return F.arrow_udf(process_batch, return_type)(
        F.col(quote_identifier(text_col)).cast("string")
    )
