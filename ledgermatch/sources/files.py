"""File I/O on any filesystem available through the session's Hadoop configuration."""

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgermatch.schema import to_ddl

ZSTD_LEVEL = 1


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise `FileNotFoundError` listing all missing paths, if there are any."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"required input is absent: {', '.join(missing_paths)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def input_size_in_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input folders without scanning any rows."""
    folders = {unquote(path.rpartition("/")[0]) for path in df.inputFiles()}
    return sum(size_in_bytes(df.sparkSession, folder) for folder in folders)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def collect_report(report_df: DataFrame) -> dict:
    """Collect a single-row DataFrame as a dict, preserving nulls and map key order."""
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    return json.loads(report_df.selectExpr(json_expr).first()[0])


def write_report(spark: SparkSession, path: str, report: Mapping) -> None:
    """Write a small report as one JSON document, preserving nulls and key order."""
    write_text(spark, path, json.dumps(report, indent=2) + "\n")


def read_report(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read a JSON report as a single-row DataFrame."""
    return spark.read.json(path, schema=to_ddl(schema), multiLine=True, mode="FAILFAST")


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a ZSTD writer that skips dictionary encoding for high-cardinality identifiers."""
    id_columns = (name for name in df.columns if name.endswith(("_id", "utr", "_hash")))
    options = {f"parquet.enable.dictionary#{name}": False for name in id_columns}
    options["parquet.compression.codec.zstd.level"] = ZSTD_LEVEL
    return df.write.options(compression="zstd", **options)


def write_parquet(df: DataFrame, path: str, append: bool = False) -> None:
    """Write ZSTD Parquet to a new path, or append. An empty DataFrame keeps its schema."""
    parquet_writer(df).parquet(path, mode="append" if append else "errorifexists")


def write_ordered(df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write globally sorted Parquet, with file names following the sort order."""
    write_parquet(df.orderBy(*sort_columns), path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write Parquet partitioned by `column` to a new path in a single pass."""
    parquet_writer(df).partitionBy(column).parquet(path)


def partition_path(path: str, column: str, value: str | None) -> str:
    """Return the Hive-style partition path for a value, which must not need escaping."""
    return f"{path}/{column}={value or '__HIVE_DEFAULT_PARTITION__'}"


def read_parquet(
    spark: SparkSession, schema: Mapping[str, str], *paths: str
) -> DataFrame:
    """Read Parquet files written by this library, avoiding the cost of schema inference."""
    if not paths:
        columns = (
            f"cast(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
        )
        return spark.sql(f"SELECT {', '.join(columns)} WHERE false")
    return spark.read.schema(to_ddl(schema)).parquet(*paths)
