"""Readers for ledgers and their supporting tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import literal
from ledgermatch.functions.parsing import convert
from ledgermatch.schema import LEDGER_SCHEMA
from ledgermatch.session import run_concurrently
from ledgermatch.sources import files

SWITCH_FILE = "switch_ledger.parquet"
BANK_FILE = "bank_settlement.parquet"
MANIFEST_FILE = "defect_manifest.parquet"


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise `ValueError` listing all missing columns, if there are any."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"required columns are absent: {', '.join(missing_columns)}")


def normalize_ledger(
    df: DataFrame, schema: Mapping[str, str] = LEDGER_SCHEMA
) -> DataFrame:
    """Select the ledger columns by name and cast them. Strings are never trimmed or case-folded.

    A value that cannot be cast fails the job, regardless of the session's ANSI mode. The check is
    a filter so that column pruning cannot remove it for columns that are unused downstream.
    """
    require_columns(df, schema)
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    columns = []
    for name, data_type in schema.items():
        if source_types[name] == data_type:
            columns.append(name)
            continue
        cast_expr = convert(name, source_types[name], data_type)
        error_message = (
            f"concat('cannot read {name} as {data_type}: ', cast({name} AS string))"
        )
        is_castable = f"{name} IS NULL OR {cast_expr} IS NOT NULL"
        df = df.filter(f"assert_true({is_castable}, {error_message}) IS NULL")
        columns.append(f"{cast_expr} AS {name}")
    return df.selectExpr(*columns)


def scan_ledger(
    spark: SparkSession, path: str, schema: Mapping[str, str] = LEDGER_SCHEMA
) -> DataFrame:
    """Read and normalize a Parquet ledger. It may be empty but must exist."""
    files.require_paths(spark, path)
    return normalize_ledger(spark.read.parquet(path), schema)


def read_ledgers(
    spark: SparkSession, folder: str, schema: Mapping[str, str] = LEDGER_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Read the switch ledger and the bank settlement file from a folder."""
    paths = (f"{folder}/{name}" for name in (SWITCH_FILE, BANK_FILE))
    return tuple(
        run_concurrently(
            spark, *(partial(scan_ledger, spark, path, schema) for path in paths)
        )
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a folder without normalizing it."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def received_before(day: date) -> str:
    """Return a SQL predicate matching rows received before the start of `day`."""
    return f"received_at < cast({literal(day)} AS timestamp_ntz)"


def arrival_periods(cutoff_dates: Sequence[date]) -> list[str]:
    """Return predicates that split all rows into `received_at` ranges at ascending cutoff dates."""
    bounds = ["false", *map(received_before, cutoff_dates), "true"]
    return [f"NOT ({start}) AND {end}" for start, end in zip(bounds, bounds[1:])]
