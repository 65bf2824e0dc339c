"""Test helpers for building small ledgers and comparing results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermatch.schema import LEDGER_SCHEMA, to_ddl

BASE_DATE = date(2025, 3, 10)
RECORD_SCHEMA = {"side": "string", **LEDGER_SCHEMA}

# Simulate joins on large inputs by disabling auto-broadcast and partition coalescing.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def date_at_offset(offset):
    return BASE_DATE + timedelta(days=offset)


def make_record(record_id, utr, **values):
    """Build a synthetic ledger row, inferring its side from the first letter of `record_id`."""
    return {
        "side": "SWITCH" if record_id.startswith("S") else "BANK",
        "record_id": record_id,
        "txn_id": 1,
        "utr": utr,
        "amount_minor": 2500,
        "currency": "INR",
        "status": "SETTLED",
        "counterparty": "HILLTOP GROCERS MAIN ROAD",
        "txn_time": datetime(2025, 3, 10, 12),
        "settlement_date": BASE_DATE,
        **values,
    }


def make_df(spark, rows, column_types=RECORD_SCHEMA):
    """Create a DataFrame from dicts with the given column types. Missing keys become null."""
    schema = StructType.fromDDL(to_ddl(column_types))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def ledgers(spark, rows, column_types=LEDGER_SCHEMA):
    """Split rows by side into a switch DataFrame and a bank DataFrame."""
    rows_by_side = (
        [row for row in rows if row["side"] == side] for side in ("SWITCH", "BANK")
    )
    return tuple(make_df(spark, side_rows, column_types) for side_rows in rows_by_side)


def make_distinct_payments(spark, count):
    """Generate clean synthetic payments, each with a unique reference and counterparty."""
    return spark.range(count).selectExpr(
        "id AS txn_id",
        "format_string('PAY%010dTAIL', id) AS utr",
        "100 + id % 977 AS amount_minor",
        "'INR' AS currency",
        "'SETTLED' AS status",
        "format_string('SHOP %010d AND SONS', id) AS counterparty",
        "TIMESTAMP_NTZ '2025-03-01 10:00:00' AS txn_time",
        "date_add(DATE '2025-03-01', int(id % 20)) AS settlement_date",
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def tuples(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns or "*"))
    )


def collect_task_metrics(spark, log_dir, action):
    """Run `action` and return per-task metrics from an event log written to a new `log_dir`."""
    log_dir.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = (
        json.loads(line) for path in log_dir.rglob("events_*") for line in path.open()
    )
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_read_and_shuffled_rows(spark, log_dir, action):
    """Run `action` and return its input and shuffle write row counts."""
    metrics = collect_task_metrics(spark, log_dir, action)
    rows_read = sum(task["Input Metrics"]["Records Read"] for task in metrics)
    return rows_read, sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _to_row_multiset(table):
    def round_if_float(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    rows = table.select(sorted(table.column_names)).to_pylist()
    return Counter(
        tuple((name, round_if_float(value)) for name, value in row.items())
        for row in rows
    )


def assert_equals_sql(df, sql, data_dir):
    """Assert that `df` equals the DuckDB query result, ignoring order, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not (
        extra or missing
    ), f"surplus {list(extra)[:3]}, absent {list(missing)[:3]}"
    return actual.num_rows
