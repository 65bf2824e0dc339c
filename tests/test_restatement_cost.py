"""Test that corrections, reconciliation and restatement minimize full-row I/O and shuffles."""

from datetime import datetime
from pathlib import Path

from ledgermatch import reconcile
from ledgermatch.operators.corrections import corrected_ledgers
from ledgermatch.plans.stores import DailyMatchTable
from ledgermatch.queries.upkeep import restate_changed_dates
from ledgermatch.schema import CORRECTION_SCHEMA, MATCH_SCHEMA
from ledgermatch.session import default_settings
from ledgermatch.sources.workspace import stage
from tests.support import (
    SHUFFLE_JOIN_CONF,
    BASE_DATE,
    date_at_offset,
    make_df,
    ledgers,
    make_record,
    count_read_and_shuffled_rows,
    collect_task_metrics,
    tuples,
)
from tests.test_load_cost import postings


def matches(spark, row_count, days):
    """Generate synthetic matches distributed evenly across `days` dates and four partitions."""
    expr_by_type = {
        "bigint": "id",
        "date": f"date_add(DATE '{BASE_DATE}', int(id % {days}))",
    }
    columns = (
        expr_by_type.get(data_type, f"md5(concat('{name}', id))") + f" AS {name}"
        for name, data_type in MATCH_SCHEMA.items()
    )
    return spark.range(row_count, numPartitions=4).selectExpr(*columns)


def make_correction(record_id, utr, received_day, **overrides):
    """Build a correction that was made and received on the given day of March 2025."""
    timestamps = dict.fromkeys(
        ("changed_at", "received_at"), datetime(2025, 3, received_day)
    )
    return {
        **make_record(record_id, utr),
        "change_id": received_day,
        "is_delete": False,
        **timestamps,
        **overrides,
    }


def write_dataset(spark, output_dir, switch_df, bank_df, corrections):
    switch_df.write.parquet(f"{output_dir}/switch_ledger.parquet")
    bank_df.write.parquet(f"{output_dir}/bank_settlement.parquet")
    make_df(spark, corrections, CORRECTION_SCHEMA).write.parquet(
        f"{output_dir}/ledger_corrections.parquet"
    )
    return str(output_dir)


def test_restatement_scans_ledgers_three_times_and_matches_six_times(spark, tmp_path):
    payment_count = 20_000
    ledger_dfs = (
        postings(spark, side, range(payment_count), copy="all")
        for side in ("SWITCH", "BANK")
    )
    inserts = [
        make_correction(record_id, "A", 31, settlement_date=date_at_offset(-9))
        for record_id in ("S-1", "B-1")
    ]
    data_dir = write_dataset(spark, tmp_path, *ledger_dfs, inserts)
    rows_read, _ = count_read_and_shuffled_rows(
        spark, tmp_path / "events", lambda: restate_changed_dates(spark, data_dir)
    )
    assert rows_read < (3 * 2 + 6.5) * payment_count


def test_restatement_handles_duplicate_ids_and_nulls(spark, tmp_path):
    rows = [
        make_record(f"{side}-{i}", utr, settlement_date=date_at_offset(2 * i))
        for i, utr in enumerate(("A", "B", None, ""))
        for side in "SB"
    ]
    corrections = [
        *[make_correction("S-0", "A", 31)] * 2,
        make_correction("B-1", "B", 31, is_delete=None),
        make_correction("S-3", "", 30, is_delete=True),
        make_correction("S-3", "", 31, settlement_date=date_at_offset(6)),
        {**make_correction("S-2", None, 31, is_delete=True), "record_id": None},
        make_correction("S-2", None, 31, is_delete=True, side=None),
    ]
    data_dir = write_dataset(
        spark, tmp_path, *ledgers(spark, [*rows, rows[0]]), corrections
    )
    assert sorted(tuples(restate_changed_dates(spark, data_dir)).elements()) == [
        (date_at_offset(0), 0, 1, 1, 0, True),
        (date_at_offset(2), 1, 0, 0, 1, True),
        (date_at_offset(4), 1, 1, 0, 0, False),
        (date_at_offset(6), 0, 1, 1, 0, True),
    ]


def test_restating_large_partitions_avoids_full_row_shuffle(spark, tmp_path):
    table = DailyMatchTable(spark, f"{tmp_path}/table")
    row_count = 60_000
    table.restate(matches(spark, row_count, days=2))
    restated_df = matches(spark, row_count + 1, days=2)
    tasks = collect_task_metrics(
        spark, tmp_path / "events", lambda: table.restate(restated_df)
    )
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 100 * row_count
    assert tuples(table.table.read()) == tuples(restated_df)


def test_small_partitions_are_written_as_one_file_each(spark, tmp_path):
    table = DailyMatchTable(spark, str(tmp_path))
    table.restate(matches(spark, 400, days=5))
    assert len(table.table.read().inputFiles()) == 5


def test_restatement_detects_values_moved_between_columns(spark, tmp_path):
    table = DailyMatchTable(spark, str(tmp_path))

    def restate(*utr_pairs):
        rows = [
            {table.DATE: BASE_DATE, "switch_utr": switch, "bank_utr": bank}
            for switch, bank in utr_pairs
        ]
        return table.restate(make_df(spark, rows, MATCH_SCHEMA))

    restate(("A", None), ("AB", "C"), (None, None), ("Z", None))
    summary_df = restate((None, "A"), ("A", "BC"), ("", None), ("Z", None))
    assert tuples(summary_df) == {(BASE_DATE, 4, 4, 3, 3, True): 1}


def test_exact_matches_are_stored_compactly_and_losslessly(spark):
    ledger_dfs = [postings(spark, side, range(20_000)) for side in ("SWITCH", "BANK")]
    compact_df = reconcile(*ledger_dfs).agreed
    full_df = stage(reconcile(*ledger_dfs, store_matches=False).agreed)

    def get_size_bytes(df):
        return sum(
            Path(path.removeprefix("file://")).stat().st_size
            for path in df.inputFiles()
        )

    assert compact_df.dtypes == full_df.dtypes and tuples(compact_df) == tuples(full_df)
    assert get_size_bytes(compact_df) < 0.8 * get_size_bytes(full_df)


def test_corrections_too_large_to_broadcast_shuffle_few_records(spark, tmp_path):
    ledger_dfs = [postings(spark, side, range(50_000)) for side in ("SWITCH", "BANK")]
    change_exprs = (
        "txn_id AS change_id",
        "txn_id % 2 = 0 AS is_delete",
        "txn_time AS changed_at",
    )
    corrections_df = postings(spark, "SWITCH", range(49_500, 50_500)).selectExpr(
        "*", *change_exprs
    )
    with default_settings(spark, SHUFFLE_JOIN_CONF):
        switch_df, _ = corrected_ledgers(*ledger_dfs, corrections_df)
        _, rows_shuffled = count_read_and_shuffled_rows(
            spark, tmp_path / "events", switch_df.count
        )
    assert rows_shuffled < 10_000
    expected_ids = [*range(49_500), *range(49_501, 50_500, 2)]
    assert tuples(switch_df, "txn_id") == {(txn_id,): 1 for txn_id in expected_ids}
