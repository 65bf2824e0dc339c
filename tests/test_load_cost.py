"""Test that the read and shuffle cost of a small load stays roughly constant as history grows."""

import pytest

from ledgermatch.operators.exact import MATCHING_COLUMNS, union_ledgers, exact_pass
from ledgermatch.plans.incremental import IncrementalMatches, OpenItems
from ledgermatch.sources.clustering import build_covering_predicate
from ledgermatch.sources.workspace import stage
from ledgermatch.streaming.alerts import DuplicateAlerts
from ledgermatch.streaming.matching import LiveExceptionQueue, ProvisionalMatches
from ledgermatch.streaming.monitors import DailyTotals
from tests.support import count_read_and_shuffled_rows, collect_task_metrics, tuples


def postings(spark, side, id_range, copy=""):
    """Generate synthetic ledger rows. The bank omits every tenth payment unless `copy` is set."""
    return (
        spark.range(id_range.start, id_range.stop, id_range.step)
        .filter("id % 10 > 0" if side == "BANK" and not copy else "true")
        .selectExpr(
            f"'{side}' AS side",
            f"concat(side, md5(string(id)), '{copy}') AS record_id",
            "id AS txn_id",
            "concat('PAY', sha(string(id))) AS utr",
            "pmod(xxhash64(id), 10000000) AS amount_minor",
            "'INR' AS currency",
            "'SETTLED' AS status",
            "concat('SHOP ', id % 50) AS counterparty",
            "TIMESTAMP_NTZ '2025-03-01 10:00:00' AS txn_time",
            "DATE '2025-03-01' AS settlement_date",
            "txn_time AS received_at",
        )
    )


def increments(spark, folder, switch, bank, late):
    matches = IncrementalMatches(spark, folder)
    matches.load(1, switch, bank)
    return lambda: matches.load(2, late.limit(0), late)


def totals(spark, folder, switch, bank, late):
    job = DailyTotals(spark, folder)
    job.create(switch, bank)
    cdc_exprs = ("txn_id AS change_id", "false AS is_delete", "txn_time AS changed_at")
    return lambda: job.store(
        postings(spark, "SWITCH", range(2)).selectExpr("*", *cdc_exprs), 1
    )


def make_stream_setup(job_class):
    def prepare(spark, folder, switch, bank, late):
        job = job_class(spark, folder)
        job.store(switch.union(bank), 1)
        return lambda: job.store(late, 2)

    return prepare


@pytest.mark.parametrize(
    "prepare",
    [
        increments,
        totals,
        make_stream_setup(ProvisionalMatches),
        make_stream_setup(DuplicateAlerts),
    ],
    ids=["increments", "totals", "provisional matches", "duplicate alerts"],
)
def test_small_load_cost_is_stable_with_10x_history(spark, tmp_path, prepare):
    costs = []
    for num_payments in (20_000, 200_000):
        history_dfs = (
            postings(spark, side, range(num_payments)) for side in ("SWITCH", "BANK")
        )
        late_df = postings(spark, "BANK", range(10, 12), copy="late")
        run_load = prepare(spark, f"{tmp_path}/{num_payments}", *history_dfs, late_df)
        costs.append(
            count_read_and_shuffled_rows(
                spark, tmp_path / f"events-{num_payments}", run_load
            )
        )
    assert all(
        0 < scaled_cost < 1.5 * baseline_cost
        for baseline_cost, scaled_cost in zip(*costs)
    )


@pytest.mark.parametrize(
    "value",
    [
        "concat('it''s\\\\', id * 7919)",
        "id * id - 500",
        "date_add(DATE '2025-01-01', int(id))",
    ],
)
@pytest.mark.parametrize("rows", [0, 3, 400])
def test_covering_predicate_keeps_all_keys_and_is_exact_for_small_sets(
    spark, value, rows
):
    df = spark.range(2000).selectExpr("id", f"if(id = 5, NULL, {value}) AS key")
    target_filter = f"id % 5 = 0 AND id < {5 * rows}"
    filtered_df = df.filter(build_covering_predicate(df.filter(target_filter), "key"))
    assert filtered_df.filter(target_filter).count() == rows and (
        rows > 64 or filtered_df.count() == rows
    )


def test_load_does_not_collect_references_to_driver(spark, tmp_path):
    num_payments = 40_000
    switch_df, bank_df = (
        postings(spark, side, range(num_payments)) for side in ("SWITCH", "BANK")
    )
    matches = IncrementalMatches(spark, f"{tmp_path}/matches")
    matches.load(1, switch_df, bank_df.limit(0))
    tasks = collect_task_metrics(
        spark, tmp_path / "events", lambda: matches.load(2, switch_df.limit(0), bank_df)
    )
    task_overhead_bytes = 15_000
    assert (
        sum(max(task["Result Size"] - task_overhead_bytes, 0) for task in tasks)
        < 80 * num_payments
    )
    assert tuples(matches.history(), "first_load", "still_matched") == {
        (2, True): 36_000
    }


def test_load_with_scattered_keys_avoids_full_history_shuffle(spark, tmp_path):
    num_payments = 100_000
    history_dfs = (
        postings(spark, side, range(num_payments)) for side in ("SWITCH", "BANK")
    )
    late_df = postings(spark, "BANK", range(0, num_payments, 199), copy="late")
    run_load = increments(spark, f"{tmp_path}/matches", *history_dfs, late_df)
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, tmp_path / "events", run_load
    )
    assert rows_shuffled < num_payments / 2


def test_initial_load_does_not_shuffle_matches(spark, tmp_path):
    num_payments = 50_000
    switch_df = postings(spark, "SWITCH", range(num_payments))
    bank_df = postings(spark, "BANK", range(num_payments), copy="all")
    matches = IncrementalMatches(spark, f"{tmp_path}/matches")
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, tmp_path / "events", lambda: matches.load(1, switch_df, bank_df)
    )
    # Each payment shuffles two records for matching and one summary row for the sorted write.
    assert rows_shuffled < 3.5 * num_payments
    assert matches.matches().count() == num_payments


def test_load_with_scattered_keys_scans_history_once(spark, tmp_path):
    num_payments = 100_000
    history_dfs = (
        postings(spark, side, range(num_payments), copy="all")
        for side in ("SWITCH", "BANK")
    )
    late_df = postings(spark, "BANK", range(0, num_payments, 200), copy="late")
    run_load = increments(spark, f"{tmp_path}/matches", *history_dfs, late_df)
    rows_read, _ = count_read_and_shuffled_rows(spark, tmp_path / "events", run_load)
    assert rows_read < 1.5 * num_payments
    match_history_df = IncrementalMatches(spark, f"{tmp_path}/matches").history()
    assert tuples(match_history_df, "first_load", "last_load") == {
        (1, 1): 500,
        (1, 2): num_payments - 500,
    }


def test_covering_predicate_is_built_without_shuffling_keys(spark, tmp_path):
    df = postings(spark, "SWITCH", range(100_000))
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, tmp_path / "events", lambda: build_covering_predicate(df, "utr")
    )
    assert rows_shuffled < 1000


@pytest.mark.parametrize("column", ["amount_minor", "settlement_date"])
def test_single_range_predicate_is_built_in_one_scan(spark, tmp_path, column):
    df = stage(postings(spark, "SWITCH", range(5000)))
    rows_read, _ = count_read_and_shuffled_rows(
        spark, tmp_path / "events", lambda: build_covering_predicate(df, column)
    )
    assert rows_read == 5000
    assert df.filter(build_covering_predicate(df, column)).count() == 5000


def test_live_queue_bounds_rows_read_for_large_and_small_batches(spark, tmp_path):
    job = LiveExceptionQueue(spark, f"{tmp_path}/live queue")
    num_payments = 100_000

    def measure_rows_read(batch_id, switch_ids, bank_ids):
        ledger_dfs = postings(spark, "SWITCH", switch_ids), postings(
            spark, "BANK", bank_ids, "all"
        )
        batch_df = stage(exact_pass(union_ledgers(*ledger_dfs, MATCHING_COLUMNS)))
        return count_read_and_shuffled_rows(
            spark,
            tmp_path / f"events-{batch_id}",
            lambda: job.store(batch_df, batch_id),
        )[0]

    first_ids, second_ids, unsettled_ids = (
        range(n * num_payments, (n + 1) * num_payments) for n in range(3)
    )
    assert measure_rows_read(1, first_ids, first_ids[100:]) < 1.5 * num_payments
    assert measure_rows_read(2, second_ids, second_ids[100:]) < 3.5 * num_payments
    measure_rows_read(3, unsettled_ids, range(0))
    assert measure_rows_read(4, first_ids[:2], first_ids[:2]) < num_payments / 4
    assert tuples(job.result(), "exception_class") == {
        ("MISSING_IN_BANK",): num_payments + 198
    }


def test_open_items_do_not_materialize_exact_matches(spark, tmp_path):
    num_payments = 20_000
    ledger_dfs = (
        postings(spark, side, range(num_payments)) for side in ("SWITCH", "BANK")
    )
    changed_df = stage(exact_pass(union_ledgers(*ledger_dfs, MATCHING_COLUMNS)))
    open_items = OpenItems(spark, f"{tmp_path}/items")
    tasks = collect_task_metrics(
        spark, tmp_path / "events", lambda: open_items.revise(1, changed_df)
    )
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in tasks)
        < num_payments / 2
    )
    assert tuples(open_items.table.read(), "outcome") == {
        ("MISSING_IN_BANK",): num_payments // 10
    }
