"""Test query plans and hot-key handling for large, skewed ledgers."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgermatch import current_run, publish_run, read_ledgers, reconcile
from ledgermatch.distributed import skew
from ledgermatch.operators import exact, fuzzy
from ledgermatch.queries import book, matching, reporting
from ledgermatch.queries.runs_sql import EXCEPTIONS
from ledgermatch.recovery.cases import compute_ambiguity_shortfall
from ledgermatch.recovery.closest_first import pair_closest_first
from ledgermatch.reports.accounting import with_outcomes
from ledgermatch.session import default_settings
from tests.support import (
    SHUFFLE_JOIN_CONF,
    assert_equals_sql,
    count_read_and_shuffled_rows,
    tuples,
)

HOT_KEY_ROW_COUNT = 20_000


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def cluster_joins(spark):
    with default_settings(spark, SHUFFLE_JOIN_CONF):
        yield


def make_hot_key_rows(spark, side, utr_expr="concat(side, id)"):
    """Generate rows with one counterparty, amount and date; two sides yield 400M candidate pairs."""
    return spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        f"'{side}' AS side",
        "concat(side, '-', id) AS record_id",
        "id AS txn_id",
        f"{utr_expr} AS utr",
        "9900L AS amount_minor",
        "'SETTLED' AS status",
        "'ONE BUSY PAYEE' AS counterparty",
        "DATE '2025-03-03' AS settlement_date",
    )


def make_skewed_records(spark):
    return make_hot_key_rows(spark, "SWITCH").union(make_hot_key_rows(spark, "BANK"))


def largest_task_share(df):
    partition_sizes = tuples(df, "spark_partition_id()")
    return max(partition_sizes.values()) / partition_sizes.total()


def test_exact_pass_uses_one_shuffle_with_partial_aggregation(
    spark, small_book, plan_of
):
    plan = plan_of(book.items(spark, small_book))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_min" in plan and "Join" not in plan


def test_ledgers_bucketed_by_utr_avoid_shuffle(spark, plan_of):
    for side in ("SWITCH", "BANK"):
        ledger_df = make_hot_key_rows(spark, side, "string(id)")
        ledger_df.write.bucketBy(4, "utr").saveAsTable(f"by_utr_{side}")
    records_df = exact.union_ledgers(
        spark.table("by_utr_switch"), spark.table("by_utr_bank"), exact.MATCHING_COLUMNS
    )
    assert "Exchange" not in plan_of(exact.exact_pass(records_df))
    assert tuples(exact.exact_pass(records_df), "outcome") == {
        ("EXACT_MATCH",): HOT_KEY_ROW_COUNT
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (matching.duplicate_keys, {"utr"}),
        (matching.mismatch_exceptions, set(exact.MATCHING_COLUMNS) - {"counterparty"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_book, plan_of, query, columns):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan_of(query(spark, small_book)))
    assert [set(re.findall(r"(\w+):", scan)) for scan in scans] == [columns, columns]


def test_fuzzy_pass_avoids_python_udfs_cross_joins_and_single_partition(
    spark, plan_of, cluster_joins
):
    plan = plan_of(fuzzy.fuzzy_pass(make_skewed_records(spark)))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_hot_blocking_key_is_distributed_across_tasks(spark, cluster_joins):
    assert largest_task_share(fuzzy.fuzzy_pass(make_skewed_records(spark))) < 0.25


def test_large_lookup_join_distributes_hot_key_across_tasks(
    spark, cluster_joins, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = skew.join_lookup(
        skewed_df, spark.range(1000).toDF("key"), ["key"], "left"
    )
    assert largest_task_share(joined_df) < 0.25


def test_outcome_join_distributes_duplicates_across_tasks(
    spark, cluster_joins, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "TILE_ROWS", 100)
    result = reconcile(
        *(make_hot_key_rows(spark, side, "'NOREF'") for side in ("SWITCH", "BANK"))
    )
    assert largest_task_share(with_outcomes(result, ["settlement_date"])) < 0.25


def test_balance_proof_shuffles_exact_matches_once(
    spark, large_book, tmp_path, cluster_joins, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark,
        tmp_path / "events",
        lambda: reporting.balance_proof(spark, large_book).collect(),
    )
    assert rows_shuffled < 1.5 * book.records(spark, large_book).count()


def test_large_inner_lookup_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    shuffled_counts = []
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        skew, "tiled_join", lambda df, *_: shuffled_counts.append(df.count())
    )
    skew.join_lookup(spark.range(300_000), spark.range(0, 300_000, 100), ["id"])
    assert 3000 <= shuffled_counts[0] < 4500


@pytest.mark.parametrize(
    "bank_days", ["1", "1 - 2 * (txn_id % 2)"], ids=["two days", "three days"]
)
def test_skewed_chain_with_interleaved_ids_is_paired_in_parallel(
    spark, cluster_joins, bank_days
):
    shifted_date = F.expr(
        f"date_add(settlement_date, if(side = 'BANK', int({bank_days}), 0))"
    )
    pairs_df = pair_closest_first(
        make_skewed_records(spark).withColumn("settlement_date", shifted_date),
        runs_per_wave=1,
    )
    same_id_suffix = "substring(switch_record_id, 8) = substring(bank_record_id, 6)"
    assert tuples(pairs_df, same_id_suffix, "date_distance") == {
        (True, 1): HOT_KEY_ROW_COUNT
    }
    assert largest_task_share(pairs_df) < 0.25


def test_hot_blocking_key_yields_one_ambiguity_per_switch_record(spark):
    result = reconcile(
        make_hot_key_rows(spark, "SWITCH"), make_hot_key_rows(spark, "BANK")
    )
    exceptions = tuples(result.exceptions(), "exception_class", "bank_record_id")
    assert exceptions == {("AMBIGUOUS", "BANK-0"): HOT_KEY_ROW_COUNT}


def test_hot_blocking_key_is_ranked_and_paired_without_enumerating_all_pairs(spark):
    top_candidates_df = fuzzy.get_top_candidates(make_skewed_records(spark))
    assert tuples(top_candidates_df, "bank_record_id", "switch_candidates") == {
        (record_id, HOT_KEY_ROW_COUNT): HOT_KEY_ROW_COUNT
        for record_id in ("BANK-0", "BANK-1", "BANK-10")
    }
    assert tuples(
        compute_ambiguity_shortfall(make_skewed_records(spark)), "max_pairs"
    ) == {(HOT_KEY_ROW_COUNT,): 1}
    assert pair_closest_first(make_skewed_records(spark)).count() == HOT_KEY_ROW_COUNT


def test_hot_utr_yields_one_exception(spark):
    utr_expr = "if(id % 3 = 0, 'NOREF', string(id))"
    result = reconcile(
        *(make_hot_key_rows(spark, side, utr_expr) for side in ("SWITCH", "BANK"))
    )
    assert tuples(result.exceptions(), "exception_class", "side") == {
        ("DUPLICATE", "BOTH"): 1
    }
    assert result.matches().count() == 2 * HOT_KEY_ROW_COUNT // 3


def test_run_tolerates_task_retries_and_leaves_no_persisted_rdds(
    spark, odd_book, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost by the test")

    flaky_dfs = (
        ledger_df.mapInArrow(fail_first_attempt, ledger_df.schema)
        for ledger_df in read_ledgers(spark, odd_book)
    )
    publish_run(*flaky_dfs, str(tmp_path), book.AS_OF)
    assert_equals_sql(
        current_run(spark, str(tmp_path)).exceptions(), EXCEPTIONS, odd_book
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
