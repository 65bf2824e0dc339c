"""Test stored results across incremental loads, corrections, decisions, replays and restarts."""

from pathlib import Path
from random import Random

import pytest

from ledgermatch import FuzzyRule, read_ledgers, reconcile
from ledgermatch.plans.feed import QUARANTINE_FILE, load_feed
from ledgermatch.plans.incremental import IncrementalMatches
from ledgermatch.plans.jobs import MATCHES_FILE, StoredRun
from ledgermatch.plans.stores import (
    DailyMatchTable,
    ExceptionHistory,
    LedgerStore,
    MatchStore,
)
from ledgermatch.queries.intake_sql import FEED_REJECTS
from ledgermatch.queries.upkeep_sql import CORRECTED_RECORDS
from ledgermatch.reports.accounting import (
    BalanceError,
    build_balance_proof,
    validate_balance_proof,
)
from ledgermatch.schema import EXCEPTION_SCHEMA, MATCH_SCHEMA
from ledgermatch.sources.ledgers import read_table
from tests.support import (
    assert_equals_sql,
    date_at_offset,
    make_df,
    ledgers,
    make_record,
    tuples,
)

COUPLE = ("switch_record_id", "bank_record_id")


def test_incremental_loads_create_retract_and_restore_matches(spark, tmp_path):
    loads = [
        [make_record("S-1", "A"), make_record("S-9", "Z"), make_record("B-9", "Z")],
        [make_record("B-1", "a", settlement_date=date_at_offset(1))],
        [
            make_record("S-2", "RIVAL", settlement_date=date_at_offset(2)),
            make_record("B-8", "Z"),
        ],
        [make_record("B-2", "RIVAL", amount_minor=1)],
    ]
    expected_by_load = [["S-9"], ["S-1", "S-9"], [], ["S-1"]]
    for load_number, (rows, expected) in enumerate(
        zip(loads, expected_by_load), start=1
    ):
        store = IncrementalMatches(spark, str(tmp_path))
        store.load(load_number, *ledgers(spark, rows))
        store.load(load_number, *ledgers(spark, rows))
        assert (
            sorted(row.switch_record_id for row in store.matches().collect())
            == expected
        )
    assert tuples(
        store.history(), *COUPLE, "first_load", "last_load", "still_matched"
    ) == {
        ("S-1", "B-1", 2, 4, True): 1,
        ("S-9", "B-9", 1, 2, False): 1,
    }
    with pytest.raises(ValueError, match="load 5 must come before"):
        store.load(6, *ledgers(spark, []))


def test_match_history_handles_null_utrs_duplicate_ids_and_empty_load(spark, tmp_path):
    def make_pair(record_number, utr, **overrides):
        return [
            make_record(f"{side}-{record_number}", utr, **overrides) for side in "SB"
        ]

    loads = [
        [
            *make_pair(1, "A"),
            make_record("S-2", ""),
            *make_pair(3, None, amount_minor=3),
        ],
        [
            *make_pair(1, "B"),
            make_record("B-2", ""),
            *make_pair(4, "D", counterparty=None, txn_id=None),
        ],
        [],
        [
            make_record("B-5", "A"),
            make_record("B-6", "B"),
            make_record("B-2", ""),
            make_record("S-7", None),
        ],
        [make_record("S-8", ""), *make_pair(4, "D"), *make_pair(9, "E", status=None)],
    ]
    store = IncrementalMatches(spark, f"{tmp_path}/7-day book")
    for load_number, rows in enumerate(loads, start=1):
        store.load(load_number, *ledgers(spark, rows))
    assert tuples(store.history(), *COUPLE, "first_load", "last_load") == {
        ("S-1", "B-1", 2, 3): 1,
        ("S-2", "B-2", 2, 3): 1,
        ("S-3", "B-3", 1, 3): 1,
        ("S-4", "B-4", 2, 4): 1,
    }


def test_incremental_loads_with_chained_fuzzy_candidates_match_full_run(
    spark, tmp_path
):
    rng, rule = Random(2), FuzzyRule(max_days=2)
    rows = [
        make_record(
            f"{rng.choice('SB')}-{i}",
            str(rng.randrange(6000)),
            amount_minor=rng.randrange(60),
            settlement_date=date_at_offset(rng.randrange(50)),
        )
        for i in range(2000)
    ]
    store = IncrementalMatches(spark, str(tmp_path), rule)
    for load_number, load in enumerate(
        (rows[:1800], rows[1800:1900], rows[1900:]), start=1
    ):
        store.load(load_number, *ledgers(spark, load))
    full_run = reconcile(*ledgers(spark, rows), rule=rule)
    assert tuples(store.matches()) == tuples(full_run.matches())
    assert tuples(store.open_items.table.read(), *full_run.contested.columns) == tuples(
        full_run.contested
    )
    assert not store.history().filter("NOT still_matched").isEmpty()


def test_corrections_are_order_independent_and_idempotent(spark, odd_book, tmp_path):
    corrections_df = read_table(spark, odd_book, "ledger_corrections")
    store = LedgerStore(spark, str(tmp_path))
    store.create(*read_ledgers(spark, odd_book))
    for version, batch_filter in enumerate(
        ("change_id % 2 = 0", "true", "change_id % 3 = 0"), start=1
    ):
        applied_df = store.merge(version, corrections_df.filter(batch_filter))
    assert applied_df.isEmpty()
    assert_equals_sql(store.records(), CORRECTED_RECORDS, odd_book)


def test_exceptions_are_opened_resolved_and_reopened(spark, tmp_path):
    history = ExceptionHistory(spark, str(tmp_path))

    def merge_and_get_states(version, record_ids):
        exceptions = [
            {"exception_class": "MISSING_IN_BANK", "switch_record_id": r}
            for r in record_ids
        ]
        history.merge(version, make_df(spark, exceptions, EXCEPTION_SCHEMA))
        return dict(
            tuples(history.table.read(), "switch_record_id", "state").elements()
        )

    assert merge_and_get_states(1, "ab") == {"a": "NEW", "b": "NEW"}
    assert merge_and_get_states(2, "bc") == {"a": "RESOLVED", "b": "OPEN", "c": "NEW"}
    assert merge_and_get_states(2, "bc") == {"a": "RESOLVED", "b": "OPEN", "c": "NEW"}
    assert merge_and_get_states(3, "ac") == {"a": "NEW", "b": "RESOLVED", "c": "OPEN"}


def test_restatement_overwrites_only_changed_partitions(spark, tmp_path):
    table = DailyMatchTable(spark, str(tmp_path))

    def make_matches(*offsets_and_amounts):
        rows = [
            {
                "switch_record_id": "S-1",
                table.DATE: date_at_offset(offset),
                "amount_minor": amount,
            }
            for offset, amount in offsets_and_amounts
        ]
        return make_df(spark, rows, MATCH_SCHEMA)

    def get_file_mtimes(offset):
        paths = (
            path
            for path in table.table.read().inputFiles()
            if f"={date_at_offset(offset)}/" in path
        )
        return {
            path: Path(path.removeprefix("file://")).stat().st_mtime_ns
            for path in paths
        }

    table.restate(make_matches((0, None), (1, 10), (2, 10)))
    unchanged_files = get_file_mtimes(0)
    replaced_files = get_file_mtimes(1)
    restated_df = make_matches((0, None), (1, 11), (3, 10))
    assert sorted(tuples(table.restate(restated_df))) == [
        (date_at_offset(0), 1, 1, 0, 0, False),
        (date_at_offset(1), 1, 1, 1, 1, True),
        (date_at_offset(2), 1, 0, 0, 1, True),
        (date_at_offset(3), 0, 1, 1, 0, True),
    ]
    assert tuples(table.table.read()) == tuples(restated_df)
    assert unchanged_files and get_file_mtimes(0) == unchanged_files
    assert replaced_files.keys().isdisjoint(get_file_mtimes(1)) and not get_file_mtimes(
        2
    )


def test_manual_link_is_idempotent_and_can_be_overridden(spark, tmp_path):
    switch_df, bank_df = ledgers(
        spark, [make_record("S-1", "A"), make_record("B-1", "B", amount_minor=7)]
    )
    make_df(spark, [], MATCH_SCHEMA).write.parquet(f"{tmp_path}/{MATCHES_FILE}")
    store = MatchStore(StoredRun(spark, str(tmp_path)))
    decisions_df = spark.sql(
        """SELECT decision_id, 'S-1' AS switch_record_id, 'B-1' AS bank_record_id, verdict,
            'desk' AS reviewer, TIMESTAMP_NTZ '2025-03-01' AS decided_at
        FROM VALUES (1L, 'SAME'), (2L, 'DIFFERENT') AS log(decision_id, verdict)"""
    )
    for _ in range(2):
        store.apply_decisions(
            decisions_df.filter("decision_id = 1"), switch_df, bank_df
        )
        stored_matches = tuples(store.matches(), *COUPLE, "match_reason")
        assert stored_matches == {("S-1", "B-1", "MANUAL_DECISION 1"): 1}
    store.apply_decisions(decisions_df, switch_df, bank_df)
    assert store.matches().isEmpty()


def test_invalid_messages_are_quarantined_once_and_unchanged(spark, odd_book, tmp_path):
    messages_df = read_table(spark, odd_book, "ledger_feed")
    quarantine_df = spark.read.parquet(
        f"{load_feed(messages_df, str(tmp_path))}/{QUARANTINE_FILE}"
    )
    rejected_sql = f"SELECT DISTINCT * FROM ledger_feed SEMI JOIN ({FEED_REJECTS}) USING (message_id)"
    assert assert_equals_sql(quarantine_df, rejected_sql, odd_book) > 0
    with pytest.raises(ValueError, match="currency"):
        load_feed(messages_df.drop("currency"), str(tmp_path))


def test_balance_proof_with_missing_row_fails_validation(spark):
    rows = [
        make_record("S-1", "A"),
        make_record("B-1", "A"),
        make_record("S-2", "B", currency=None),
    ]
    result = reconcile(*ledgers(spark, rows), carry=["currency"])
    with pytest.raises(BalanceError):
        validate_balance_proof(
            build_balance_proof(result).filter("outcome = 'EXACT_MATCH'"),
            result.records,
        )
