"""Test the partial netting search with known payout totals and brute-force checks."""

from collections import defaultdict
from itertools import combinations
from random import Random

from ledgermatch.queries import proposals
from ledgermatch.queries.matching_sql import RECORDS_WITHOUT_CANDIDATES
from ledgermatch.recovery.netting import find_partial_netting
from tests.support import (
    date_at_offset,
    collect_dicts,
    make_df,
    make_record,
    run_sql,
    tuples,
)


def assert_sound_and_complete(result_df, input_rows):
    """Assert that each matched payout equals the sum of its payments and no payment is reused.

    For unexplained payouts, check by brute force that no two unmatched candidates sum to the amount.
    """
    required_columns = ("counterparty", "currency", "settlement_date")
    eligible_by_id = {
        row["record_id"]: row
        for row in input_rows
        if row["status"] == "SETTLED"
        and row["amount_minor"]
        and None not in map(row.get, required_columns)
    }
    results_by_payout = defaultdict(list)
    for result_row in collect_dicts(result_df):
        results_by_payout[result_row["bank_record_id"]].append(result_row)
    matched_ids = [
        result_row["switch_record_id"]
        for group in results_by_payout.values()
        for result_row in group
    ]
    matched_ids = [record_id for record_id in matched_ids if record_id]
    assert len(matched_ids) == len(set(matched_ids)) > 0
    assert results_by_payout.keys() == {
        key for key, row in eligible_by_id.items() if row["side"] == "BANK"
    }

    for bank_id, group in results_by_payout.items():
        payout = eligible_by_id[bank_id]
        candidate_amounts = {
            key: row["amount_minor"]
            for key, row in eligible_by_id.items()
            if (row["side"], row["currency"]) == ("SWITCH", payout["currency"])
            and row["counterparty"][:16] == payout["counterparty"][:16]
            and 0 <= (payout["settlement_date"] - row["settlement_date"]).days <= 2
        }
        if group[0]["finding"] == "UNEXPLAINED":
            unmatched_amounts = [
                amount
                for key, amount in candidate_amounts.items()
                if key not in matched_ids
            ]
            assert payout["amount_minor"] not in map(
                sum, combinations(unmatched_amounts, 2)
            )
        else:
            assert (
                sum(
                    candidate_amounts[result_row["switch_record_id"]]
                    for result_row in group
                )
                == payout["amount_minor"]
            )
            assert (
                {result_row["netted_rows"] for result_row in group}
                == {len(group)}
                != {1}
            )


def test_netting_is_sound_and_complete_on_edge_case_data(spark, odd_book):
    unmatched_rows = run_sql(RECORDS_WITHOUT_CANDIDATES, odd_book).to_pylist()
    assert_sound_and_complete(
        proposals.partial_netting_search(spark, odd_book), unmatched_rows
    )


def test_payment_is_assigned_to_at_most_one_payout(spark):
    rng = Random(7)
    rows = [
        make_record(
            f"{side}-{i}",
            None,
            amount_minor=rng.randrange(-3, amount_limit),
            counterparty=f"SHOP {i % 4}",
            settlement_date=date_at_offset(rng.randrange(6)),
        )
        for side, count, amount_limit in (("S", 70, 12), ("B", 30, 30))
        for i in range(count)
    ]
    assert_sound_and_complete(find_partial_netting(make_df(spark, rows)), rows)


def test_finds_settlement_batches_in_large_candidate_pools(spark):
    amounts = Random(8).sample(range(2, 10**6, 2), 600)
    # Each entry is (payee, settled payment amounts, expected finding).
    payouts = [
        ("ONCE", amounts, "WHOLE_DAY"),
        ("TWICE", amounts[:250], "BEFORE_CUT_OFF"),
        ("TWICE", amounts[250:], "AFTER_CUT_OFF"),
        ("THRICE", amounts[:100], "BEFORE_CUT_OFF"),
        ("THRICE", amounts[100:450], "BETWEEN_CUT_OFFS"),
        ("THRICE", amounts[450:], "AFTER_CUT_OFF"),
        ("OVERLAPPING", amounts[200:], "AFTER_CUT_OFF"),
        ("OVERLAPPING", amounts[:250], "UNEXPLAINED"),
        ("ALL BUT ONE", amounts[:77] + amounts[78:], "HELD_BACK"),
        ("SCATTERED", amounts[::3], "UNEXPLAINED"),
    ]
    rows = [
        make_record(
            f"B-{i}", None, counterparty=payee, amount_minor=sum(settled_amounts)
        )
        for i, (payee, settled_amounts, _) in enumerate(payouts)
    ] + [
        make_record(f"S {payee} {i:03d}", None, counterparty=payee, amount_minor=amount)
        for payee in {payee for payee, _, _ in payouts}
        for i, amount in enumerate(amounts)
    ]
    result_df = find_partial_netting(make_df(spark, rows))
    assert tuples(result_df, "bank_record_id", "finding", "amount_minor") == {
        (f"B-{i}", finding, amount): 1
        for i, (_, settled_amounts, finding) in enumerate(payouts)
        for amount in ([None] if finding == "UNEXPLAINED" else settled_amounts)
    }


def test_handles_dense_pool_with_many_competing_payouts(spark):
    rng = Random(9)
    rows = [
        make_record(f"{side}-{i}", None, amount_minor=amount)
        for side in "SB"
        for i, amount in enumerate(rng.sample(range(1, 400), 200))
    ]
    assert_sound_and_complete(find_partial_netting(make_df(spark, rows)), rows)


def test_finds_two_payment_sums_regardless_of_pool_size(spark):
    rows, pool_sizes = [], (28, 29, 10_000)
    for size in pool_sizes:
        amounts = Random(size).sample(range(10, 10**6, 10), size)
        amounts[3], amounts[20] = 500_001, 700_002
        amounts = {f"S {size} {i:05d}": amount for i, amount in enumerate(amounts)}
        rows += [
            make_record(
                record_id, None, counterparty=f"POOL {size}", amount_minor=amount
            )
            for record_id, amount in {**amounts, f"B-{size}": 1_200_003}.items()
        ]
    result_df = find_partial_netting(make_df(spark, rows))
    assert tuples(
        result_df, "bank_record_id", "finding", "rival_sums", "amount_minor"
    ) == {
        (f"B-{size}", "TWO_PAYMENTS", 0, amount): 1
        for size in pool_sizes
        for amount in (500_001, 700_002)
    }


def test_equal_batches_and_payouts_match_one_to_one(spark):
    # Each entry is (payee, side, row count, amount, day offset).
    groups = [
        ("TWO DAYS", "S", 40, 100, 0),
        ("TWO DAYS", "S", 40, 100, 1),
        ("TWO DAYS", "B", 2, 4000, 1),
        ("IN THREES", "S", 3000, 100, 0),
        ("IN THREES", "B", 1001, 300, 0),
        ("IN PAIRS", "S", 1000, 7, 0),
        ("IN PAIRS", "S", 1000, 11, 1),
        ("IN PAIRS", "B", 1000, 18, 2),
    ]
    rows = [
        make_record(f"{side} {payee} {offset} {i}", None, counterparty=payee)
        | {"amount_minor": amount, "settlement_date": date_at_offset(offset)}
        for payee, side, count, amount, offset in groups
        for i in range(count)
    ]
    result_df = find_partial_netting(make_df(spark, rows))
    assert tuples(result_df, "payout_minor", "netted_rows") == {
        (4000, 40): 80,
        (300, 3): 3000,
        (300, 0): 1,
        (18, 2): 2000,
    }
    assert set(tuples(result_df, "switch_record_id").values()) == {1}
    assert set(tuples(result_df.filter("netted_rows = 40"), "finding")) == {
        ("WHOLE_DAY",)
    }
