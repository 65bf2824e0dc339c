"""Test the recovery algorithms that SQL cannot express against brute-force Python references."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from ledgermatch import FuzzyRule
from ledgermatch.functions.kernels import match_runs
from ledgermatch.queries import proposals
from ledgermatch.queries.matching_sql import EXACT_RESIDUALS
from ledgermatch.recovery.cases import (
    find_ambiguity_clusters,
    compute_ambiguity_shortfall,
)
from ledgermatch.recovery.closest_first import pair_closest_first
from ledgermatch.recovery.links import EVIDENCE_TYPES, select_mutual_best_pairs
from ledgermatch.recovery.typos import find_typo_pairs
from tests.support import date_at_offset, make_df, make_record, run_sql, tuples

COUPLE = ("switch_record_id", "bank_record_id")


def make_dense_residuals(seed, count=400):
    """Generate residuals with few distinct amounts, biasing sides to alternate days to form chains."""
    rng = Random(seed)
    rows = []
    for record_number in rng.sample(range(5000), count):
        offset = rng.randrange(14)
        side = "SB"[(offset + (rng.random() < 0.2)) % 2]
        overrides = {
            "amount_minor": rng.choice([100, 100, 200, rng.randrange(25), None]),
            "settlement_date": None if rng.random() < 0.03 else date_at_offset(offset),
        }
        rows.append(
            make_record(f"{side}-{record_number}", str(record_number), **overrides)
        )
    return rows


def find_candidate_pairs(rows, max_days=1):
    """Return every candidate pair as (date distance, switch record ID, bank record ID)."""
    required_columns = ("amount_minor", "counterparty", "settlement_date")
    complete_rows = [
        row for row in rows if all(row[name] is not None for name in required_columns)
    ]
    switch, bank = (
        [row for row in complete_rows if row["side"] == side]
        for side in ("SWITCH", "BANK")
    )
    return [
        (distance, s["record_id"], b["record_id"])
        for s, b in product(switch, bank)
        if s["amount_minor"] == b["amount_minor"]
        and s["counterparty"][:16] == b["counterparty"][:16]
        and (distance := abs((s["settlement_date"] - b["settlement_date"]).days))
        <= max_days
    ]


def match_greedily(rows):
    candidates = sorted(find_candidate_pairs(rows))
    degrees = Counter(record_id for _, *pair in candidates for record_id in pair)
    matched_ids, matches = set(), Counter()
    for distance, switch_id, bank_id in candidates:
        if matched_ids.isdisjoint((switch_id, bank_id)):
            matched_ids.update((switch_id, bank_id))
            matches[
                switch_id, bank_id, distance, degrees[switch_id] + degrees[bank_id] > 2
            ] = 1
    return matches


def group_into_cases(rows, max_days):
    """Return each ambiguity case as a mapping of switch record ID to candidate bank record IDs."""
    candidates = defaultdict(set)
    for _, switch_id, bank_id in find_candidate_pairs(rows, max_days):
        candidates[switch_id].add(bank_id)
    groups = []
    for switch_id, bank_ids in candidates.items():
        connected = [
            group for group in groups if any(bank_ids & ids for ids in group.values())
        ]
        groups = [group for group in groups if group not in connected]
        groups.append(
            {
                switch_id: bank_ids,
                **{k: v for group in connected for k, v in group.items()},
            }
        )
    return [group for group in groups if sum(map(len, group.values())) > 1]


def max_matching_size(candidates):
    switch_by_bank = {}

    def augment(switch_id, visited):
        for bank_id in candidates[switch_id]:
            if bank_id not in visited:
                visited.add(bank_id)
                if bank_id not in switch_by_bank or augment(
                    switch_by_bank[bank_id], visited
                ):
                    switch_by_bank[bank_id] = switch_id
                    return True
        return False

    return sum(augment(switch_id, set()) for switch_id in candidates)


def compute_shortfalls(rows, max_days=1):
    amounts = {row["record_id"]: row["amount_minor"] for row in rows}
    shortfalls = Counter()
    for case in group_into_cases(rows, max_days):
        max_pairs = max_matching_size(case)
        amount = amounts[min(case)]
        bank_ids = set().union(*case.values())
        surplus = len(case) - max_pairs
        shortfalls[
            min(case),
            amount,
            max_pairs,
            surplus,
            len(bank_ids) - max_pairs,
            surplus * amount,
        ] = 1
    return shortfalls


@pytest.fixture(scope="module")
def odd_residuals(odd_book):
    return run_sql(EXACT_RESIDUALS, odd_book).to_pylist()


def test_closest_first_pairing_matches_greedy_reference(spark, odd_book, odd_residuals):
    assert tuples(proposals.closest_first_pairing(spark, odd_book)) == match_greedily(
        odd_residuals
    )


@pytest.mark.parametrize(("seed", "runs_per_wave"), [(1, 50_000), (2, 6)])
def test_long_chain_pairing_matches_greedy_reference(spark, seed, runs_per_wave):
    rows = make_dense_residuals(seed)
    pairs_df = pair_closest_first(make_df(spark, rows), runs_per_wave=runs_per_wave)
    assert tuples(pairs_df) == match_greedily(rows)


def test_ambiguity_shortfall_agrees_with_maximum_matching(
    spark, odd_book, odd_residuals
):
    assert tuples(proposals.ambiguity_shortfall(spark, odd_book)) == compute_shortfalls(
        odd_residuals
    )


@pytest.mark.parametrize("max_days", [0, 1, 3])
def test_clusters_and_shortfalls_match_reference_across_date_tolerances(
    spark, max_days
):
    rows = make_dense_residuals(max_days)
    rule = FuzzyRule(max_days)
    assert tuples(
        compute_ambiguity_shortfall(make_df(spark, rows), rule)
    ) == compute_shortfalls(rows, max_days)
    assert tuples(
        find_ambiguity_clusters(make_df(spark, rows), rule), "record_id", "case_id"
    ) == {
        (record_id, min(case)): 1
        for case in group_into_cases(rows, max_days)
        for record_id in set(case).union(*case.values())
    }


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for source_char in source:
        previous, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous[i + 1] + 1,
                    previous[i] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "comparisons_per_row"), [(2, 32), (2, 2), (1, 1)]
)
def test_typo_search_finds_all_pairs_in_skewed_buckets(
    spark, max_edits, comparisons_per_row
):
    rng = Random(5)
    # Generate references that share a long substring at varying offsets.
    noise = (
        "".join(rng.choices("01\U0001d4ac", k=rng.randrange(5))) for _ in range(300)
    )
    utrs = sorted(
        {f"{chars[:1]}CHANNEL250{chars[1:]}{rng.choice('Z0')}" for chars in noise}
    )
    rows = [make_record(f"{rng.choice('SB')}-{i}", utr) for i, utr in enumerate(utrs)]
    pairs_df = find_typo_pairs(
        make_df(spark, rows), max_edits, comparisons_per_row=comparisons_per_row
    )
    assert tuples(pairs_df, "switch_record_id", "bank_record_id", "edit_distance") == {
        (s["record_id"], b["record_id"], distance): 1
        for s, b in product(rows, rows)
        if (s["side"], b["side"]) == ("SWITCH", "BANK")
        and (distance := edit_distance(s["utr"], b["utr"])) <= max_edits
    }


def test_selects_only_untied_mutual_best_pairs(spark):
    rng = Random(9)
    candidates = [
        tuple(rng.randrange(limit) for limit in (60, 60, 3)) for _ in range(120)
    ]
    schema = dict.fromkeys([*COUPLE, "rank"], "bigint")
    best_df = select_mutual_best_pairs(
        make_df(spark, [dict(zip(schema, row)) for row in candidates], schema)
    )
    assert tuples(best_df) == {
        (s, b, rank): 1
        for s, b, rank in candidates
        if all(
            rank < other_rank
            for *pair, other_rank in candidates
            if (pair[0] == s) != (pair[1] == b)
        )
        and all(
            rank <= other_rank for *pair, other_rank in candidates if pair == [s, b]
        )
    }


def test_proposed_links_pair_records_of_the_same_transaction(spark, large_book):
    records = run_sql(EXACT_RESIDUALS, large_book).to_pylist()
    txn_ids = {row["record_id"]: row["txn_id"] for row in records}
    links = list(tuples(proposals.proposed_links(spark, large_book)).elements())
    assert len({record_id for link in links for record_id in link[:2]}) == 2 * len(
        links
    )
    for evidence_type in EVIDENCE_TYPES:
        txn_pairs = [
            (txn_ids[s], txn_ids[b])
            for s, b, evidence in links
            if evidence == evidence_type
        ]
        is_correct = [
            left == right for left, right in txn_pairs if None not in (left, right)
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


@settings(database=None, deadline=None)
@given(
    some.lists(some.tuples(some.integers(0, 5), some.integers(1, 4))),
    some.integers(1, 3),
)
def test_matching_in_waves_equals_single_pass(days_and_sizes, runs_per_wave):
    runs = []
    for position, (offset, size) in enumerate(days_and_sizes):
        prior_sizes = [run["size"] for run in runs if run["day"] == offset]
        side = "BANK" if offset % 2 else "SWITCH"
        run_fields = {
            "run_no": len(prior_sizes),
            "place": sum(prior_sizes),
            "size": size,
        }
        runs.append({"position": position, "side": side, "day": offset, **run_fields})

    matched_ranges, cursors = [], [
        {"day": offset, "next_run": 0, "next_place": 0} for offset in range(6)
    ]
    while cursors:
        wave = [
            run
            | {"place": (start := max(run["place"], cursor["next_place"]))}
            | {
                "size": run["size"] + run["place"] - start,
                "has_more": run_offset == runs_per_wave - 1,
            }
            for run, cursor in product(runs, cursors)
            if run["day"] == cursor["day"]
            and 0 <= (run_offset := run["run_no"] - cursor["next_run"]) < runs_per_wave
        ]
        wave_ranges, cursors = match_runs(wave)
        matched_ranges += wave_ranges
    assert (matched_ranges, []) == match_runs(
        [run | {"has_more": False} for run in runs]
    )
