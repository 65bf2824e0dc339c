"""Tests that each estimate is within its stated error bound of the exact value."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import sqrt

import pytest

from ledgermatch.queries import estimates
from ledgermatch.queries.book_sql import RECONCILIATION_CTE
from ledgermatch.queries.matching_sql import EXACT_MATCHES
from ledgermatch.reports.digest import build_digest
from tests.support import collect_dicts, make_distinct_payments, run_sql, tuples


@pytest.fixture(scope="module", params=["odd_book", "large_book"])
def book(request):
    return request.getfixturevalue(request.param)


def collect_values_by_group(data_dir, group_keys, value_expr):
    """Collect the non-null values of `value_expr` from both ledgers, grouped by `group_keys`."""
    sql = f"{RECONCILIATION_CTE} SELECT {group_keys}, list({value_expr}) FROM records WHERE {value_expr} NOTNULL"
    rows = (
        tuple(row.values())
        for row in run_sql(f"{sql} GROUP BY ALL", data_dir).to_pylist()
    )
    return defaultdict(list, {row[:-1]: row[-1] for row in rows})


def test_reference_counts(spark, book):
    utrs_by_day = collect_values_by_group(book, "side, received_at::DATE", "utr")
    rows = list(tuples(estimates.approx_reference_counts(spark, book)).elements())
    assert sorted(row[:2] for row in rows) == sorted(utrs_by_day)
    for side, day, row_count, day_estimate, week_estimate in rows:
        week_utrs = set().union(
            *(utrs_by_day[side, day - timedelta(offset)] for offset in range(7))
        )
        assert row_count == len(utrs_by_day[side, day])
        assert day_estimate == pytest.approx(
            len(set(utrs_by_day[side, day])), rel=0.05, abs=2
        )
        assert week_estimate == pytest.approx(len(week_utrs), rel=0.05, abs=2)


def test_reference_overlap(spark, book):
    utrs_by_week = collect_values_by_group(
        book, "side, date_trunc('week', settlement_date)::DATE", "utr"
    )
    rows = list(tuples(estimates.approx_reference_overlap(spark, book)).elements())
    assert sorted(row[0] for row in rows) == sorted(
        {week for _, week in utrs_by_week if week}
    )
    for week, *estimated in rows:
        switch_utrs, bank_utrs = (
            set(utrs_by_week[side, week]) for side in ("SWITCH", "BANK")
        )
        exact = [len(switch_utrs), len(bank_utrs), len(switch_utrs & bank_utrs)]
        assert estimated == pytest.approx(
            exact, abs=max(2, 0.05 * len(switch_utrs | bank_utrs))
        )
        assert 0 <= estimated[2] == min(estimated)


def test_amount_quantiles(spark, book):
    amounts_by_group = collect_values_by_group(book, "side, currency", "amount_minor")
    rows = tuples(estimates.approx_amount_quantiles(spark, book))
    assert rows.total() == 5 * len(amounts_by_group)
    for side, currency, percentile, count, amount in rows:
        amounts = sorted(amounts_by_group[side, currency])
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.002 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_blocks(spark, book):
    blocks_by_side = collect_values_by_group(
        book, "side", "amount_minor || '/' || counterparty[:16]"
    )
    rows = collect_dicts(estimates.approx_hot_blocks(spark, book))
    for (side,), blocks in blocks_by_side.items():
        shares = {
            block: count / len(blocks) for block, count in Counter(blocks).items()
        }
        reported = {
            f"{r['amount_minor']}/{r['payee']}": r for r in rows if r["side"] == side
        }
        assert reported.keys() >= {
            block for block, share in shares.items() if share >= 0.005
        }
        assert {row["side_rows"] for row in reported.values()} == {len(blocks)}
        for block, row in reported.items():
            assert shares[block] >= 0.004
            assert row["estimated_rows"] / len(blocks) == pytest.approx(
                shares[block], abs=0.001
            )


def test_unsettled_screen_has_no_false_positives(spark, book):
    sql = """
        SELECT record_id, utr, amount_minor
        FROM switch_ledger ANTI JOIN bank_settlement USING (utr) WHERE utr NOTNULL"""
    unsettled_rows = [tuple(row.values()) for row in run_sql(sql, book).to_pylist()]
    flagged_rows = tuples(estimates.approx_unsettled_screen(spark, book))
    flagged_utrs, unsettled_utrs = (
        {utr for _, utr, _ in rows} for rows in (flagged_rows, unsettled_rows)
    )
    assert flagged_rows == Counter(
        row for row in unsettled_rows if row[1] in flagged_utrs
    )
    assert len(unsettled_utrs - flagged_utrs) <= max(5, 0.03 * len(unsettled_utrs))


def test_digest_takes_about_two_bytes_per_reference(spark):
    digest_df = build_digest(make_distinct_payments(spark, 50_000))
    assert digest_df.selectExpr("sum(8 * size(words))").first()[0] < 2.2 * 50_000


def test_sampled_match_rate(spark, book):
    reference_count = len(
        set(collect_values_by_group(book, "side", "utr")[("SWITCH",)])
    )
    true_rate = run_sql(EXACT_MATCHES, book).num_rows / reference_count
    ((row_count, sample_size, match_count, rate),) = tuples(
        estimates.sampled_match_rate(spark, book)
    )
    assert row_count == run_sql("SELECT record_id FROM switch_ledger", book).num_rows
    assert sample_size == pytest.approx(
        0.05 * reference_count, abs=sqrt(reference_count) + 1
    )
    assert (
        rate
        == match_count / sample_size
        == pytest.approx(true_rate, abs=2 / sqrt(sample_size))
    )
