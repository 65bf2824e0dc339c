"""Test reports against plain Python reference implementations that are independent of their SQL."""

from collections import Counter, defaultdict
from math import inf

import pytest

from ledgermatch.queries import proposals, reporting, runs
from tests.support import collect_dicts, run_sql, tuples


@pytest.fixture(scope="module")
def sides(odd_book):
    tables = {"SWITCH": "switch_ledger", "BANK": "bank_settlement"}
    return {
        side: {
            row["record_id"]: row
            for row in run_sql(f"FROM {table}", odd_book).to_pylist()
        }
        for side, table in tables.items()
    }


@pytest.fixture(scope="module")
def queue(spark, odd_book):
    return collect_dicts(runs.reconcile_exceptions(spark, odd_book))


def test_exception_exposure_matches_reference(spark, odd_book, sides, queue):
    quotes = run_sql("FROM fx_rates", odd_book).to_pylist()
    quotes = [
        q
        for q in quotes
        if q["currency"] and q["rate_date"] and 0 < (q["inr_rate"] or 0) < inf
    ]
    exposures = defaultdict(list)
    for item in queue:
        bank_record = sides["BANK"].get(item["bank_record_id"])
        record = sides["SWITCH"].get(item["switch_record_id"], bank_record)
        amount, settlement_date = record["amount_minor"], item["settlement_date"]
        if item["exception_class"] == "AMOUNT_MISMATCH":
            amount -= bank_record["amount_minor"]
        eligible_quotes = [
            (quote["rate_date"], quote["quote_id"], quote["inr_rate"])
            for quote in quotes
            if settlement_date
            and quote["currency"] == record["currency"]
            and quote["rate_date"] <= settlement_date
        ]
        rate = (
            1
            if record["currency"] == "INR"
            else max(eligible_quotes, default=[None])[-1]
        )
        exposure = None if None in (amount, rate) else abs(amount) * rate
        exposures[item["exception_class"], item["aging_bucket"]].append(exposure)
    report_rows = tuples(reporting.exception_exposure(spark, odd_book))
    assert {row[:2]: row[2:] for row in report_rows} == {
        key: pytest.approx((len(values), values.count(None), sum(filter(None, values))))
        for key, values in exposures.items()
    }


def test_unpaired_backlog_matches_reference(spark, odd_book, sides):
    first_seen = defaultdict(dict)
    report_dates = set()
    for side, rows in sides.items():
        for row in sorted(rows.values(), key=lambda row: row["received_at"]):
            report_dates.add(row["received_at"].date())
            first_seen[row["utr"]].setdefault(
                side, row["received_at"].date().toordinal()
            )
    del first_seen[None]
    expected = Counter()
    for awaited_side, other_side in (("BANK", "SWITCH"), ("SWITCH", "BANK")):
        intervals = [
            (seen.get(other_side, inf), seen.get(awaited_side, inf))
            for seen in first_seen.values()
        ]
        intervals = [(start, end) for start, end in intervals if start < end]
        for report_date in report_dates:
            as_of = report_date.toordinal()
            ages = [as_of - start for start, end in intervals if start <= as_of < end]
            cleared = sum(end == as_of for _, end in intervals)
            aged = sum(age >= 8 for age in ages)
            expected[
                report_date, awaited_side, ages.count(0), cleared, len(ages), aged
            ] = 1
    assert tuples(reporting.unpaired_backlog(spark, odd_book)) == expected


def test_near_misses_match_reference(spark, odd_book, sides, queue):
    def get_unmatched_records(side, exception_class):
        ids = (
            i[f"{side.lower()}_record_id"]
            for i in queue
            if i["exception_class"] == exception_class
        )
        return [sides[side][record_id] for record_id in ids]

    def find_nearest(row, key_column, diff_column):
        def is_complete(record):
            return None not in (
                record["counterparty"],
                record[key_column],
                record[diff_column],
            )

        diffs = [
            (
                other["record_id"],
                getattr(diff := other[diff_column] - row[diff_column], "days", diff),
            )
            for other in unmatched_bank
            if is_complete(row)
            and is_complete(other)
            and other[key_column] == row[key_column]
            if other["counterparty"][:16] == row["counterparty"][:16]
        ]
        return min(diffs, key=lambda x: (abs(x[1]), x[0]), default=(None, None))

    unmatched_bank = get_unmatched_records("BANK", "MISSING_IN_SWITCH")
    columns = ("amount_minor", "settlement_date")
    assert tuples(proposals.missing_near_misses(spark, odd_book)) == Counter(
        (
            row["record_id"],
            *find_nearest(row, *columns),
            *find_nearest(row, *columns[::-1]),
        )
        for row in get_unmatched_records("SWITCH", "MISSING_IN_BANK")
    )
