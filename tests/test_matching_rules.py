"""Test the matching rules against hand-computed expected results.

All cases run in a single reconciliation, isolated from each other by scope.
"""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from ledgermatch import FuzzyRule, reconcile
from ledgermatch.schema import EXCEPTION_SCHEMA, LEDGER_SCHEMA, MATCH_SCHEMA
from tests.support import (
    BASE_DATE,
    date_at_offset,
    collect_dicts,
    ledgers,
    make_record,
    tuples,
)


def make_pair(**bank_overrides):
    return [make_record("S-1", "REF"), make_record("B-1", "REF", **bank_overrides)]


def make_mangled_pair(**bank_overrides):
    return [make_record("S-1", "REF"), make_record("B-1", "ref", **bank_overrides)]


EXACT_MATCH = [(None, None, "S-1", "B-1")]
RECOVERED_MATCH = [("REFERENCE_MANGLED", None, "S-1", "B-1")]
BOTH_MISSING = [
    ("MISSING_IN_BANK", "BANK", "S-1", None),
    ("MISSING_IN_SWITCH", "SWITCH", None, "B-1"),
]
EXPECTED_AGE_BUCKETS = {
    -1: "0-1d",
    1: "0-1d",
    2: "2-7d",
    7: "2-7d",
    8: "8d+",
    None: "8d+",
}

# Case name -> (input records, expected matches and exceptions).
# Each expected entry is (detected_class, side, switch_record_id, bank_record_id).
CASES = {
    "agreement": (make_pair(), EXACT_MATCH),
    "uncompared columns differ": (
        make_pair(currency="USD", txn_id=9, counterparty="OTHER", txn_time=None),
        EXACT_MATCH,
    ),
    "empty reference is a value": (
        [make_record("S-1", ""), make_record("B-1", "")],
        EXACT_MATCH,
    ),
    "amount outranks status and date": (
        make_pair(amount_minor=1, status="REVERSED", settlement_date=date_at_offset(1)),
        [("AMOUNT_MISMATCH", "BOTH", "S-1", "B-1")],
    ),
    "status outranks date": (
        make_pair(status="settled", settlement_date=date_at_offset(1)),
        [("STATUS_MISMATCH", "BOTH", "S-1", "B-1")],
    ),
    "early date is late too": (
        make_pair(settlement_date=date_at_offset(-3)),
        [("LATE_SETTLEMENT", "BOTH", "S-1", "B-1")],
    ),
    "null without a difference is undecided": (make_pair(amount_minor=None), []),
    "null hides no other difference": (
        make_pair(amount_minor=None, status="REVERSED"),
        [("STATUS_MISMATCH", "BOTH", "S-1", "B-1")],
    ),
    "repeat at the switch": (
        [*make_pair(), make_record("S-2", "REF")],
        [("DUPLICATE", "SWITCH", "S-1", None)],
    ),
    "repeat at the bank": (
        [*make_pair(), make_record("B-2", "REF")],
        [("DUPLICATE", "BANK", None, "B-1")],
    ),
    "repeat on both sides": (
        [*make_pair(), make_record("S-2", "REF"), make_record("B-2", "REF")],
        [("DUPLICATE", "BOTH", "S-1", "B-1")],
    ),
    "minimums on different rows": (
        [
            make_record("S-1", "REF", txn_id=9, settlement_date=None),
            make_record("S-2", "REF", txn_id=4),
            make_record("S-3", "REF", txn_id=None, settlement_date=date_at_offset(-5)),
            make_record("B-1", "REF", txn_id=0, settlement_date=date_at_offset(-9)),
        ],
        [("DUPLICATE", "SWITCH", "S-1", None)],
    ),
    "repeated nulls are filed under the bank": (
        [make_record("S-1", None), make_record("S-2", None), make_record("B-1", None)],
        [
            ("DUPLICATE", "BANK", "S-1", None),
            ("MISSING_IN_SWITCH", "SWITCH", None, "B-1"),
        ],
    ),
    "null is not the name of its side": (
        [make_record("S-1", None), make_record("S-2", "SWITCH")],
        [
            ("MISSING_IN_BANK", "BANK", "S-1", None),
            ("MISSING_IN_BANK", "BANK", "S-2", None),
        ],
    ),
    "lone nulls reach the fuzzy pass": (
        [make_record("S-1", None), make_record("B-1", None)],
        RECOVERED_MATCH,
    ),
    "rescue a day later": (
        make_mangled_pair(settlement_date=date_at_offset(1)),
        RECOVERED_MATCH,
    ),
    "rescue ignores status and the end of the name": (
        make_mangled_pair(
            settlement_date=date_at_offset(-1),
            status="REVERSED",
            counterparty="HILLTOP GROCERS X",
        ),
        RECOVERED_MATCH,
    ),
    "two days are too many": (
        make_mangled_pair(settlement_date=date_at_offset(2)),
        BOTH_MISSING,
    ),
    "amount must be equal": (make_mangled_pair(amount_minor=2501), BOTH_MISSING),
    "sixteenth character counts": (
        make_mangled_pair(counterparty="HILLTOP GROCERS-MAIN"),
        BOTH_MISSING,
    ),
    "null names never agree": (
        [
            make_record("S-1", "A", counterparty=None),
            make_record("B-1", "B", counterparty=None),
        ],
        BOTH_MISSING,
    ),
    "closer date does not win": (
        [
            *make_mangled_pair(settlement_date=date_at_offset(1)),
            make_record("B-2", "other"),
        ],
        [("AMBIGUOUS", "BOTH", "S-1", "B-2")],
    ),
    "ids compare as text": (
        [make_record("S-1", "A"), make_record("B-2", "B"), make_record("B-10", "C")],
        [("AMBIGUOUS", "BOTH", "S-1", "B-10")],
    ),
    "two attempts want one settlement": (
        [
            *make_mangled_pair(),
            make_record("S-2", "other", settlement_date=date_at_offset(1)),
        ],
        [("AMBIGUOUS", "BOTH", "S-1", "B-1"), ("AMBIGUOUS", "BOTH", "S-2", "B-1")],
    ),
    "failed attempt is still missing": (
        [make_record("S-1", "A", status="FAILED")],
        BOTH_MISSING[:1],
    ),
    "ages": (
        [
            make_record(
                f"S{age}", str(age), settlement_date=age and date_at_offset(-age)
            )
            for age in EXPECTED_AGE_BUCKETS
        ],
        [("MISSING_IN_BANK", "BANK", f"S{age}", None) for age in EXPECTED_AGE_BUCKETS],
    ),
}


@pytest.fixture(scope="module")
def reported(spark):
    rows = [
        {**row, "case_name": name}
        for name, (case_rows, _) in CASES.items()
        for row in case_rows
    ]
    switch_df, bank_df = ledgers(spark, rows, {"case_name": "string", **LEDGER_SCHEMA})
    result = reconcile(switch_df, bank_df, BASE_DATE, scope=["case_name"])
    results_by_case = defaultdict(list)
    for row in collect_dicts(result.matches()) + collect_dicts(result.exceptions()):
        results_by_case[row["case_name"]].append(row)
    return results_by_case


@pytest.mark.parametrize("name", CASES)
def test_case_produces_expected_matches_and_exceptions(reported, name):
    actual = [
        (
            row["detected_class"],
            row.get("side"),
            row["switch_record_id"],
            row["bank_record_id"],
        )
        for row in reported[name]
    ]
    assert sorted(actual, key=str) == sorted(CASES[name][1], key=str)


def test_duplicate_reports_column_minimums_from_duplicated_side(reported):
    (duplicate,) = reported["minimums on different rows"]
    assert (duplicate["txn_id"], duplicate["settlement_date"]) == (
        4,
        date_at_offset(-5),
    )
    assert duplicate["bank_utr"] is None


def test_fuzzy_match_uses_switch_values(reported):
    (match,) = reported["rescue ignores status and the end of the name"]
    assert (match["status"], match["counterparty"]) == (
        "SETTLED",
        "HILLTOP GROCERS MAIN ROAD",
    )
    assert (match["bank_utr"], match["bank_settlement_date"]) == (
        "ref",
        date_at_offset(-1),
    )


def test_exceptions_are_assigned_to_aging_buckets(reported):
    buckets = {row["switch_record_id"]: row["aging_bucket"] for row in reported["ages"]}
    assert buckets == {
        f"S{age}": bucket for age, bucket in EXPECTED_AGE_BUCKETS.items()
    }


def test_exception_class_determines_severity(reported):
    exceptions = (
        row for rows in reported.values() for row in rows if "severity" in row
    )
    assert {(row["exception_class"], row["severity"]) for row in exceptions} == {
        ("MISSING_IN_BANK", "CRITICAL"),
        ("MISSING_IN_SWITCH", "CRITICAL"),
        ("DUPLICATE", "HIGH"),
        ("AMOUNT_MISMATCH", "HIGH"),
        ("STATUS_MISMATCH", "HIGH"),
        ("AMBIGUOUS", "HIGH"),
        ("LATE_SETTLEMENT", "MEDIUM"),
    }


def test_relaxed_fuzzy_rule_recovers_more_matches(spark):
    rows = make_mangled_pair(
        settlement_date=date_at_offset(3), counterparty="HILLTOP FUELS"
    )
    result = reconcile(
        *ledgers(spark, rows), rule=FuzzyRule(max_days=3, prefix_length=8)
    )
    assert tuples(result.matches(), "switch_record_id", "bank_record_id") == {
        ("S-1", "B-1"): 1
    }


@pytest.mark.parametrize("settings", [{"max_days": -1}, {"prefix_length": 0}])
def test_invalid_fuzzy_rule_is_rejected(settings):
    with pytest.raises(ValueError):
        FuzzyRule(**settings)


def test_null_record_id_fails_reconciliation(spark):
    rows = [make_record("S-1", "REF") | {"record_id": None}]
    with pytest.raises(PySparkException, match="no record_id"):
        reconcile(*ledgers(spark, rows))


def test_empty_ledgers_produce_empty_outputs_with_expected_schema(spark):
    result = reconcile(*ledgers(spark, []))
    for df, schema in (
        (result.matches(), MATCH_SCHEMA),
        (result.exceptions(), EXCEPTION_SCHEMA),
    ):
        assert df.dtypes == list(schema.items())
        assert df.isEmpty()
