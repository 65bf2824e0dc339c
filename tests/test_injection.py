"""Tests for defect injection and for verifying a reconciliation run against its labels."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgermatch import DefectPlan, FuzzyRule, inject_defects, reconcile, verify
from ledgermatch.operators import verification
from ledgermatch.plans import trials
from ledgermatch.queries import injection
from ledgermatch.queries.injection_sql import INELIGIBLE_PAYMENTS
from ledgermatch.schema import DEFECT_CLASSES
from ledgermatch.sources.files import collect_report
from tests.support import (
    RECORD_SCHEMA,
    collect_dicts,
    make_distinct_payments,
    make_df,
    run_sql,
    tuples,
)

NO_DEFECTS = dict.fromkeys(DEFECT_CLASSES, 0)


def apply_expected_defects(assigned_payments, defect_classes):
    """Return the expected rows of both ledgers after applying only `defect_classes`."""
    rows = []
    for payment in assigned_payments:
        for side in ("SWITCH", "BANK"):
            row = {
                **payment,
                "side": side,
                "record_id": f"{side[0]}-{payment['txn_id']:012d}",
            }
            has_defect = (
                row["defect_side"] == side and row["defect_class"] in defect_classes
            )
            utr = row["utr"]
            overrides_by_defect = {
                None: [{}],
                f"MISSING_IN_{side}": [],
                "DUPLICATE": [{}, {"record_id": row["record_id"] + "-DUP"}],
                "AMOUNT_MISMATCH": [{"amount_minor": row["amount_minor"] + 1}],
                "STATUS_MISMATCH": [{"status": "FAILED"}],
                "LATE_SETTLEMENT": [
                    {"settlement_date": row["settlement_date"] + timedelta(1)}
                ],
                "REFERENCE_MANGLED": [
                    {"utr": utr[:-4] if row["txn_id"] % 2 else utr.lower()}
                ],
            }
            defect = row["defect_class"] if has_defect else None
            rows += [row | overrides for overrides in overrides_by_defect[defect]]
    return Counter(tuple(row[name] for name in RECORD_SCHEMA) for row in rows)


@pytest.fixture(scope="module")
def assigned(spark, odd_book):
    return collect_dicts(injection.assign_defects(spark, odd_book))


def test_every_class_gets_exactly_its_quota(assigned):
    quota = len(assigned) // 200
    class_counts = Counter(
        row["defect_class"] for row in assigned if row["defect_class"]
    )
    assert quota > 0 and class_counts == dict.fromkeys(DEFECT_CLASSES, quota)


@pytest.mark.parametrize(
    ("query", "classes"),
    [
        (injection.inject_missing, ("MISSING_IN_BANK", "MISSING_IN_SWITCH")),
        (injection.inject_duplicates, ("DUPLICATE",)),
        (injection.inject_value_mismatch, ("AMOUNT_MISMATCH", "STATUS_MISMATCH")),
        (injection.inject_late_settlement, ("LATE_SETTLEMENT",)),
        (injection.inject_mangled_reference, ("REFERENCE_MANGLED",)),
        (injection.sink_labelled_dataset, DEFECT_CLASSES),
    ],
)
def test_injects_expected_defects_for_each_class(
    spark, odd_book, assigned, query, classes
):
    assert tuples(query(spark, odd_book)) == apply_expected_defects(assigned, classes)


def test_manifest_matches_assigned_defects(spark, odd_book, assigned):
    labels = tuples(
        injection.defect_manifest(spark, odd_book), "txn_id", "defect_class", "side"
    )
    defective = (row for row in assigned if row["defect_class"])
    assert labels == Counter(
        (r["txn_id"], r["defect_class"], r["defect_side"]) for r in defective
    )


def test_overview_joins_each_payment_to_its_ledger_rows(spark, odd_book, assigned):
    ledger_rows = defaultdict(list)
    for row in sorted(apply_expected_defects(assigned, DEFECT_CLASSES)):
        ledger_rows[row[0], row[2]].append(dict(zip(RECORD_SCHEMA, row)))
    columns_by_side = {
        "SWITCH": ("record_id", "status"),
        "BANK": ("record_id", "utr", "amount_minor", "settlement_date"),
    }
    expected = {}
    for payment in assigned:
        payment_columns = (
            "txn_id",
            "utr",
            "amount_minor",
            "status",
            "settlement_date",
            "defect_class",
        )
        expected_row = expected[payment["txn_id"]] = {
            name: payment[name] for name in payment_columns
        }
        for side, columns in columns_by_side.items():
            rows = ledger_rows[side, payment["txn_id"]]
            expected_row[f"{side.lower()}_rows"] = len(rows)
            expected_row |= {
                f"{side.lower()}_{name}": rows[-1][name] if rows else None
                for name in columns
            }
    overview = collect_dicts(injection.inject_defects(spark, odd_book))
    assert (
        len(overview) == len(expected)
        and {row["txn_id"]: row for row in overview} == expected
    )


def test_manifest_is_numbered_within_each_class(spark, odd_book, assigned):
    labels = sorted(
        collect_dicts(injection.injected_manifest(spark, odd_book)),
        key=lambda r: r["txn_id"],
    )
    assert len({row["txn_id"] for row in labels}) == len(labels)
    rates = {"DUPLICATE": 0.02, "REFERENCE_MANGLED": 0.05, "STATUS_MISMATCH": 0.005}
    for name, rate in rates.items():
        quota = int(len(assigned) * rate)
        numbering = [
            (r["label_no"], r["class_labels"])
            for r in labels
            if r["defect_class"] == name
        ]
        assert numbering == [(i + 1, quota) for i in range(quota)]
    assert {(r["defect_class"], r["side"], r["detail"]) for r in labels} == {
        ("MISSING_IN_BANK", "BANK", "bank row removed"),
        ("MISSING_IN_SWITCH", "SWITCH", "switch row removed"),
        ("DUPLICATE", "SWITCH", "duplicate row on switch side"),
        ("DUPLICATE", "BANK", "duplicate row on bank side"),
        ("AMOUNT_MISMATCH", "BANK", "bank amount increased by 1"),
        ("STATUS_MISMATCH", "SWITCH", "switch status changed to FAILED"),
        ("LATE_SETTLEMENT", "BANK", "bank settlement date shifted +1 day"),
        ("REFERENCE_MANGLED", "BANK", "bank UTR case-shifted or truncated"),
    }


def test_injection_is_deterministic_for_a_given_seed(spark):
    payments_df = make_distinct_payments(spark, 250)
    shuffled_df = payments_df.orderBy("amount_minor", ascending=False).repartition(7)
    baseline, same_seed_result, other_seed_result = (
        [tuples(output_df) for output_df in inject_defects(input_df, DefectPlan(seed))]
        for input_df, seed in (
            (payments_df, 1234),
            (shuffled_df, 1234),
            (payments_df, 1235),
        )
    )
    assert baseline == same_seed_result != other_seed_result


def test_defect_rates_can_sum_to_one(spark):
    plan = DefectPlan(
        1, {**NO_DEFECTS, "MISSING_IN_BANK": 0.5, "REFERENCE_MANGLED": 0.5}
    )
    manifest_df = inject_defects(make_distinct_payments(spark, 10), plan).manifest
    assert tuples(manifest_df, "defect_class") == {
        ("MISSING_IN_BANK",): 5,
        ("REFERENCE_MANGLED",): 5,
    }


@pytest.mark.parametrize(
    ("count", "rates"),
    [
        (0, {}),
        (9, {"AMBIGUOUS": 0.1}),
        (9, {"DUPLICATE": 1.5}),
        (1000, {"DUPLICATE": 1}),
    ],
    ids=["no payments", "unknown class", "rate above one", "quotas above the payments"],
)
def test_rejects_empty_input_or_invalid_plan(spark, count, rates):
    with pytest.raises(ValueError):
        inject_defects(make_distinct_payments(spark, count), DefectPlan(1, rates))


def test_detects_single_defect_of_each_class(spark):
    report_df = trials.run_regression_suite(make_distinct_payments(spark, 100)).filter(
        "case_name <> 'ALL'"
    )
    actual = tuples(
        report_df,
        "case_name",
        "expected",
        "true_positives",
        "false_positives",
        "passes",
    )
    assert actual == {(name, 1, 1, 0, True): 1 for name in DEFECT_CLASSES}


@pytest.mark.parametrize("seed", [7, 42, 2026])
def test_detects_all_defects_at_default_rates(spark, seed):
    switch_df, bank_df, labels_df = inject_defects(
        make_distinct_payments(spark, 100_000), DefectPlan(seed)
    )
    result = reconcile(switch_df, bank_df, store_matches=False)
    report = collect_report(
        verify(labels_df, result.fuzzy_matches(), result.exceptions())
    )
    assert report["passes"]
    true_positives = {
        name: scores["true_positives"] for name, scores in report["per_class"].items()
    }
    assert true_positives == dict.fromkeys(DEFECT_CLASSES, 500)


def test_overly_permissive_fuzzy_rule_fails_regression_suite(spark):
    rule = FuzzyRule(max_days=30, prefix_length=4)
    cases = [("MANY", DefectPlan(1, {"REFERENCE_MANGLED": 0.5}))]
    with pytest.raises(trials.RegressionError, match="MANY"):
        trials.require_passing(
            trials.run_regression_suite(
                make_distinct_payments(spark, 3000), cases, rule
            )
        )


def test_higher_defect_rates_degrade_only_fuzzy_classes(
    spark, odd_book, assigned, monkeypatch
):
    captured_inputs = []
    original_verdicts = verification.verdicts

    def verdicts_spy(labels, detections, scope):
        captured_inputs.extend(
            tuples(df, *scope, "defect_class", "txn_id") for df in (labels, detections)
        )
        return original_verdicts(labels, detections, scope)

    monkeypatch.setattr(verification, "verdicts", verdicts_spy)
    ineligibility_flags = (
        run_sql(INELIGIBLE_PAYMENTS, odd_book)
        .drop_columns(["txn_id", "has_lookalike"])
        .to_pylist()
    )
    eligible_count = len(assigned) - sum(
        any(flags.values()) for flags in ineligibility_flags
    )
    sweep_rows = collect_dicts(injection.defect_rate_sweep(spark, odd_book))
    assert len(sweep_rows) == 32
    for rate in (5, 20, 50, 100):
        quota = eligible_count * rate // 1000
        by_class = {
            row["defect_class"]: row
            for row in sweep_rows
            if row["rate_per_mille"] == rate
        }
        assert {by_class[name]["expected"] for name in DEFECT_CLASSES} == {quota}
        for name in (
            "DUPLICATE",
            "AMOUNT_MISMATCH",
            "STATUS_MISMATCH",
            "LATE_SETTLEMENT",
        ):
            assert by_class[name]["actual"] == by_class[name]["true_positives"] == quota
        fuzzy_classes = ("MISSING_IN_BANK", "REFERENCE_MANGLED", "AMBIGUOUS")
        assert sum(by_class[name]["actual"] for name in fuzzy_classes) == 2 * quota
        for name in ("MISSING_IN_BANK", "MISSING_IN_SWITCH"):
            assert by_class[name]["false_positives"] == 0

    misclassified_ids = {
        txn_id for *_, txn_id in captured_inputs[0].keys() ^ captured_inputs[1].keys()
    }
    flagged = run_sql(INELIGIBLE_PAYMENTS, odd_book).to_pylist()
    assert misclassified_ids and misclassified_ids <= {
        row["txn_id"] for row in flagged if row["has_lookalike"]
    }


def build_verification_report(spark, labels, detections):
    def make_class_df(rows, class_column):
        schema = {"txn_id": "bigint", class_column: "string"}
        return make_df(spark, [dict(zip(schema, row)) for row in rows], schema)

    clean_match_df, detections_df = (
        make_class_df(rows, "detected_class") for rows in ([(9, None)], detections)
    )
    return collect_report(
        verify(make_class_df(labels, "defect_class"), clean_match_df, detections_df)
    )


def test_verification_passes_with_no_labels_or_detections(spark):
    assert build_verification_report(spark, [], []) == {
        "per_class": {},
        "total_false_positives": 0,
        "passes": True,
    }


def test_scores_count_distinct_payments_and_never_match_null_ids(spark):
    labels = [
        (1, "REPEATED"),
        (1, "REPEATED"),
        (2, "REPEATED"),
        (3, "MISSED"),
        (None, "NAMELESS"),
    ]
    detections = [(1, "REPEATED"), (1, "REPEATED"), (4, "INVENTED"), (None, "NAMELESS")]
    report = build_verification_report(spark, labels, detections)
    assert [
        (name, *scores.values()) for name, scores in report["per_class"].items()
    ] == [
        ("INVENTED", 0, 1, 0, 1, 1.0, 0.0),
        ("MISSED", 1, 0, 0, 0, 0.0, 0.0),
        ("NAMELESS", 1, 1, 0, 1, 0.0, 0.0),
        ("REPEATED", 2, 1, 1, 0, 0.5, 1.0),
    ]
    assert (report["total_false_positives"], report["passes"]) == (2, False)
