"""Test model accuracy on held-out data and the statistical properties of the audit sample."""

from collections import Counter
from datetime import date, timedelta
from itertools import product
from random import Random

import pytest

from ledgermatch.models import forecast, logistic, match_weights
from ledgermatch.queries import book, predictions, reporting
from ledgermatch.queries.runs_sql import MATCHES
from ledgermatch.reports.audit import draw_audit_sample
from ledgermatch.schema import LEDGER_SCHEMA
from tests.support import (
    date_at_offset,
    collect_dicts,
    make_df,
    make_record,
    run_sql,
    tuples,
)

# Each entry is (scoring query, label expression, minimum ROC AUC).
SCORERS = [
    (
        predictions.learned_pair_scores,
        "decode(verdict, 'SAME', true, 'DIFFERENT', false)",
        0.9,
    ),
    (predictions.late_settlement_risk, "labelled_late", 0.75),
    (predictions.exception_triage_scores, "confirmed", 0.85),
]


@pytest.mark.parametrize(
    ("query", "label", "least_area"), SCORERS, ids=["pairs", "late", "triage"]
)
def test_holdout_scores_meet_min_auc_and_are_calibrated(
    spark, large_book, query, label, least_area
):
    result_df = query(spark, large_book)
    scores_df = result_df.selectExpr(
        f"{label} AS label", f"{result_df.columns[-1]} AS score"
    )
    scores_df = scores_df.where("label IS NOT NULL").toPandas()
    num_positives = scores_df.label.sum()
    num_negatives = (~scores_df.label).sum()
    auc = (
        scores_df.score.rank()[scores_df.label].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= least_area
    assert scores_df.score.mean() == pytest.approx(scores_df.label.mean(), rel=0.3)


@pytest.mark.parametrize("query", [query for query, _, _ in SCORERS])
def test_scores_are_deterministic_on_edge_case_data(spark, odd_book, query):
    first_run, second_run = (tuples(query(spark, odd_book)) for _ in range(2))
    assert first_run and first_run == second_run
    assert all(0 <= row[-1] <= 1 for row in first_run)


@pytest.mark.parametrize(("examples", "low", "high"), [(0, 0.49, 0.51), (50, 0.9, 1)])
def test_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, examples, low, high
):
    features = {"is_even": "id % 2 = 0"}
    logistic.train(spark.range(examples), features, "true", str(tmp_path))
    assert (
        low
        <= logistic.score(spark.range(1), features, str(tmp_path), "p").first().p
        <= high
    )


def test_forecast_error_is_within_tolerance_on_holdout_week(spark, large_book):
    forecast_pdf = predictions.settlement_volume_forecast(spark, large_book).toPandas()
    assert (
        set(forecast_pdf.groupby("currency").size()) == {7}
        and (forecast_pdf.forecast_rows >= 0).all()
    )
    inr_pdf = forecast_pdf[forecast_pdf.currency == "INR"]
    assert (
        inr_pdf.forecast_rows - inr_pdf.actual_rows
    ).abs().sum() <= 0.1 * inr_pdf.actual_rows.sum()


def test_forecast_ignores_missing_files_and_holdout_actuals(spark):
    start_date = date(2025, 3, 24)
    baseline = {
        start_date + timedelta(offset): 100 + 10 * (offset % 7)
        for offset in range(-28, 7)
    }
    volumes = {**baseline, start_date - timedelta(9): 3, start_date: 1_000_000}
    del volumes[start_date - timedelta(4)]
    schema = {"currency": "string", "settlement_date": "date", "actual_rows": "bigint"}
    volumes_df = make_df(
        spark, [dict(zip(schema, ("INR", *item))) for item in volumes.items()], schema
    )
    rows = collect_dicts(forecast.forecast_volumes(volumes_df, start_date))
    forecast_by_date = {row["settlement_date"]: row["forecast_rows"] for row in rows}
    assert forecast_by_date == pytest.approx(
        {day: count for day, count in baseline.items() if day >= start_date}
    )


def make_noisy_payments(num_payments, prices=2000, shops=300, days=50):
    """Generate switch/bank pairs that always agree on amount, usually on payee, rarely on date."""
    rng = Random(6)

    def generate_values():
        return {
            "amount_minor": rng.randrange(prices),
            "counterparty": f"SHOP {rng.randrange(shops)}",
            "settlement_date": date_at_offset(rng.randrange(days)),
            "currency": rng.choice(["INR", "USD", None]),
        }

    rows = []
    for i in range(num_payments):
        switch_values, noise = generate_values(), generate_values()
        is_corrupted = {
            "counterparty": rng.random() < 0.2,
            "settlement_date": rng.random() < 0.7,
        }
        bank_values = {
            name: (noise if is_corrupted.get(name) else switch_values)[name]
            for name in switch_values
        }
        utr = f"ref-{i}" if rng.random() < 0.5 else None
        rows += [
            make_record(f"S-{i}", f"REF{i}", **switch_values),
            make_record(f"B-{i}", utr, **bank_values),
        ]
    return rows


def test_chance_agreement_matches_brute_force(spark):
    rows = make_noisy_payments(120)
    fields = ("currency", "settlement_date", "counterparty")
    comparison_df = match_weights.select_comparison_fields(
        make_df(spark, rows), dict(zip(fields, fields))
    )
    pairs = list(product(rows[::2], rows[1::2]))
    assert set(tuples(match_weights.chance_agreement(comparison_df))) == {
        (
            name,
            sum(s[name] is not None and s[name] == b[name] for s, b in pairs),
            len(pairs),
        )
        for name in fields
    }


def test_block_agreement_patterns_match_brute_force(spark):
    rows = make_noisy_payments(150, 3, 4, 3)
    fields = ("currency", "settlement_date", "counterparty")
    comparison_df = match_weights.select_comparison_fields(
        make_df(spark, rows), dict(zip(fields, fields))
    )
    agreement_pdf = match_weights.block_agreement(
        comparison_df, [["counterparty"]]
    ).toPandas()
    pairs = [
        (s, b)
        for s, b in product(rows[::2], rows[1::2])
        if s[fields[2]] == b[fields[2]]
    ]
    switch_counts, bank_counts = (
        Counter(row["counterparty"] for row in rows[side::2]) for side in (0, 1)
    )
    block_sizes = switch_counts | bank_counts
    expected = [0] * 8
    for s, b in pairs:
        mask = sum(
            1 << bit
            for bit, name in enumerate(fields)
            if s[name] and s[name] == b[name]
        )
        expected[mask] += 1 / block_sizes[s["counterparty"]]
    assert match_weights.count_exact_patterns(
        agreement_pdf, 3
    ).sum().tolist() == pytest.approx(expected)


def test_match_weights_recover_m_probabilities(spark):
    weights = collect_dicts(
        match_weights.estimate_match_weights(make_df(spark, make_noisy_payments(2000)))
    )
    estimated = {row["field"]: row["m_probability"] for row in weights}
    expected = {
        "reference": 0.5,
        "amount": 1,
        "payee": 0.8,
        "settlement_date": 0.31,
        "currency": 0.67,
    }
    assert estimated == pytest.approx({**expected, "status": 1}, abs=0.05)


def test_match_weights_recover_m_probabilities_with_large_blocks(spark):
    records_df = make_df(spark, make_noisy_payments(8000, prices=20, shops=20, days=20))
    weights = collect_dicts(
        match_weights.estimate_match_weights(
            records_df, blockings=match_weights.BLOCKING_RULES[1:]
        )
    )
    estimated = {row["field"]: row["m_probability"] for row in weights}
    expected = {
        "reference": 0.5,
        "amount": 1,
        "payee": 0.81,
        "settlement_date": 0.34,
        "currency": 0.67,
    }
    assert estimated == pytest.approx({**expected, "status": 1}, abs=0.05)


def test_match_weights_agree_with_txn_id_ground_truth(spark, large_book):
    fields = {"txn_id": "txn_id", **match_weights.FIELDS}
    residuals_df = book.residuals(spark, large_book, LEDGER_SCHEMA).where(
        "txn_id IS NOT NULL"
    )
    pdf = match_weights.select_comparison_fields(residuals_df, fields).toPandas()
    true_pairs_pdf = pdf[pdf.side == "SWITCH"].merge(
        pdf[pdf.side == "BANK"], on="txn_id"
    )
    weights = collect_dicts(predictions.unlabelled_match_weights(spark, large_book))
    assert {row["field"]: row["m_probability"] for row in weights} == pytest.approx(
        {
            name: (true_pairs_pdf[f"{name}_x"] == true_pairs_pdf[f"{name}_y"]).mean()
            for name in match_weights.FIELDS
        },
        abs=0.1,
    )


def test_reference_has_higher_agreement_weight_than_currency(spark, odd_book):
    weights_df = predictions.unlabelled_match_weights(spark, odd_book)
    agreement_weights = dict(tuples(weights_df, "field", "agreement_weight").keys())
    assert agreement_weights["reference"] > agreement_weights["currency"] > 0


def test_audit_sample_draws_up_to_sample_size_per_stratum(spark, odd_book):
    stratum_columns = ("match_reason", "switch_settlement_date")
    key_columns = (*stratum_columns, "switch_record_id", "bank_record_id")
    matches_table = run_sql(MATCHES, odd_book).select(key_columns)
    matches = [tuple(row.values()) for row in matches_table.to_pylist()]
    sample_df = reporting.audit_sample(spark, odd_book)
    assert tuples(sample_df, *key_columns) <= Counter(matches)
    assert tuples(
        sample_df, *stratum_columns, "sample_no", "stratum_rows", "weight"
    ) == {
        (*key, i + 1, size, size / min(size, 25)): 1
        for key, size in Counter(match[:2] for match in matches).items()
        for i in range(min(size, 25))
    }


def test_audit_sample_is_uniform_and_depends_only_on_seed(spark):
    matches_df = spark.range(20_000).selectExpr(
        "'EXACT' AS match_reason",
        "DATE '2025-03-01' AS switch_settlement_date",
        "string(id) AS switch_record_id",
        "id AS bank_record_id",
    )
    sample, repartitioned_sample, reseeded_sample = (
        tuples(draw_audit_sample(df, 400, seed), "bank_record_id", "sample_no")
        for df, seed in (
            (matches_df, 1),
            (matches_df.repartition(5), 1),
            (matches_df, 2),
        )
    )
    assert sample == repartitioned_sample != reseeded_sample
    quartile_counts = Counter(record_id // 5000 for record_id, _ in sample)
    assert list(quartile_counts.values()) == pytest.approx([100] * 4, abs=35)
