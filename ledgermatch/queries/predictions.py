"""Queries that train and save models on earlier ledger data and score a later holdout period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import literal
from ledgermatch.models import forecast, late_risk, match_weights, pair_scores, triage
from ledgermatch.operators import exact
from ledgermatch.queries import book
from ledgermatch.sources.ledgers import read_table, received_before
from ledgermatch.sources.workspace import materialize, new_work_folder

HOLDOUT_START = date(2025, 3, 17)
VOLUME_HISTORY_START = date(2025, 2, 3)
FORECAST_START = date(2025, 3, 24)


def learned_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of recently reviewed pairs, training on earlier decisions."""
    decisions = read_table(spark, data_dir, "review_decisions")
    reviewed_pairs = materialize(
        pair_scores.with_records(decisions, book.records(spark, data_dir))
    )
    train_filter = f"date(decided_at) < {literal(HOLDOUT_START)}"
    model_path = new_work_folder(spark, "model")
    pair_scores.train(reviewed_pairs.filter(train_filter), model_path)
    return pair_scores.score(
        reviewed_pairs.filter(f"NOT {train_filter}"), model_path
    ).selectExpr(
        "decision_id", "switch_record_id", "bank_record_id", "verdict", "score"
    )


def late_settlement_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that recent switch rows settle late, training on earlier labels."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("switch_ledger", "defect_manifest")
    )
    labelled = late_risk.with_labels(*tables)
    train_filter = received_before(HOLDOUT_START)
    model_path = new_work_folder(spark, "model")
    late_risk.train(labelled.filter(train_filter), model_path)
    scored = late_risk.score(labelled.filter(f"NOT {train_filter}"), model_path)
    return scored.selectExpr("record_id", "labelled_late", "risk")


def exception_triage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that auditors confirm recent exceptions, training on earlier ones."""
    evidence = triage.build_exception_evidence(
        book.build_reconciliation(spark, data_dir, ["txn_time"])
    )
    manifest = read_table(spark, data_dir, "defect_manifest")
    labelled = materialize(triage.with_labels(evidence, manifest))
    train_filter = f"(settlement_date < {literal(HOLDOUT_START)}) IS TRUE"
    model_path = new_work_folder(spark, "model")
    triage.train(labelled.filter(train_filter), model_path)
    return triage.score(labelled.filter(f"NOT {train_filter}"), model_path).selectExpr(
        "switch_record_id", "bank_record_id", "exception_class", "confirmed", "score"
    )


def settlement_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of daily bank row counts per currency from prior weeks, alongside actuals."""
    bank = read_table(spark, data_dir, "bank_settlement")
    volumes = forecast.daily_volumes(
        bank, VOLUME_HISTORY_START, FORECAST_START + timedelta(days=6)
    )
    return forecast.forecast_volumes(materialize(volumes), FORECAST_START, days=7)


def unlabelled_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly agreement on each field indicates a match between residual records."""
    records = book.records(spark, data_dir).drop("record_id", "txn_id", "txn_time")
    return match_weights.estimate_match_weights(exact.find_residuals(records))
