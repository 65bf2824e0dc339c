"""Reports for operations, finance and audit."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import duplicates, exact
from ledgermatch.operators.fuzzy import DEFAULT_RULE, FuzzyRule
from ledgermatch.queries import book
from ledgermatch.reports import accounting, audit, queue, timing, tuning
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA
from ledgermatch.sources.ledgers import read_table

LOOSER_RULE = FuzzyRule(max_days=3, prefix_length=12)


def _get_at_risk_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue.get_exceptions_at_risk(
        book.build_reconciliation(spark, data_dir, ["currency"])
    )


def rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fuzzy matches, false matches and unmatched records for each of 12 rule settings."""
    residuals = exact.find_residuals(book.read_matching_records(spark, data_dir))
    return tuning.compute_rule_sensitivity(
        residuals, max_days=(0, 1, 2, 3), prefix_lengths=(8, 16, 24)
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose outcome would change under `LOOSER_RULE`."""
    residuals = book.residuals(spark, data_dir, book.CELL_COLUMNS)
    return tuning.compute_rule_change_impact(residuals, DEFAULT_RULE, LOOSER_RULE)


def fuzzy_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fuzzy match's reference mismatch and check that its transaction IDs agree."""
    return audit.audit_fuzzy_matches(
        book.build_reconciliation(spark, data_dir).fuzzy_matches()
    )


def match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted matches whose records differ on fields not used for matching."""
    return audit.find_match_conflicts(book.records(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 25 matches per day and match reason."""
    matches = book.build_reconciliation(spark, data_dir, store_matches=True).matches()
    return audit.draw_audit_sample(matches, per_stratum=25, seed=42)


def record_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every input row, including rows in neither matches nor exceptions."""
    return accounting.get_dispositions(
        book.build_reconciliation(spark, data_dir, store_matches=True)
    )


def balance_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the full difference between switch and bank totals by currency and outcome."""
    result = book.build_reconciliation(
        spark, data_dir, ["currency"], store_matches=True
    )
    return accounting.build_balance_proof(result)


def daily_match_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day match rates by settlement date."""
    return accounting.compute_daily_match_trend(
        book.build_reconciliation(spark, data_dir, store_matches=True)
    )


def counterparty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payees by unmatched payment count, with each payee's most frequent failure reason."""
    result = book.build_reconciliation(spark, data_dir, store_matches=True)
    return accounting.build_counterparty_scorecard(result)


def exception_aging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exceptions by severity, class and aging bucket, with subtotals and a grand total."""
    return queue.build_aging_report(
        book.build_reconciliation(spark, data_dir).exceptions()
    )


def exception_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 exceptions by amount at risk for each severity and currency."""
    return queue.build_worklist(_get_at_risk_exceptions(spark, data_dir), length=50)


def exception_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the INR exposure of open exceptions using the FX rate as of each settlement date."""
    return queue.compute_exposure(
        _get_at_risk_exceptions(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
    )


def exception_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an exception class's count is far above its daily median."""
    result = book.build_reconciliation(spark, data_dir)
    return queue.detect_spikes(result.exceptions(), result.records)


def amount_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify amount mismatches by cause: sign, minor unit, rounding, fee or unexplained."""
    fee_terms = read_table(spark, data_dir, "fee_terms")
    return queue.classify_amount_mismatches(book.items(spark, data_dir), fee_terms)


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish double-posted retries from reused references and compute the excess amount."""
    return duplicates.classify_duplicate_causes(
        book.records(spark, data_dir, RECEIVED_LEDGER_SCHEMA)
    )


def counterparty_running_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running gap between switch and bank settled amounts per payee and currency."""
    return timing.compute_running_gap(book.records(spark, data_dir))


def unpaired_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the references received from only one side as of each day."""
    return timing.compute_unpaired_backlog(
        book.records(spark, data_dir, RECEIVED_LEDGER_SCHEMA)
    )


def settlement_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile settlement lag by currency and transaction hour to reveal bank cut-off times."""
    items = exact.exact_pass(book.records(spark, data_dir).drop("counterparty"))
    return timing.compute_lag_profile(exact.exact_pairs(items))
