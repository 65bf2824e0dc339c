"""Fast approximate queries to run before, or instead of, a full reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.queries import book
from ledgermatch.reports import digest, estimates
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA
from ledgermatch.sources.ledgers import read_ledgers
from ledgermatch.sources.versions import save_table
from ledgermatch.sources.workspace import new_work_folder


def approx_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct references per side from saved daily sketches."""
    sketches = estimates.build_daily_reference_sketches(
        book.records(spark, data_dir, RECEIVED_LEDGER_SCHEMA)
    )
    return estimates.estimate_reference_counts(
        save_table(sketches, new_work_folder(spark, "sketches"))
    )


def approx_reference_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly reference overlap between the ledgers from independently built sketches."""
    sketches = map(estimates.weekly_reference_sketches, read_ledgers(spark, data_dir))
    return estimates.estimate_reference_overlap(*sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five amount percentiles per side and currency to help detect unit errors."""
    return estimates.estimate_amount_quantiles(book.records(spark, data_dir))


def approx_hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (payee, amount) blocking keys too frequent for the fuzzy pass to disambiguate."""
    return estimates.find_hot_blocks(
        book.records(spark, data_dir), share=0.005, tolerance=0.001
    )


def approx_unsettled_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find switch records definitely absent from the bank ledger, using only its saved digest."""
    switch, bank = read_ledgers(spark, data_dir)
    bank_digest = save_table(
        digest.build_digest(bank), new_work_folder(spark, "digest")
    )
    return digest.find_absent_from_digest(
        switch.selectExpr("record_id", "utr", "amount_minor"), bank_digest
    )


def sampled_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exact-match rate from the same 5% sample of references on both sides."""
    records = book.read_matching_records(spark, data_dir)
    return estimates.estimate_match_rate(records, chance=0.05, seed=42)
