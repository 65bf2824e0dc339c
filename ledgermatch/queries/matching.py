"""Queries for the individual stages of the matching pipeline."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import is_in
from ledgermatch.operators import classify, duplicates, exact, fuzzy
from ledgermatch.queries import book
from ledgermatch.schema import LEDGER_SCHEMA, MISMATCH_CLASSES, MISSING_CLASSES
from ledgermatch.sources.versions import save_table
from ledgermatch.sources.workspace import new_work_folder


def _exact_items_without_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact.exact_pass(
        book.read_matching_records(spark, data_dir).drop("counterparty")
    )


def _fuzzy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy.to_fuzzy_items(fuzzy.fuzzy_pass(book.residuals(spark, data_dir)))


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ledger row with its reference's count on its own side and on the other side."""
    records = book.records(spark, data_dir).selectExpr("side", "record_id", "utr")
    return duplicates.flag_duplicates(records)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the references that are duplicated on either side."""
    return duplicates.find_duplicate_keys(book.records(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each side's duplicate references with their row count and minimum IDs and date."""
    return duplicates.summarize_duplicates(book.records(spark, data_dir))


def duplicate_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one exception per reference duplicated on one or both sides."""
    return classify.exception_rows(
        _exact_items_without_counterparty(spark, data_dir).filter(
            "outcome = 'DUPLICATE'"
        )
    )


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return all quarantined rows, including the unique counterparts of duplicates."""
    quarantined = duplicates.quarantine(book.records(spark, data_dir))
    return save_table(quarantined, new_work_folder(spark, "quarantine"))


def quarantine_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ledgers, excluding rows quarantined because of a duplicate reference."""
    return duplicates.exclude_duplicates(book.records(spark, data_dir))


def exact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the switch and bank records whose reference occurs exactly once on each side."""
    return exact.exact_pairs(book.items(spark, data_dir)).selectExpr(
        *(
            f"{side}_{name}"
            for name in exact.MATCHING_COLUMNS
            for side in ("switch", "bank")
        )
    )


def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that match on amount, status and settlement date."""
    return classify.match_rows(book.items(spark, data_dir))


def mismatch_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for pairs that differ in amount, status or settlement date."""
    mismatches = _exact_items_without_counterparty(spark, data_dir).filter(
        is_in("outcome", MISMATCH_CLASSES)
    )
    return classify.exception_rows(mismatches)


def exact_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows left for fuzzy matching after excluding duplicates and exact pairs."""
    return exact.find_residuals(book.records(spark, data_dir))


def fuzzy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each residual switch record's candidates as one ranked row per bank settlement day."""
    return fuzzy.candidate_days(book.residuals(spark, data_dir))


def candidate_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each residual record's fuzzy match candidates on the other side."""
    fuzzy_results = fuzzy.fuzzy_pass(book.residuals(spark, data_dir, book.CELL_COLUMNS))
    return fuzzy_results.selectExpr(
        "side", "record_id", "candidates", "same_day_candidates"
    )


def candidate_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three bank candidates per residual switch record, by date distance then ID."""
    return fuzzy.get_top_candidates(book.residuals(spark, data_dir), length=3)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each residual switch record's best candidate, by closest date and then lowest ID."""
    top_candidates = fuzzy.get_top_candidates(book.residuals(spark, data_dir), length=1)
    return top_candidates.drop("candidate_rank")


def fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches between residual records that are each other's only candidate."""
    return classify.match_rows(_fuzzy_items(spark, data_dir))


def ambiguous_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return switch records whose fuzzy match is ambiguous, each with its best candidate."""
    return classify.exception_rows(
        _fuzzy_items(spark, data_dir).filter("outcome = 'AMBIGUOUS'")
    )


def consumed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residual records that have a candidate and so are not reported as missing."""
    residuals = book.residuals(spark, data_dir, book.CELL_COLUMNS)
    return fuzzy.residuals_with_candidates(residuals).selectExpr("side", "record_id")


def fuzzy_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual records that have no candidate after all matching passes."""
    return book.get_missing_records(spark, data_dir, LEDGER_SCHEMA)


def missing_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for switch and bank records with no counterpart after all passes."""
    missing = _fuzzy_items(spark, data_dir).filter(is_in("outcome", MISSING_CLASSES))
    return classify.exception_rows(missing)


def missing_in_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for switch transactions with no bank settlement."""
    return missing_exceptions(spark, data_dir).filter(
        "exception_class = 'MISSING_IN_BANK'"
    )


def missing_in_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exceptions for bank settlements with no switch transaction."""
    return missing_exceptions(spark, data_dir).filter(
        "exception_class = 'MISSING_IN_SWITCH'"
    )
