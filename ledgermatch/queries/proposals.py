"""Queries that propose resolutions for records the core rules leave unmatched."""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import duplicates, exact
from ledgermatch.queries import book
from ledgermatch.recovery import (
    aliases,
    cases,
    closest_first,
    links,
    netting,
    references,
    typos,
)
from ledgermatch.recovery.near_misses import find_near_misses
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA

_NETTING_COLUMNS = (*book.CELL_COLUMNS, "status", "currency")


def duplicate_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair quarantined rows one-to-one so that only surplus duplicates need review."""
    return duplicates.pair_duplicates(
        book.records(spark, data_dir, RECEIVED_LEDGER_SCHEMA)
    )


def split_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that the bank may have settled in instalments under one reference."""
    return duplicates.classify_split_settlements(book.records(spark, data_dir))


def missing_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unsettled switch row, find unmatched bank rows differing only in date or amount."""
    return find_near_misses(
        book.get_missing_records(spark, data_dir, book.CELL_COLUMNS)
    )


def canonical_reference_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair residual records whose references differ only in case, padding or punctuation."""
    records = book.read_matching_records(spark, data_dir).drop("txn_id", "counterparty")
    return references.find_canonical_pairs(exact.find_residuals(records))


def truncated_reference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair truncated bank references with switch references by prefix match."""
    return references.find_truncated_pairs(
        book.residuals(spark, data_dir, book.REFERENCE_COLUMNS)
    )


def reference_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair residual records whose references are within an edit distance of two."""
    return typos.find_typo_pairs(
        book.residuals(spark, data_dir, book.REFERENCE_COLUMNS), max_edits=2
    )


def netted_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank payouts that equal the sum of all of a payee's unpaired payments for that day."""
    return netting.find_netted_settlements(
        book.residuals(spark, data_dir, _NETTING_COLUMNS)
    )


def partial_netting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subsets of a payee's unmatched payments that sum to an unmatched payout near in date."""
    missing = book.get_missing_records(spark, data_dir, [*_NETTING_COLUMNS, "txn_time"])
    return netting.find_partial_netting(missing)


def ambiguity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ambiguous records so that one reviewer sees all competing candidates."""
    return cases.find_ambiguity_clusters(
        book.residuals(spark, data_dir, book.CELL_COLUMNS)
    )


def closest_first_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair candidates one-to-one, by closest date and then lowest ID."""
    return closest_first.pair_closest_first(
        book.residuals(spark, data_dir, book.CELL_COLUMNS)
    )


def ambiguity_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and amount left unmatched per cluster under an optimal pairing."""
    return cases.compute_ambiguity_shortfall(
        book.residuals(spark, data_dir, book.CELL_COLUMNS)
    )


def counterparty_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counterparty aliases using the names each side records for the same payments."""
    return aliases.find_alias_groups(book.read_matching_records(spark, data_dir))


def proposed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all reference search results into one review list, using each record at most once."""
    return links.propose_links(book.residuals(spark, data_dir))
