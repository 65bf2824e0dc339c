"""The accounting period's closing date and shared query inputs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import exact
from ledgermatch.operators.fuzzy import residuals_without_candidates
from ledgermatch.operators.reconciliation import Reconciliation, reconcile
from ledgermatch.schema import LEDGER_SCHEMA
from ledgermatch.sources.ledgers import read_ledgers
from ledgermatch.sources.workspace import materialize

AS_OF = date(2025, 3, 31)

# Columns needed to compare residuals by reference, and by amount, counterparty and date.
REFERENCE_COLUMNS = ("record_id", "utr", "amount_minor")
CELL_COLUMNS = (*REFERENCE_COLUMNS, "counterparty", "settlement_date")


def records(
    spark: SparkSession, data_dir: str, schema: Mapping[str, str] = LEDGER_SCHEMA
) -> DataFrame:
    """Read and union both ledgers, tagging each row with its `side`."""
    return exact.union_ledgers(*read_ledgers(spark, data_dir, schema), schema)


def read_matching_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both ledgers, selecting only the columns needed for matching."""
    return exact.union_ledgers(*read_ledgers(spark, data_dir), exact.MATCHING_COLUMNS)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact pass on both ledgers and return its items."""
    return exact.exact_pass(read_matching_records(spark, data_dir))


def residuals(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = exact.MATCHING_COLUMNS
) -> DataFrame:
    """Materialize the residuals of the exact pass, selecting only `side` and `columns`."""
    return materialize(
        exact.find_residuals(records(spark, data_dir).selectExpr("side", *columns))
    )


def get_missing_records(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Return the residuals that have no fuzzy match candidates."""
    return residuals_without_candidates(residuals(spark, data_dir, columns))


def build_reconciliation(
    spark: SparkSession,
    data_dir: str,
    carry: Sequence[str] = (),
    store_matches: bool = False,
) -> Reconciliation:
    """Reconcile the ledgers as of the closing date without publishing the results."""
    ledgers = read_ledgers(spark, data_dir)
    return reconcile(*ledgers, AS_OF, carry=carry, store_matches=store_matches)
