"""Update stored ledgers and results with incremental loads, corrections and review decisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators.corrections import (
    corrected_ledgers,
    prefilter_ledgers,
    build_version_history,
)
from ledgermatch.operators.reconciliation import reconcile
from ledgermatch.plans.incremental import IncrementalMatches
from ledgermatch.plans.jobs import current_run
from ledgermatch.plans.stores import (
    DailyMatchTable,
    ExceptionHistory,
    LedgerStore,
    MatchStore,
)
from ledgermatch.queries import book
from ledgermatch.queries.runs import run_reconciliation_job
from ledgermatch.reports.audit import summarize_queue_at_closings
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA
from ledgermatch.sources.ledgers import (
    arrival_periods,
    read_ledgers,
    read_table,
    received_before,
)
from ledgermatch.sources.versions import save_table
from ledgermatch.sources.workspace import stage, new_work_folder

DAILY_LOAD_DATES = (date(2025, 3, 29), date(2025, 3, 30), date(2025, 3, 31))
CLOSING_DATES = (date(2025, 2, 14), date(2025, 2, 28), date(2025, 3, 14), book.AS_OF)


def _read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_corrections")


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both ledgers, merge the corrections into them, and return the current records."""
    store = LedgerStore(spark, new_work_folder(spark, "ledgers"))
    store.create(*read_ledgers(spark, data_dir))
    store.merge(1, _read_corrections(spark, data_dir))
    return store.records()


def ledger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every version of each record with its validity period (SCD Type 2)."""
    history = build_version_history(
        book.records(spark, data_dir), _read_corrections(spark, data_dir)
    )
    return save_table(history, new_work_folder(spark, "history"))


def reconcile_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the backlog, then each daily load; return each pair with the loads it was valid in."""
    ledgers = read_ledgers(spark, data_dir, RECEIVED_LEDGER_SCHEMA)
    matches = IncrementalMatches(spark, new_work_folder(spark, "increments"))
    for load_number, period in enumerate(arrival_periods(DAILY_LOAD_DATES), start=1):
        matches.load(load_number, *(ledger.filter(period) for ledger in ledgers))
    return matches.history()


def exception_queue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored exception's state after corrections: resolved, still open or new."""
    original = read_ledgers(spark, data_dir)
    corrected = corrected_ledgers(*original, _read_corrections(spark, data_dir))
    history = ExceptionHistory(spark, new_work_folder(spark, "queue"))
    for run_number, ledgers in enumerate((original, corrected), start=1):
        history.merge(
            run_number,
            reconcile(*ledgers, book.AS_OF, store_matches=False).exceptions(),
        )
    return history.table.read().selectExpr(
        *history.ITEM, "state", "txn_id", "severity", "aging_bucket", "settlement_date"
    )


def restate_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the daily match table with the closing day's corrections; return one row per day."""
    ledgers = read_ledgers(spark, data_dir)
    corrections = _read_corrections(spark, data_dir)
    table = DailyMatchTable(spark, new_work_folder(spark, "daily-matches"))
    # Prefilter once for records that may have a correction, and reuse the result in both runs.
    prefiltered = [
        (stage(candidates), rest)
        for candidates, rest in prefilter_ledgers(*ledgers, corrections)
    ]

    def restate(known_corrections: DataFrame) -> DataFrame:
        return table.restate(
            reconcile(
                *corrected_ledgers(*ledgers, known_corrections, prefiltered)
            ).matches()
        )

    restate(corrections.filter(received_before(book.AS_OF)))
    return restate(corrections)


def reconcile_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the exception queue as of each closing date, using only rows received by then."""
    return summarize_queue_at_closings(
        book.records(spark, data_dir, RECEIVED_LEDGER_SCHEMA), CLOSING_DATES
    )


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add manual matches to the match store and return the outcome of each review decision."""
    store = MatchStore(current_run(spark, run_reconciliation_job(spark, data_dir)))
    decisions = read_table(spark, data_dir, "review_decisions")
    return store.apply_decisions(decisions, *read_ledgers(spark, data_dir))
