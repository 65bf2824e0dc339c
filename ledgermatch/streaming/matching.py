"""Streaming reconciliation: provisional matches and the full exception queue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.distributed.skew import join_lookup, tiled_join
from ledgermatch.operators import classify
from ledgermatch.operators.exact import (
    IS_EXACT_MATCH,
    MATCHING_COLUMNS,
    REFERENCE_KEY,
    exact_pass,
)
from ledgermatch.operators.fuzzy import DEFAULT_RULE, FuzzyRule
from ledgermatch.plans.incremental import OpenItems
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA
from ledgermatch.sources.clustering import build_covering_predicate
from ledgermatch.sources.tables import AppendTable
from ledgermatch.sources.workspace import stage
from ledgermatch.streaming.job import StreamJob


class ProvisionalMatches(StreamJob):
    """Matches switch and bank rows with equal payment keys received at most `WINDOW_HOURS` apart.

    A stream-stream join would need unbounded state to avoid dropping late rows, and would process
    each key in a single task. Instead, each batch is joined to the stored rows with the same
    payment keys, and hot keys are split into tiles to limit skew.
    """

    WINDOW_HOURS = 72
    PAYMENT = ("utr", "amount_minor", "status", "settlement_date")
    ARRIVAL = {
        "side": "string",
        **{
            name: RECEIVED_LEDGER_SCHEMA[name]
            for name in ("record_id", *PAYMENT, "received_at")
        },
    }
    TYPES = {
        "switch_record_id": "string",
        "bank_record_id": "string",
        "utr": "string",
        "amount_minor": "bigint",
        "confirmed_at": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.arrivals = AppendTable(spark, f"{folder}/arrivals", self.ARRIVAL, ["utr"])
        self.matches = AppendTable(spark, f"{folder}/matches", self.TYPES)

    def stream(self) -> DataFrame:
        return super().stream().selectExpr(*self.ARRIVAL).dropna(subset=self.PAYMENT)

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        new_df = self.arrivals.append(batch_number, batch_df)
        predicate = f"{build_covering_predicate(new_df, 'utr')} AND {build_covering_predicate(new_df, 'settlement_date')}"
        history_df = self.arrivals.read(through=batch_number - 1).filter(predicate)
        existing_df = join_lookup(
            history_df, new_df.select(*self.PAYMENT).distinct(), self.PAYMENT
        )
        existing_df = stage(existing_df.select(*self.ARRIVAL))
        # Join new rows to all earlier rows, but only switch to bank within a batch to avoid duplicates.
        candidates_df = existing_df.union(new_df.filter("side = 'BANK'")).selectExpr(
            *self.PAYMENT,
            "if(side = 'BANK', 'SWITCH', 'BANK') AS side",
            "record_id AS partner_id",
            "received_at AS partner_received_at",
        )
        window = f"INTERVAL {self.WINDOW_HOURS} HOURS"
        matches_df = (
            tiled_join(new_df, candidates_df, [*self.PAYMENT, "side"])
            .filter(
                f"partner_received_at BETWEEN received_at - {window} AND received_at + {window}"
            )
            .selectExpr(
                "if(side = 'SWITCH', record_id, partner_id) AS switch_record_id",
                "if(side = 'SWITCH', partner_id, record_id) AS bank_record_id",
                "utr",
                "amount_minor",
                "greatest(received_at, partner_received_at) AS confirmed_at",
            )
        )
        self.matches.append(batch_number, matches_df)

    def result(self) -> DataFrame:
        return self.matches.read()


class LiveExceptionQueue(StreamJob):
    """Incrementally maintains the exception queue to match a full run over all rows read so far.

    The exact pass runs as a streaming aggregation that emits the references updated in each batch.
    Item ages are computed at read time, so a date change requires no rewrite.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date | None = None,
        rule: FuzzyRule = DEFAULT_RULE,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.as_of = as_of
        self.queue = OpenItems(spark, f"{folder}/queue", rule)

    def stream(self) -> DataFrame:
        return exact_pass(super().stream().selectExpr("side", *MATCHING_COLUMNS))

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        if batch_number > 1:
            # An exact match can only close an item, so null out its detail columns before staging.
            retained_columns = (*REFERENCE_KEY, "outcome")
            detail_columns = (
                name for name in batch_df.columns if name not in retained_columns
            )
            detail_exprs = (
                f"if({IS_EXACT_MATCH}, NULL, {name}) AS {name}"
                for name in detail_columns
            )
            batch_df = stage(
                batch_df.selectExpr(*retained_columns, *detail_exprs), self.spark
            )
        self.queue.revise(batch_number, batch_df)

    def result(self) -> DataFrame:
        exceptions_df = classify.exception_rows(self.queue.table.read())
        return classify.grade_exceptions(exceptions_df, self.as_of or date.today())
