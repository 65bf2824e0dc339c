"""Streaming aggregations: match state per reference, failure rates, and daily totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import aggregate, union_all
from ledgermatch.functions.rules import SIDE_COUNT_EXPRS, pair_outcome, side_totals
from ledgermatch.operators.corrections import RECORD_KEY
from ledgermatch.operators.exact import REFERENCE_HASH, REFERENCE_KEY
from ledgermatch.plans.stores import LedgerStore
from ledgermatch.schema import RECEIVED_LEDGER_SCHEMA, CORRECTION_SCHEMA, SIDES
from ledgermatch.sources.clustering import build_covering_predicate
from ledgermatch.sources.tables import KeyedTable
from ledgermatch.streaming.job import StreamJob


class LiveAggregate(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table."""

    output_mode = "update"
    TYPES: Mapping[str, str]
    KEY: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.table = KeyedTable(spark, f"{folder}/table", self.TYPES, self.KEY)

    def store(self, batch_df: DataFrame, version: int) -> None:
        if self.table.versions.find(version):
            batch_df.write.save(format="noop", mode="append")
        else:
            self.table.merge(version, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class ReferenceState(LiveAggregate):
    """Tracks the exact-match state of each reference as its rows arrive."""

    KEY = REFERENCE_KEY
    TYPES = {
        "reference_hash": "bigint",
        "utr": "string",
        "switch_rows": "bigint",
        "bank_rows": "bigint",
        "state": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    }

    def stream(self) -> DataFrame:
        comparison_exprs = (
            f"min({name}) FILTER (WHERE side = '{side}') AS {side.lower()}_{name}"
            for side in SIDES
            for name in ("amount_minor", "status", "settlement_date")
        )
        references_df = aggregate(
            super().stream().filter("utr IS NOT NULL"),
            [REFERENCE_HASH, "utr"],
            *SIDE_COUNT_EXPRS,
            *comparison_exprs,
            "min(received_at) AS first_seen",
            "max(received_at) AS last_seen",
        )
        state_expr = f"""CASE
            WHEN switch_rows > 1 OR bank_rows > 1 THEN 'DUPLICATE'
            WHEN bank_rows = 0 THEN 'AWAITING_BANK'
            WHEN switch_rows = 0 THEN 'AWAITING_SWITCH'
            ELSE {pair_outcome("switch_", "bank_", agreed="MATCHED")} END AS state"""
        return references_df.selectExpr("*", state_expr).selectExpr(*self.TYPES)

    def result(self) -> DataFrame:
        return super().result().drop("reference_hash")


class FailureWindows(LiveAggregate):
    """Tracks the switch's failure rate over 1-hour windows that slide every 15 minutes."""

    sources = {
        "switch": {
            name: RECEIVED_LEDGER_SCHEMA[name] for name in ("status", "txn_time")
        }
    }
    KEY = ("window_start",)
    TYPES = {
        "window_start": "timestamp_ntz",
        "attempts": "bigint",
        "failed": "bigint",
        "failure_rate": "double",
        "alarm": "boolean",
    }
    ALARM_MIN_ATTEMPTS = 20
    ALARM_MIN_PERCENT = 10

    def stream(self) -> DataFrame:
        return aggregate(
            self.read("switch"),
            ["window(txn_time, '1 hour', '15 minutes') AS window"],
            "count(*) AS attempts",
            "count_if(status = 'FAILED') AS failed",
        ).selectExpr(
            "window.start AS window_start",
            "attempts",
            "failed",
            "failed / attempts AS failure_rate",
            f"""attempts >= {self.ALARM_MIN_ATTEMPTS}
                AND 100 * failed >= {self.ALARM_MIN_PERCENT} * attempts AS alarm""",
        )


class DailyTotals(StreamJob):
    """Applies corrections to both ledgers and maintains their totals per day and currency.

    Totals are updated incrementally: each effective correction subtracts the record version it
    replaces and adds the new one, so the full ledgers are aggregated only once.
    """

    sources = {"corrections": CORRECTION_SCHEMA}
    KEY = {"settlement_date": "date", "currency": "string"}
    FIGURES = ("switch_rows", "bank_rows", "switch_amount_minor", "bank_amount_minor")

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.ledgers = LedgerStore(spark, f"{folder}/ledgers")
        schema = {**self.KEY, **dict.fromkeys(self.FIGURES, "bigint")}
        self.totals = KeyedTable(spark, f"{folder}/totals", schema, list(self.KEY))

    def create(self, switch_df: DataFrame, bank_df: DataFrame) -> None:
        """Write the initial ledgers and totals. Does nothing if they already exist."""
        self.ledgers.create(switch_df, bank_df)
        self.totals.merge(
            0, aggregate(self.ledgers.records(0), list(self.KEY), *side_totals())
        )

    def stream(self) -> DataFrame:
        if not self.totals.versions.find(0):
            raise FileNotFoundError(
                f"{self.folder} has no ledgers to correct yet; create them first"
            )
        return self.read("corrections")

    def store(self, batch_df: DataFrame, version: int) -> None:
        applied_df = self.ledgers.merge(version, batch_df)
        previous_df = self.ledgers.records(
            version - 1, build_covering_predicate(applied_df, "record_id")
        )
        replaced_df = previous_df.join(applied_df, RECORD_KEY, "left_semi")
        changes_df = union_all(
            applied_df.filter("NOT is_delete").selectExpr("*", "1 AS direction"),
            replaced_df.selectExpr("*", "-1 AS direction"),
        )
        deltas_df = aggregate(
            changes_df, list(self.KEY), *side_totals("direction"), "true AS has_moved"
        )
        totals_df = aggregate(
            union_all(deltas_df, self.totals.read(through=version - 1)),
            list(self.KEY),
            *(f"sum({name}) AS {name}" for name in self.FIGURES),
            "bool_or(has_moved) AS has_moved",
        )
        self.totals.merge(
            version,
            totals_df.filter("has_moved"),
            remove_where="switch_rows + bank_rows = 0",
        )

    def result(self) -> DataFrame:
        gap_expr = "switch_amount_minor - bank_amount_minor AS gap_minor"
        return self.totals.read().selectExpr("*", gap_expr)
