"""Streaming alerts that are raised as rows arrive and updated for late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.distributed.ordered import with_row_number
from ledgermatch.distributed.skew import (
    COLLECT_SALTS_EXPR,
    join_salted,
    join_lookup,
    with_salt,
)
from ledgermatch.functions.expressions import aggregate, over_clause, union_all
from ledgermatch.operators.corrections import RECORD_KEY
from ledgermatch.sources.clustering import build_covering_predicate
from ledgermatch.sources.ledgers import received_before
from ledgermatch.sources.tables import AppendTable, KeyedTable
from ledgermatch.sources.workspace import materialize, stage
from ledgermatch.streaming.job import StreamJob


class OverdueAlerts(StreamJob):
    """Alerts on successful payments that the bank has not reported within `DEADLINE_HOURS`.

    Deadlines are checked against event time (the latest `received_at`), not the wall clock, so
    replays give the same alerts. A payment is tracked until an on-time bank record is found.
    """

    output_mode = "update"
    DEADLINE_HOURS = 48
    ALERT = {
        "switch_record_id": "string",
        "utr": "string",
        "amount_minor": "bigint",
        "due_at": "timestamp_ntz",
        "bank_seen_at": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.clock = AppendTable(spark, f"{folder}/clock", {"latest": "timestamp_ntz"})
        self.watched = KeyedTable(
            spark,
            f"{folder}/watched",
            {**self.ALERT, "is_due": "boolean"},
            ["switch_record_id"],
        )

    def stream(self) -> DataFrame:
        """Stream new payments and the earliest bank arrival so far for each updated reference."""
        records_df = super().stream()
        is_tracked = "side = 'SWITCH' AND status = 'SETTLED' AND utr IS NOT NULL"
        payments_df = records_df.filter(is_tracked).selectExpr(
            "record_id AS switch_record_id",
            "utr",
            "amount_minor",
            f"received_at + INTERVAL {self.DEADLINE_HOURS} HOURS AS due_at",
        )
        references_df = aggregate(
            records_df,
            ["utr"],
            "min(received_at) FILTER (WHERE side = 'BANK') AS reported_at",
            "max(received_at) AS latest",
        )
        return union_all(payments_df, references_df)

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_df = stage(batch_df, self.spark)
        self.clock.append(batch_number, batch_df.selectExpr("max(latest) AS latest"))
        max_event_time = (
            self.clock.read(through=batch_number).selectExpr("max(latest)").scalar()
        )
        new_df = batch_df.filter("due_at IS NOT NULL").drop("reported_at", "latest")
        existing_df = self.watched.read(through=batch_number - 1).selectExpr(
            *new_df.columns, "struct(bank_seen_at, is_due) AS stored"
        )
        bank_reports_df = batch_df.filter("reported_at IS NOT NULL").selectExpr(
            "utr", "reported_at"
        )
        is_on_time = "bank_seen_at <= due_at"
        changes_df = (
            join_lookup(
                union_all(new_df, existing_df), bank_reports_df, ["utr"], "left"
            )
            .withColumn("clock", max_event_time)
            .selectExpr(
                "*",
                "coalesce(reported_at, stored.bank_seen_at) AS bank_seen_at",
                "due_at < clock AS is_due",
            )
            .filter(
                f"if({is_on_time}, stored IS NOT NULL, NOT stored <=> (bank_seen_at, is_due))"
            )
        )
        self.watched.merge(batch_number, changes_df, remove_where=is_on_time)

    def result(self) -> DataFrame:
        return self.watched.read().filter("is_due").selectExpr(*self.ALERT)


class DuplicateAlerts(StreamJob):
    """Alerts on postings within 24 hours of the previous one with the same reference and side.

    Such postings form a session window, or burst. A late row can merge two bursts and renumber
    later rows, so a reference's alerts are recomputed from 24 hours before its earliest new row.
    """

    POSTING = {
        "side": "string",
        "record_id": "string",
        "utr": "string",
        "received_at": "timestamp_ntz",
    }
    ALERT = {**POSTING, "first_record_id": "string", "copy_no": "bigint"}
    _REFERENCE = ["utr", "side"]
    _DAY = "INTERVAL 24 HOURS"

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        cluster_columns = ["utr", "received_at"]
        self.postings = AppendTable(
            spark, f"{folder}/postings", self.POSTING, cluster_columns
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            self.ALERT,
            RECORD_KEY,
            cluster_by=cluster_columns,
        )

    def stream(self) -> DataFrame:
        return super().stream().filter("utr IS NOT NULL").selectExpr(*self.POSTING)

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        new_df = self.postings.append(batch_number, batch_df)
        lookback_date = new_df.selectExpr(
            f"date(min(received_at) - {self._DAY})"
        ).first()[0]
        predicate = f"{build_covering_predicate(new_df, 'utr')} AND NOT {received_before(lookback_date or date.max)}"
        lookback_df = aggregate(
            new_df, self._REFERENCE, f"min(received_at) - {self._DAY} AS horizon"
        )
        history_df = join_lookup(
            self.postings.read(batch_number - 1).filter(predicate),
            lookback_df,
            self._REFERENCE,
        )
        postings_df = stage(
            history_df.filter("received_at >= horizon").select(*self.POSTING)
        ).union(new_df)
        duplicate_keys_df = aggregate(
            postings_df, self._REFERENCE, "count(*) AS copies"
        ).filter("copies > 1")
        existing_df = self.alerts.read(batch_number - 1, predicate).selectExpr(
            *RECORD_KEY, "struct(first_record_id, copy_no) AS stored"
        )
        duplicates_df = join_lookup(
            postings_df, duplicate_keys_df, self._REFERENCE
        ).selectExpr(*self.POSTING)
        candidates_df = duplicates_df.join(existing_df, RECORD_KEY, "left")
        alerts_df = self._place_in_bursts(candidates_df).filter("copy_no > 1")
        self.alerts.merge(
            batch_number, alerts_df.filter("NOT stored <=> (first_record_id, copy_no)")
        )

    def _place_in_bursts(self, postings_df: DataFrame) -> DataFrame:
        """Add `first_record_id` and `copy_no`, resuming from a burst's first row's `stored` alert.

        Postings on the same calendar day always share a burst, so daily aggregates are sessionized.
        """
        numbered_df = with_row_number(
            postings_df, self._REFERENCE, ["received_at", "record_id"], "place"
        )
        salted_df = with_salt(materialize(numbered_df), "record_id")
        salted_df = salted_df.selectExpr("*", "date(received_at) AS day")
        group_keys = [*self._REFERENCE, "day"]
        window = over_clause(self._REFERENCE, "day")
        daily_df = aggregate(
            salted_df,
            group_keys,
            "min(struct(place, received_at, record_id, stored)) AS earliest",
            "max(received_at) AS latest",
            COLLECT_SALTS_EXPR,
        ).selectExpr(
            "*",
            f"earliest.received_at <= lag(latest) {window} + {self._DAY} AS continues",
        )
        bursts_df = daily_df.selectExpr(
            *group_keys,
            "salts",
            f"max(if(continues, NULL, earliest)) {window} AS opener",
        )
        return join_salted(salted_df, bursts_df, group_keys).selectExpr(
            *postings_df.columns,
            "coalesce(opener.stored.first_record_id, opener.record_id) AS first_record_id",
            "coalesce(opener.stored.copy_no, 1) + place - opener.place AS copy_no",
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
