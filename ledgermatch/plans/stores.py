"""Persisted ledgers, exception queues and match tables, with their merge logic.

Each merge takes a monotonically increasing batch or run number. Replaying a number is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import aggregate, union_all
from ledgermatch.operators import decisions as manual
from ledgermatch.operators.corrections import RECORD_KEY, get_latest_corrections
from ledgermatch.operators.exact import union_ledgers
from ledgermatch.plans.jobs import StoredRun
from ledgermatch.schema import EXCEPTION_SCHEMA, LEDGER_SCHEMA, MATCH_SCHEMA
from ledgermatch.sources.clustering import build_covering_predicate
from ledgermatch.sources.tables import DatedTable, KeyedTable
from ledgermatch.sources.workspace import materialize, stage


class LedgerStore:
    """Both ledgers with their corrections applied.

    Each record tracks the last correction applied to it, and deleted records remain as tombstones.
    Duplicate or stale corrections therefore have no effect.
    """

    TYPES = {
        "side": "string",
        **LEDGER_SCHEMA,
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_delete": "boolean",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, self.TYPES, RECORD_KEY, cluster_by=["record_id"]
        )

    def create(self, switch: DataFrame, bank: DataFrame) -> None:
        """Store the uncorrected ledgers as batch 0."""
        originals = union_ledgers(switch, bank).selectExpr(
            "*",
            "bigint(NULL) AS change_id",
            "cast(NULL AS timestamp_ntz) AS changed_at",
            "false AS is_delete",
        )
        self.table.merge(0, originals)

    def merge(self, batch_number: int, corrections: DataFrame) -> DataFrame:
        """Merge a batch of corrections and return those that took effect.

        Only a previously applied correction can take precedence, so uncorrected rows are not read.
        """
        latest_corrections = stage(
            get_latest_corrections(corrections), self.table.spark
        )
        applied_versions = (
            self.table.read(
                batch_number - 1,
                (
                    build_covering_predicate(latest_corrections, "record_id")
                    if batch_number > 1
                    else "true"
                ),
            )
            .filter("change_id IS NOT NULL")
            .selectExpr(*RECORD_KEY, "struct(changed_at, change_id) AS applied")
        )
        is_newer = "applied IS NULL OR (changed_at, change_id) > applied"
        joined = latest_corrections.join(applied_versions, RECORD_KEY, "left")
        effective_corrections = stage(joined.filter(is_newer).drop("applied"))
        self.table.merge(batch_number, effective_corrections)
        return effective_corrections

    def records(
        self, through: int | None = None, id_predicate: str = "true"
    ) -> DataFrame:
        """Return the non-deleted records, each with its last applied `change_id`.

        `id_predicate` is a SQL predicate on `record_id` used to prune the scan.
        """
        active_records = self.table.read(through, id_predicate).filter("NOT is_delete")
        return active_records.selectExpr("side", *LEDGER_SCHEMA, "change_id")


class ExceptionHistory:
    """The exception queue across runs. Items are NEW, OPEN or RESOLVED, and are never deleted."""

    ITEM = ("exception_class", "switch_record_id", "bank_record_id")

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, {**EXCEPTION_SCHEMA, "state": "string"}, self.ITEM
        )

    def merge(self, run_number: int, exceptions: DataFrame) -> None:
        """Merge a run's full exception queue. A resolved item that reappears becomes NEW again."""
        details_expr = f"struct({', '.join(name for name in EXCEPTION_SCHEMA if name not in self.ITEM)})"
        unresolved = self.table.read(through=run_number - 1).filter(
            "state <> 'RESOLVED'"
        )
        versions = union_all(
            unresolved.selectExpr(*self.ITEM, f"{details_expr} AS stored", "state"),
            exceptions.selectExpr(*self.ITEM, f"{details_expr} AS raised"),
        )
        items = aggregate(
            versions,
            self.ITEM,
            "max(stored) AS stored",
            "max(raised) AS raised",
            "max(state) AS stored_state",
        )
        changes = items.filter(
            "NOT (stored_state <=> 'OPEN' AND stored <=> raised)"
        ).selectExpr(
            *self.ITEM,
            "coalesce(raised, stored) AS details",
            """CASE WHEN raised IS NULL THEN 'RESOLVED' WHEN stored IS NULL THEN 'NEW'
                ELSE 'OPEN' END AS state""",
        )
        self.table.merge(run_number, changes.selectExpr("*", "details.*"))


class MatchStore:
    """The matches of a saved run, together with the manual links added to them."""

    def __init__(self, run: StoredRun):
        self.run = run
        path = f"{run.folder}/manual_matches"
        self.links = KeyedTable(run.spark, path, MATCH_SCHEMA, ["switch_record_id"])

    def apply_decisions(
        self, decisions: DataFrame, switch: DataFrame, bank: DataFrame
    ) -> DataFrame:
        """Sync the manual links with the full decision log and return the decision outcomes.

        Existing links are not duplicated, and superseded links are removed.
        """
        records = union_ledgers(switch, bank)
        outcomes = stage(
            manual.evaluate_decisions(decisions, records, self.run.matches())
        )
        manual_matches = manual.build_manual_matches(outcomes, switch, bank)
        self.links.replace(self.links.versions.next_number(), manual_matches)
        return outcomes

    def matches(self) -> DataFrame:
        """Return the union of the automatic and manual matches."""
        return self.run.matches().unionByName(self.links.read())


class DailyMatchTable:
    """Matches partitioned by the switch's settlement date and restated per partition."""

    DATE = "switch_settlement_date"

    # SHA-256 truncated to 128 bits. JSON field names keep nulls and column boundaries unambiguous.
    _DIGEST = f"unhex(left(sha2(to_json(struct({', '.join(MATCH_SCHEMA)})), 256), 32)) AS digest"

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatedTable(spark, path, MATCH_SCHEMA, self.DATE)

    def restate(self, matches: DataFrame) -> DataFrame:
        """Sync the table with `matches`, overwriting only the date partitions that changed.

        Returns the old, new, added and removed row counts for each date.
        """
        if self.table.indexes.latest():
            sizes = None
            daily_counts = materialize(self._compare(matches))
        else:
            # Every row is new on the initial load, so the file-sizing pass also gives the counts.
            sizes = materialize(self.table.measure(matches))
            daily_counts = sizes.selectExpr(
                self.DATE,
                "0L AS old_rows",
                "total_rows AS new_rows",
                "total_rows AS added_rows",
                "0L AS removed_rows",
            )
        daily_counts = daily_counts.selectExpr(
            "*", "added_rows + removed_rows > 0 AS rewritten"
        )
        changed_dates = (
            daily_counts.filter("rewritten").selectExpr(self.DATE, "new_rows").collect()
        )
        if changed_dates:
            self.table.replace_dates(
                matches,
                filled=[day for day, new_rows in changed_dates if new_rows],
                emptied=[day for day, new_rows in changed_dates if not new_rows],
                sizes=sizes,
            )
        return daily_counts

    def _compare(self, matches: DataFrame) -> DataFrame:
        """Count row changes per date, comparing row hashes to avoid shuffling full rows."""
        rows = union_all(
            self.table.read().selectExpr("*", "true AS is_old", "false AS is_new"),
            matches.selectExpr("*", "false AS is_old", "true AS is_new"),
        )
        flags = ("bool_or(is_old) AS is_old", "bool_or(is_new) AS is_new")
        return aggregate(
            aggregate(rows, [self.DATE, self._DIGEST], *flags),
            [self.DATE],
            "count_if(is_old) AS old_rows",
            "count_if(is_new) AS new_rows",
            "count_if(NOT is_old) AS added_rows",
            "count_if(NOT is_new) AS removed_rows",
        )
