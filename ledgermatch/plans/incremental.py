"""Incremental reconciliation, with the same results as a full run over all loads so far.

A load affects only the references it contains and the residuals whose candidates, one or two hops
away, were added or removed. Only those are recomputed, and only changed rows are written.
State is clustered by lookup key, so a load reads only the pages that contain its keys.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.distributed.skew import join_lookup, split_by_bloom_filter
from ledgermatch.functions.expressions import (
    aggregate,
    join_null_safe,
    literal,
    union_all,
)
from ledgermatch.operators import classify, exact
from ledgermatch.operators.exact import (
    IS_EXACT_MATCH,
    IS_RESIDUAL,
    MATCHING_COLUMNS,
    REFERENCE_KEY,
)
from ledgermatch.operators.fuzzy import (
    BLOCK_KEY,
    DEFAULT_RULE,
    FuzzyRule,
    to_fuzzy_items,
    fuzzy_pass,
    with_cell_key,
)
from ledgermatch.operators.reconciliation import resolve_residuals
from ledgermatch.schema import LEDGER_SCHEMA, MATCH_SCHEMA, MATCH_REASONS
from ledgermatch.sources.clustering import build_covering_predicate
from ledgermatch.sources.files import read_parquet, input_size_in_bytes
from ledgermatch.sources.tables import AppendTable, KeyedTable
from ledgermatch.sources.versions import ROW_VERSION_EXPR
from ledgermatch.sources.workspace import materialize, stage

REFERENCE_SCHEMA = {"reference_hash": "bigint", "utr": "string"}

_RECORD_SCHEMA = {
    "side": "string",
    **{name: LEDGER_SCHEMA[name] for name in MATCHING_COLUMNS},
}
_ITEM_SCHEMA = {
    **REFERENCE_SCHEMA,
    "outcome": "string",
    "switch_rows": "bigint",
    "bank_rows": "bigint",
    **{
        f"{side}_{name}": LEDGER_SCHEMA[name]
        for side in ("switch", "bank")
        for name in MATCHING_COLUMNS
    },
}

# Each block's days are encoded as bitmasks, one per 64-day span. Null days get their own span.
_DAY_SPAN_EXPR = "day >> 6 AS span"
_DAY_BIT = "shiftleft(1L, coalesce(day, 0) & 63)"


def _join_by_reference(rows: DataFrame, references: DataFrame) -> DataFrame:
    """Force a sort-merge join, as Spark's compressed-size estimates cause oversized broadcasts."""
    return join_null_safe(rows, references.hint("merge"), REFERENCE_KEY)


def _filter_by_references(history: DataFrame, references: DataFrame) -> DataFrame:
    """Filter a large history table to the given references, which must be distinct."""
    candidates, _ = split_by_bloom_filter(history, references, REFERENCE_KEY)
    # Avoid a semi join: Spark would push it below the Bloom filter and shuffle the whole history.
    return _join_by_reference(candidates, references.selectExpr(*REFERENCE_KEY))


class OpenItems:
    """State persisted across loads, with one item per reference that is not an exact match.

    Residuals are also stored in a second table, clustered for candidate lookups.
    """

    _SOUGHT_BY = ("amount_minor", "settlement_date")

    def __init__(self, spark: SparkSession, path: str, rule: FuzzyRule = DEFAULT_RULE):
        self.rule = rule
        self.table = KeyedTable(
            spark, f"{path}/items", _ITEM_SCHEMA, REFERENCE_KEY, cluster_by=["utr"]
        )
        self.residuals = KeyedTable(
            spark,
            f"{path}/residuals",
            _RECORD_SCHEMA,
            ("record_id", "side"),
            cluster_by=self._SOUGHT_BY,
        )

    def revise(
        self, load_number: int, updates: DataFrame, range_predicate: str | None = None
    ) -> None:
        """Merge a load into the open items. Load numbers start at 1.

        `updates` holds the exact-pass items for the load's references, each computed over all rows
        of that reference so far. The first load scans them once; for later loads they must be
        persisted. For exact matches, only the reference and outcome are used. `range_predicate` is
        the result of `build_covering_predicate` for the items, if already computed.
        """
        unmatched = updates.filter(f"NOT {IS_EXACT_MATCH}")
        if load_number == 1:
            # Most items are exact matches. Stage the rest so each step below avoids a full rescan.
            unmatched = stage(unmatched, self.table.spark)
            self.residuals.merge(load_number, exact.residuals(unmatched))
            changes = resolve_residuals(unmatched, self.rule)
        else:
            item_delta = stage(
                union_all(
                    unmatched, self._outdated(load_number, updates, range_predicate)
                )
            )
            is_superseded = "new_outcome IS NOT NULL"
            residual_delta = exact.residuals(item_delta, keep=["new_outcome"])
            self.residuals.merge(
                load_number, residual_delta, remove_where=is_superseded
            )
            changes = union_all(
                item_delta.selectExpr(*REFERENCE_KEY, "new_outcome AS outcome").filter(
                    IS_EXACT_MATCH
                ),
                item_delta.filter(f"NOT ({is_superseded} OR {IS_RESIDUAL})").drop(
                    "new_outcome"
                ),
                self._decide_around(load_number, residual_delta),
            )
        self.table.merge(load_number, stage(changes), remove_where=IS_EXACT_MATCH)

    def _outdated(
        self, load_number: int, updates: DataFrame, range_predicate: str | None
    ) -> DataFrame:
        """Return the stored items superseded by `updates`, with each reference's `new_outcome`."""
        # Building the predicate scans the load twice and saves at most one scan of the table.
        if not range_predicate and 2 * input_size_in_bytes(
            updates
        ) < input_size_in_bytes(self.table.read(load_number - 1)):
            range_predicate = build_covering_predicate(updates, "utr")
        outcomes = updates.selectExpr(*REFERENCE_KEY, "outcome AS new_outcome")
        join_outcomes = partial(_join_by_reference, references=outcomes)
        return self.table.read_part(
            join_outcomes, load_number - 1, range_predicate or "true"
        )

    def _decide_around(self, load_number: int, residual_delta: DataFrame) -> DataFrame:
        """Recompute items for residuals within two candidate hops of an added or removed one."""
        radius_days = 2 * self.rule.max_days
        # Rematching the affected residuals requires their neighbours too, so read twice the radius.
        offsets_expr = (
            f"explode(sequence({-2 * radius_days}, {2 * radius_days})) AS step"
        )
        cells = with_cell_key(residual_delta, self.rule).selectExpr(
            *BLOCK_KEY, "day", offsets_expr
        )
        day_masks = aggregate(
            cells.selectExpr(*BLOCK_KEY, "day + step AS day", "step"),
            [*BLOCK_KEY, _DAY_SPAN_EXPR],
            f"bit_or({_DAY_BIT}) AS nearby_days",
            f"bit_or(if(abs(step) <= {radius_days}, {_DAY_BIT}, 0)) AS affected_days",
        )

        def select_nearby(residuals: DataFrame) -> DataFrame:
            keyed_residuals = with_cell_key(residuals, self.rule).selectExpr(
                "*", _DAY_SPAN_EXPR
            )
            return (
                join_lookup(keyed_residuals, day_masks, [*BLOCK_KEY, "span"])
                .filter(f"nearby_days & {_DAY_BIT} <> 0")
                .selectExpr(
                    *residuals.columns,
                    f"affected_days & {_DAY_BIT} <> 0 AS is_affected",
                )
            )

        # There is at most one row per calendar day, so a single partition is enough.
        dates = materialize(
            residual_delta.select("settlement_date").distinct()
        ).coalesce(1)
        dates = dates.selectExpr("*", offsets_expr)
        dates = dates.selectExpr("date_add(settlement_date, step) AS settlement_date")
        dates = dates.filter("(year(settlement_date) BETWEEN 1 AND 9999) IS NOT FALSE")
        range_predicate = f"{build_covering_predicate(residual_delta, 'amount_minor')} AND {build_covering_predicate(dates, 'settlement_date')}"
        nearby = self.residuals.read_part(select_nearby, load_number, range_predicate)
        fuzzy_results = fuzzy_pass(materialize(nearby).hint("merge"), self.rule)
        return to_fuzzy_items(fuzzy_results.filter("is_affected"))


class IncrementalMatches:
    """A persisted history of all matches, with the loads during which each was active.

    A load reads back only fuzzy matches, which are clustered separately. Exact matches, the bulk of
    the table, are derived from the reference summaries, which the load has to read anyway.
    """

    COUPLE = ("switch_record_id", "bank_record_id")
    TYPES = {
        **REFERENCE_SCHEMA,
        **MATCH_SCHEMA,
        "first_load": "bigint",
        "withdrawn_in": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str, rule: FuzzyRule = DEFAULT_RULE):
        summary_schema = dict(
            exact.summarize_references(read_parquet(spark, _RECORD_SCHEMA)).dtypes
        )
        self.references = AppendTable(
            spark, f"{path}/references", summary_schema, ["utr"]
        )
        self.open_items = OpenItems(spark, f"{path}/open_items", rule)
        self.table = KeyedTable(
            spark,
            f"{path}/matches",
            self.TYPES,
            self.COUPLE,
            cluster_by=["match_reason", "utr"],
        )

    def finished_loads(self) -> int:
        """Count completed loads. The match table is written last, so it marks a load's commit."""
        return self.table.versions.next_number() - 1

    def load(self, load_number: int, switch: DataFrame, bank: DataFrame) -> None:
        """Ingest a load's new rows. Load numbers start at 1, and completed loads are skipped."""
        last_completed = self.finished_loads()
        if load_number <= last_completed:
            return
        if load_number > last_completed + 1:
            raise ValueError(
                f"load {last_completed + 1} must come before load {load_number}"
            )
        records = exact.union_ledgers(switch, bank, MATCHING_COLUMNS)
        new_summaries = self.references.append(
            load_number, exact.summarize_references(records)
        )
        if not last_completed:
            items = self._revise(load_number, exact.classify_references(new_summaries))
            # Each match type is read directly from a table already clustered by reference.
            self.table.merge(
                load_number, self._standing(load_number, items), in_order=True
            )
            return
        range_predicate = build_covering_predicate(new_summaries, "utr")
        history = self.references.read(through=last_completed).filter(range_predicate)
        prior_summaries = stage(
            _filter_by_references(
                history.selectExpr("*", f"{ROW_VERSION_EXPR} AS load"), new_summaries
            )
        )
        items = self._revise(
            load_number,
            self._exact_pass(prior_summaries, new_summaries),
            range_predicate,
        )
        self.table.merge(
            load_number, self._changes(load_number, items, prior_summaries)
        )

    def _exact_pass(
        self, prior_summaries: DataFrame, new_summaries: DataFrame
    ) -> DataFrame:
        """Return the exact-pass items for the incoming references, computed over all loads."""
        summaries = exact.merge_summaries(
            prior_summaries.drop("load").union(new_summaries)
        )
        return stage(exact.classify_references(summaries))

    def _revise(
        self, load_number: int, updates: DataFrame, range_predicate: str | None = None
    ) -> DataFrame:
        """Update the open items and return all items classified by this load."""
        self.open_items.revise(load_number, updates, range_predicate)
        return updates.filter(IS_EXACT_MATCH).unionByName(
            self.open_items.table.written_by(load_number)
        )

    def _standing(self, load_number: int, items: DataFrame) -> DataFrame:
        """Return the matches in `items` as active rows with `first_load` set to this load."""
        return classify.match_rows(items, REFERENCE_KEY).selectExpr(
            "*", f"{literal(load_number)} AS first_load", "bigint(NULL) AS withdrawn_in"
        )

    def _past_exact_matches(self, prior_summaries: DataFrame) -> DataFrame:
        """Reconstruct the stored exact matches from the reference summaries of earlier loads.

        Any additional row duplicates the reference, so the next load containing it ends the match.
        """
        period_columns = ("load", "next_period")
        items = exact.classify_references(
            exact.running_summaries(prior_summaries, "load"), period_columns
        )
        return classify.match_rows(items, [*REFERENCE_KEY, *period_columns]).selectExpr(
            *REFERENCE_SCHEMA,
            *MATCH_SCHEMA,
            "load AS first_load",
            "next_period AS withdrawn_in",
            "coalesce(next_period, load) AS version",
        )

    def _changes(
        self, load_number: int, items: DataFrame, prior_summaries: DataFrame
    ) -> DataFrame:
        """Return the matches that this load adds, withdraws or reinstates for the updated items."""
        updated_references = items.selectExpr(*REFERENCE_KEY)
        is_fuzzy = f"match_reason = {literal(MATCH_REASONS['FUZZY_MATCH'])}"
        stored_matches = self.table.read_part(
            partial(_join_by_reference, references=updated_references),
            where=f"{is_fuzzy} AND {build_covering_predicate(updated_references, 'utr')}",
            known=[self._past_exact_matches(prior_summaries)],
        )
        versions = union_all(
            stored_matches.selectExpr(
                "*", "withdrawn_in IS NULL AS stood", "false AS stands"
            ),
            self._standing(load_number, items).selectExpr(
                "*", "false AS stood", "true AS stands"
            ),
        )
        return aggregate(
            versions,
            [*REFERENCE_SCHEMA, *MATCH_SCHEMA],
            "min(first_load) AS first_load",
            f"if(bool_or(stands), NULL, {literal(load_number)}) AS withdrawn_in",
            "bool_or(stood) <> bool_or(stands) AS has_changed",
        ).filter("has_changed")

    def matches(self) -> DataFrame:
        """Return the active matches as of the last completed load."""
        return (
            self.table.read().filter("withdrawn_in IS NULL").selectExpr(*MATCH_SCHEMA)
        )

    def history(self) -> DataFrame:
        """Return every record pair ever matched, with its first and last active load."""
        return self.table.read().selectExpr(
            *self.COUPLE,
            "match_reason",
            "first_load",
            f"coalesce(withdrawn_in - 1, {self.finished_loads()}) AS last_load",
            "withdrawn_in IS NULL AS still_matched",
        )
