"""End-to-end reconciliation: quarantine duplicates, run exact and fuzzy matching, classify the rest."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import aggregate, union_all
from ledgermatch.operators import classify, exact
from ledgermatch.operators.exact import IS_EXACT_MATCH, IS_RESIDUAL
from ledgermatch.operators.fuzzy import (
    DEFAULT_RULE,
    FuzzyRule,
    to_fuzzy_items,
    fuzzy_pass,
)
from ledgermatch.sources.workspace import materialize, stage_split

# Columns of an exact match that can be derived from its other columns.
_DERIVED_COLUMNS = {
    "reference_hash": "xxhash64(utr)",
    "switch_utr": "utr",
    "bank_utr": "utr",
    **{
        f"bank_{name}": f"switch_{name}"
        for name in ("amount_minor", "status", "settlement_date")
    },
}


@dataclass(frozen=True)
class Reconciliation:
    """The result of a reconciliation, with one item per reference.

    `agreed` holds the exact matches, which normally make up most of a ledger, and `contested` holds
    everything else. They are kept separate so that exception queries never scan the exact matches.
    """

    records: DataFrame
    agreed: DataFrame
    contested: DataFrame
    as_of: date
    scope: Sequence[str] = ()

    @property
    def items(self) -> DataFrame:
        """All items, one per reference."""
        return self.agreed.unionByName(self.contested)

    def matches(self) -> DataFrame:
        """Return the exact and fuzzy matches."""
        return classify.match_rows(self.items, self.scope)

    def fuzzy_matches(self) -> DataFrame:
        """Return the matches that the fuzzy pass found despite a corrupted reference."""
        return classify.match_rows(self.contested, self.scope)

    def detections(self) -> DataFrame:
        """Return the `txn_id` and `defect_class` of every fuzzy match and every exception."""
        detected = self.contested.filter(
            f"{classify.IS_MATCH} OR {classify.IS_EXCEPTION}"
        )
        return classify.to_match_layout(detected, self.scope).selectExpr(
            *self.scope, "txn_id", "detected_class AS defect_class"
        )

    def match_counts(self) -> DataFrame:
        """Return `switch_rows` and `match_rows` per scope, without reading the exact matches.

        Each switch row belongs to exactly one item, so matches equal total minus unmatched rows.
        """
        unmatched = self.contested.filter(f"NOT ({classify.IS_MATCH})")
        combined = union_all(
            self.records.filter("side = 'SWITCH'").selectExpr(*self.scope, "side"),
            unmatched.selectExpr(*self.scope, "switch_rows AS unmatched_rows"),
        )
        match_count_expr = (
            "count(side) - coalesce(sum(unmatched_rows), 0) AS match_rows"
        )
        return aggregate(
            combined, self.scope, "count(side) AS switch_rows", match_count_expr
        )

    def exceptions(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the graded exception queue, with the item columns in `keep` prepended."""
        keep = [*self.scope, *keep]
        ungraded = classify.exception_rows(self.contested, keep)
        return classify.grade_exceptions(ungraded, self.as_of, keep)


def reconcile(
    switch: DataFrame,
    bank: DataFrame,
    as_of: date | None = None,
    rule: FuzzyRule = DEFAULT_RULE,
    *,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
    store_matches: bool = True,
) -> Reconciliation:
    """Reconcile two normalized ledgers. Record ids must be unique and non-null within each side.

    Args:
        as_of: the date used to compute exception age; defaults to today.
        rule: the fuzzy matching tolerances.
        scope: columns that partition the rows into independent reconciliations.
        carry: additional ledger columns to pass through to the items, which avoids joining back.
        store_matches: whether to materialize the full result. Disable it for a one-off query of
            the exceptions: exact matches are then not materialized, and accessing them rescans
            the ledgers.
    """
    records = exact.union_ledgers(
        switch, bank, [*scope, *exact.MATCHING_COLUMNS, *carry]
    )
    items = exact.exact_pass(records, scope)
    if store_matches:
        exact_matches, unmatched = _stage_items(items)
        other_items = materialize(resolve_residuals(unmatched, rule, scope))
    else:
        exact_matches = items.filter(IS_EXACT_MATCH)
        unmatched = materialize(items.filter(f"NOT {IS_EXACT_MATCH}"))
        other_items = resolve_residuals(unmatched, rule, scope)
    return Reconciliation(
        records, exact_matches, other_items, as_of or date.today(), scope
    )


def _stage_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage exact matches separately from other items, recomputing their derived columns on read."""
    nullify_exprs = {
        name: F.expr(f"if({IS_EXACT_MATCH}, NULL, {name})") for name in _DERIVED_COLUMNS
    }
    matched, unmatched = stage_split(items.withColumns(nullify_exprs), IS_EXACT_MATCH)
    return (
        matched.withColumns(
            {name: F.expr(expr) for name, expr in _DERIVED_COLUMNS.items()}
        ),
        unmatched,
    )


def resolve_residuals(
    items: DataFrame, rule: FuzzyRule = DEFAULT_RULE, scope: Sequence[str] = ()
) -> DataFrame:
    """Apply the fuzzy pass to the residuals in materialized exact-pass items; keep the rest unchanged."""
    fuzzy_results = fuzzy_pass(exact.residuals(items, scope), rule, scope)
    return union_all(
        items.filter(f"NOT {IS_RESIDUAL}"), to_fuzzy_items(fuzzy_results, scope)
    )
