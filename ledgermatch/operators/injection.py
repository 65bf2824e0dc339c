"""Inject known defects into clean payments to produce two ledgers and ground-truth labels.

Payments are ranked by a hash of the seed and `txn_id`, which must be unique. Defect classes are
assigned consecutive ranges starting from the lowest hash, so samples are exact in size, disjoint and
independent of input order and partitioning. Only the hash thresholds are computed; the payments
themselves are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from math import floor
from numbers import Real
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.distributed.selection import nth_smallest
from ledgermatch.functions.expressions import (
    aggregate,
    array_literal,
    literal,
    build_dimension_grid,
    map_lookup,
    union_all,
)
from ledgermatch.functions.references import corrupt_utr
from ledgermatch.schema import BANK, DEFECT_CLASSES, LEDGER_SCHEMA, SWITCH

Injector = Callable[[DataFrame, str], DataFrame]

DEFAULT_RATE = 0.005
DEFAULT_RATES = dict.fromkeys(DEFECT_CLASSES, DEFAULT_RATE)

PAYMENT = {name: dtype for name, dtype in LEDGER_SCHEMA.items() if name != "record_id"}

# Side and description per defect class. A duplicate's side is chosen by hash and fills in the %s.
DEFECT_LABELS = {
    "MISSING_IN_BANK": (BANK, "bank row removed"),
    "MISSING_IN_SWITCH": (SWITCH, "switch row removed"),
    "DUPLICATE": (None, "duplicate row on %s side"),
    "AMOUNT_MISMATCH": (BANK, "bank amount increased by 1"),
    "STATUS_MISMATCH": (SWITCH, "switch status changed to FAILED"),
    "LATE_SETTLEMENT": (BANK, "bank settlement date shifted +1 day"),
    "REFERENCE_MANGLED": (BANK, "bank UTR case-shifted or truncated"),
}


@dataclass(frozen=True)
class DefectPlan:
    """A seed and an injection rate per defect class. Omitted classes use the default rate."""

    seed: int
    rates: Mapping[str, Real] = field(default_factory=dict)

    def __post_init__(self):
        for name, rate in self.rates.items():
            if name not in DEFECT_CLASSES:
                raise ValueError(f"{name!r} is not a defect class")
            if not 0 <= rate <= 1:
                raise ValueError(
                    f"{rate} is not a share, as the rate of {name} must be"
                )

    def quotas(self, num_payments: int) -> dict[str, int]:
        """Return the number of defects to inject per class, given the total number of payments."""
        rates = {**DEFAULT_RATES, **self.rates}
        quotas = {name: floor(num_payments * rate) for name, rate in rates.items()}
        if sum(quotas.values()) > num_payments:
            raise ValueError(
                f"the rates ask for more defects than the {num_payments} payments"
            )
        return quotas


class LabelledLedgers(NamedTuple):
    """Two ledgers with injected defects, and a manifest with one label per defect."""

    switch: DataFrame
    bank: DataFrame
    manifest: DataFrame


def assign_defects(
    payments: DataFrame, plans: Sequence[DefectPlan], num_payments: int
) -> DataFrame:
    """Replicate the `num_payments` payments once per plan and assign each plan's defects.

    Adds `plan_no`, the plan's index, and `defect_class` and `defect_side`, which are null for
    payments with no defect.
    """
    cutoff_ranks = [
        dict(zip(DEFECT_CLASSES, accumulate(p.quotas(num_payments).values())))
        for p in plans
    ]
    # For a fixed seed, the 64-bit hash of a 64-bit id is one-to-one, so there are no collisions.
    hashes = payments.selectExpr(
        "txn_id", f"explode({array_literal({plan.seed for plan in plans})}) AS series"
    ).selectExpr("series", "xxhash64(series, txn_id) AS value")
    seed_ranks = {
        (p.seed, rank)
        for p, ranks in zip(plans, cutoff_ranks)
        for rank in ranks.values()
    }
    thresholds = nth_smallest(
        hashes, {(seed, rank) for seed, rank in seed_ranks if rank}
    )

    def build_assignment_expr(plan_no: int) -> str:
        seed = plans[plan_no].seed
        hash_expr = f"xxhash64({literal(seed)}, txn_id)"
        branches = " ".join(
            f"WHEN {hash_expr} <= {literal(thresholds[seed, rank])} THEN '{name}'"
            for name, rank in cutoff_ranks[plan_no].items()
            if rank
        )
        defect_class = f"CASE {branches} END" if branches else "cast(NULL AS string)"
        return f"""struct({plan_no} AS plan_no, {defect_class} AS defect_class,
            if({hash_expr} & 1 = 0, '{SWITCH}', '{BANK}') AS drawn_side)"""

    fixed_sides = {name: side for name, (side, _) in DEFECT_LABELS.items() if side}
    assignment_exprs = ", ".join(map(build_assignment_expr, range(len(plans))))
    return payments.selectExpr(
        *PAYMENT, f"inline(array({assignment_exprs}))"
    ).selectExpr(
        "* EXCEPT (drawn_side)",
        f"""if(defect_class = 'DUPLICATE', drawn_side, {map_lookup("defect_class", fixed_sides)})
            AS defect_side""",
    )


def with_record_id(payments: DataFrame, side: str) -> DataFrame:
    """Add a `record_id` built from the side's initial and `txn_id` zero-padded to 12 characters."""
    zeros = "repeat('0', 12 - length(string(txn_id)))"
    padded_id = (
        f"overlay(string(txn_id) PLACING {zeros} FROM if(txn_id < 0, 2, 1) FOR 0)"
    )
    return payments.selectExpr(f"concat('{side[0]}-', {padded_id}) AS record_id", "*")


def _has_defect(defect_class: str, side: str) -> str:
    return f"(defect_class <=> '{defect_class}' AND defect_side <=> '{side}')"


def _replace_where(
    df: DataFrame, column: str, condition: str, value_expr: str
) -> DataFrame:
    return df.withColumn(column, F.expr(f"if({condition}, {value_expr}, {column})"))


def inject_missing(ledger: DataFrame, side: str) -> DataFrame:
    """Drop the rows marked as missing from this side."""
    return ledger.filter(f"NOT {_has_defect(f'MISSING_IN_{side}', side)}")


def inject_duplicates(ledger: DataFrame, side: str) -> DataFrame:
    """Duplicate the rows marked DUPLICATE on this side, appending `-DUP` to the copy's record id."""
    duplicated_ids = "array(record_id, concat(record_id, '-DUP'))"
    record_id_expr = f"explode(if({_has_defect('DUPLICATE', side)}, {duplicated_ids}, array(record_id)))"
    return ledger.withColumn("record_id", F.expr(record_id_expr))


def inject_value_mismatch(ledger: DataFrame, side: str) -> DataFrame:
    """Add one minor unit to AMOUNT_MISMATCH rows and set STATUS_MISMATCH rows to FAILED."""
    ledger = _replace_where(
        ledger, "amount_minor", _has_defect("AMOUNT_MISMATCH", side), "amount_minor + 1"
    )
    return _replace_where(
        ledger, "status", _has_defect("STATUS_MISMATCH", side), "'FAILED'"
    )


def inject_late_settlement(ledger: DataFrame, side: str) -> DataFrame:
    """Add one day to the settlement date of LATE_SETTLEMENT rows."""
    next_day = "date_add(settlement_date, 1)"
    return _replace_where(
        ledger, "settlement_date", _has_defect("LATE_SETTLEMENT", side), next_day
    )


def inject_mangled_reference(ledger: DataFrame, side: str) -> DataFrame:
    """Lowercase or truncate the references of REFERENCE_MANGLED rows."""
    return _replace_where(
        ledger, "utr", _has_defect("REFERENCE_MANGLED", side), corrupt_utr()
    )


INJECTORS = (
    inject_missing,
    inject_value_mismatch,
    inject_late_settlement,
    inject_mangled_reference,
    inject_duplicates,
)


def build_ledger_with_defects(
    assignments: DataFrame,
    side: str,
    keep: Sequence[str] = (),
    injectors: Sequence[Injector] = INJECTORS,
) -> DataFrame:
    """Build one side's ledger from the payments, applying the defects assigned to that side."""
    ledger = with_record_id(assignments, side)
    for inject in injectors:
        ledger = inject(ledger, side)
    return ledger.selectExpr(*keep, *LEDGER_SCHEMA)


def defect_manifest(assignments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one ground-truth label per payment with an assigned defect."""
    detail_template = map_lookup(
        "defect_class", {name: text for name, (_, text) in DEFECT_LABELS.items()}
    )
    side_name = map_lookup("defect_side", {SWITCH: "switch", BANK: "bank"})
    return assignments.filter("defect_class IS NOT NULL").selectExpr(
        *keep,
        "txn_id",
        "defect_class",
        "defect_side AS side",
        f"format_string({detail_template}, {side_name}) AS detail",
    )


def apply_defects(assignments: DataFrame, keep: Sequence[str] = ()) -> LabelledLedgers:
    """Build both ledgers and the defect manifest from the output of `assign_defects`."""
    return LabelledLedgers(
        build_ledger_with_defects(assignments, SWITCH, keep),
        build_ledger_with_defects(assignments, BANK, keep),
        defect_manifest(assignments, keep),
    )


def inject_defects(payments: DataFrame, plan: DefectPlan) -> LabelledLedgers:
    """Copy clean payments into two ledgers and inject defects according to the plan.

    Labels are only reliable for payments that `find_ineligible_payments` does not flag.
    """
    num_payments = payments.count()
    if num_payments == 0:
        raise ValueError("there are no payments to damage")
    return apply_defects(assign_defects(payments, [plan], num_payments))


def injection_counts(manifest: DataFrame) -> DataFrame:
    """Count the `labels` for each injectable defect class, including classes with none."""
    class_grid = build_dimension_grid(
        manifest.sparkSession, defect_class=DEFECT_CLASSES
    )
    labels = union_all(
        manifest.selectExpr("defect_class", "true AS is_label"), class_grid
    )
    return aggregate(labels, ["defect_class"], "count(is_label) AS labels")
