"""Build the published match and exception tables from classified items."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import literal, is_in, map_lookup
from ledgermatch.functions.rules import aging_bucket, severity
from ledgermatch.operators.exact import MATCHING_COLUMNS
from ledgermatch.schema import (
    EXCEPTION_SCHEMA,
    EXCEPTION_CLASSES,
    EXCEPTION_DETAILS,
    MATCH_SCHEMA,
    MATCH_REASONS,
)

# Fuzzy and ambiguous matches have an item on each side. Only the switch item is reported.
IS_MATCH = f"{is_in('outcome', MATCH_REASONS)} AND switch_record_id IS NOT NULL"
IS_EXCEPTION = f"""{is_in("outcome", EXCEPTION_CLASSES)}
    AND (outcome <> 'AMBIGUOUS' OR switch_record_id IS NOT NULL)"""

_SHARED_COLUMNS = ("amount_minor", "status", "counterparty")


def _reported_value(name: str) -> str:
    """Return SQL for the switch value, falling back to the bank value only for unpaired items."""
    coalesced = f"coalesce(switch_{name}, bank_{name})"
    return (
        f"if(outcome IN ('DUPLICATE', 'MISSING_IN_SWITCH'), {coalesced}, switch_{name})"
    )


def to_match_layout(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project items of any outcome to the match schema. Only matches have a `match_reason`.

    Unprefixed columns come from the switch record if present, otherwise from the bank record.
    """
    fallback_expr = "if(switch_record_id IS NULL, bank_{0}, switch_{0})".format
    derived = {
        **{name: fallback_expr(name) for name in _SHARED_COLUMNS},
        "txn_id": _reported_value("txn_id"),
        "match_reason": map_lookup("outcome", MATCH_REASONS),
        "detected_class": """CASE outcome
            WHEN 'EXACT_MATCH' THEN NULL
            WHEN 'FUZZY_MATCH' THEN 'REFERENCE_MANGLED'
            ELSE outcome END""",
    }
    return items.selectExpr(
        *keep, *(f"{derived.get(name, name)} AS {name}" for name in MATCH_SCHEMA)
    )


def from_match_layout(unmatched: DataFrame) -> DataFrame:
    """Reverse `to_match_layout` for unmatched items.

    Only the columns needed by the fuzzy pass and the exception queue are restored.
    """
    return unmatched.selectExpr(
        "detected_class AS outcome",
        *(
            f"{name} AS {side}_{name}" if name in _SHARED_COLUMNS else f"{side}_{name}"
            for side in ("switch", "bank")
            for name in MATCHING_COLUMNS
        ),
    )


def match_rows(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the matched items, each with its audit reason."""
    return to_match_layout(items.filter(IS_MATCH), keep)


def exception_rows(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the exception items, without severity or aging.

    `side` is the side at fault: the side that lacks a missing row, the side that contains a
    duplicate, and otherwise BOTH. Duplicate null references are always attributed to BANK.
    """
    return items.filter(IS_EXCEPTION).selectExpr(
        *keep,
        f"{_reported_value('txn_id')} AS txn_id",
        "switch_record_id",
        "bank_record_id",
        "switch_utr",
        "bank_utr",
        "outcome AS exception_class",
        """CASE
            WHEN switch_record_id IS NOT NULL AND bank_record_id IS NOT NULL THEN 'BOTH'
            WHEN outcome = 'MISSING_IN_SWITCH' THEN 'SWITCH'
            WHEN outcome = 'DUPLICATE' AND switch_utr IS NOT NULL THEN 'SWITCH'
            ELSE 'BANK' END AS side""",
        f"{_reported_value('settlement_date')} AS settlement_date",
        f"{map_lookup('outcome', EXCEPTION_DETAILS)} AS detail",
    )


def with_severity(exceptions: DataFrame) -> DataFrame:
    """Add `severity` based on the exception class."""
    return exceptions.selectExpr("*", f"{severity('exception_class')} AS severity")


def with_aging(exceptions: DataFrame, as_of: date | str) -> DataFrame:
    """Add `aging_bucket`. `as_of` is a date or the name of a date column."""
    as_of_expr = literal(as_of) if isinstance(as_of, date) else as_of
    return exceptions.selectExpr(
        "*", f"{aging_bucket('settlement_date', as_of_expr)} AS aging_bucket"
    )


def grade_exceptions(
    exceptions: DataFrame, as_of: date | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Add severity and aging, and project to the exception queue schema."""
    graded = with_aging(with_severity(exceptions), as_of)
    return graded.selectExpr("*", "exception_class AS detected_class").selectExpr(
        *keep, *EXCEPTION_SCHEMA
    )
