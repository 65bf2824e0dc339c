"""Apply ledger corrections, which may be late, duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.distributed.ordered import RunningAggregate, with_running_aggregates
from ledgermatch.distributed.skew import split_by_bloom_filter
from ledgermatch.functions.expressions import aggregate, is_in, union_all
from ledgermatch.schema import LEDGER_SCHEMA, SIDES

RECORD_KEY = ["record_id", "side"]

_HISTORY_COLUMNS = ("utr", "amount_minor", "status", "settlement_date")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each record, breaking ties by highest `change_id`."""
    value_cols = ", ".join(name for name in LEDGER_SCHEMA if name != "record_id")
    latest_expr = (
        f"max(struct(changed_at, change_id, is_delete, {value_cols})) AS deciding"
    )
    latest = aggregate(
        corrections.filter(is_in("side", SIDES)), RECORD_KEY, latest_expr
    )
    return latest.selectExpr(*RECORD_KEY, "deciding.*")


def prefilter_ledgers(
    switch: DataFrame, bank: DataFrame, corrections: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Split each ledger by Bloom filter into possibly corrected and definitely unchanged rows."""
    return [
        split_by_bloom_filter(
            ledger.selectExpr(*LEDGER_SCHEMA),
            corrections.filter(f"side = '{side}'"),
            ["record_id"],
        )
        for ledger, side in zip((switch, bank), SIDES)
    ]


def corrected_ledgers(
    switch: DataFrame,
    bank: DataFrame,
    corrections: DataFrame,
    prefiltered: Sequence[tuple[DataFrame, DataFrame]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both ledgers with corrections applied as upserts and deletes.

    Only records that may have a correction are joined, so the bulk of a ledger is not shuffled.
    `prefiltered` optionally reuses a `prefilter_ledgers` result for these corrections or a superset.
    """

    def apply_corrections(splits: tuple[DataFrame, DataFrame], side: str) -> DataFrame:
        candidates, unchanged = splits
        changes = corrections.filter(f"side = '{side}'")
        # Spark would push an anti join below the Bloom filter and shuffle the whole ledger.
        changed_ids = (
            changes.select("record_id")
            .distinct()
            .selectExpr("*", "true AS has_correction")
        )
        false_positives = candidates.join(changed_ids, "record_id", "left").filter(
            "has_correction IS NULL"
        )
        upserts = get_latest_corrections(changes).filter("NOT is_delete")
        return union_all(
            *(
                df.selectExpr(*LEDGER_SCHEMA)
                for df in (unchanged, false_positives, upserts)
            )
        )

    return tuple(
        map(
            apply_corrections,
            prefiltered or prefilter_ledgers(switch, bank, corrections),
            SIDES,
        )
    )


def build_version_history(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each record and its validity period.

    The original ledger row is version 1, with a null `valid_from`. Only corrected records are sorted.
    """
    changes = (
        corrections.filter(is_in("side", SIDES))
        .selectExpr(
            *RECORD_KEY,
            "change_id",
            "is_delete",
            *_HISTORY_COLUMNS,
            "changed_at AS valid_from",
        )
        .distinct()
    )
    originals = records.selectExpr(*RECORD_KEY, "false AS is_delete", *_HISTORY_COLUMNS)
    changed_keys = changes.selectExpr(*RECORD_KEY).distinct()
    versions = with_running_aggregates(
        union_all(changes, originals.join(changed_keys, RECORD_KEY, "left_semi")),
        RECORD_KEY,
        ["valid_from", "change_id"],
        RunningAggregate("earlier_versions", "sum", "1"),
        RunningAggregate("valid_to", "min", "valid_from", ahead=True),
    )
    return union_all(
        versions, originals.join(changed_keys, RECORD_KEY, "left_anti")
    ).selectExpr(
        "side",
        "record_id",
        "coalesce(earlier_versions, 0) + 1 AS version_no",
        "change_id",
        "is_delete",
        *_HISTORY_COLUMNS,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AND NOT is_delete AS is_current",
    )
