"""Link residuals by canonical reference or by reference prefix."""

from pyspark.sql import DataFrame

from ledgermatch.distributed.ordered import RunningAggregate, with_running_aggregates
from ledgermatch.functions.expressions import aggregate
from ledgermatch.functions.references import canonical_utr
from ledgermatch.functions.rules import pair_outcome

MIN_REFERENCE_LENGTH = 10


def find_canonical_pairs(residuals: DataFrame) -> DataFrame:
    """Find pairs that uniquely share a reference, ignoring case, padding and punctuation."""
    record_expr = "min(struct(record_id, utr, amount_minor, status, settlement_date))"
    normalized = residuals.selectExpr("*", f"{canonical_utr('utr')} AS canonical_utr")
    reference_groups = aggregate(
        normalized,
        ["canonical_utr"],
        "count_if(canonical_utr <> '') AS holders",
        f"{record_expr} FILTER (WHERE side = 'SWITCH') AS switch",
        f"{record_expr} FILTER (WHERE side = 'BANK') AS bank",
    )
    return reference_groups.filter(
        "holders = 2 AND switch IS NOT NULL AND bank IS NOT NULL"
    ).selectExpr(
        "switch.record_id AS switch_record_id",
        "bank.record_id AS bank_record_id",
        "canonical_utr",
        "switch.utr AS switch_utr",
        "bank.utr AS bank_utr",
        f"{pair_outcome('switch.', 'bank.')} = 'EXACT_MATCH' AS values_agree",
    )


def find_truncated_pairs(
    residuals: DataFrame, min_length: int = MIN_REFERENCE_LENGTH
) -> DataFrame:
    """Count the longer switch references each bank reference prefixes; return the match if unique.

    In byte order, references with a given prefix lie between the prefix and the prefix followed by
    0xFF, a byte that UTF-8 never uses. Both bounds are sorted together with the switch references,
    and a running count gives the number between them, for prefixes of any length.
    """
    points = residuals.filter(f"length(utr) >= {min_length:d}").selectExpr(
        "record_id",
        "utr",
        "amount_minor",
        f"left(utr, {min_length:d}) AS stem",
        "explode(if(side = 'SWITCH', array(0), array(-1, 1))) AS bound",
    )
    points = points.selectExpr(
        "*", "concat(binary(utr), if(bound = 1, X'FF', X'')) AS point"
    )
    points_with_counts = with_running_aggregates(
        points,
        ["stem"],
        ["point"],
        RunningAggregate("passed", "sum", "if(bound = 0, 1, 0)"),
        RunningAggregate(
            "latest", "max", "if(bound = 0, struct(utr, record_id, amount_minor), NULL)"
        ),
    )
    prefix_ranges = aggregate(
        points_with_counts.filter("bound <> 0"),
        ["record_id", "utr", "amount_minor"],
        "sum(bound * passed) AS completions",
        "if(sum(bound * passed) = 1, max(latest), NULL) AS sole",
    )
    return prefix_ranges.filter("completions > 0").selectExpr(
        "record_id AS bank_record_id",
        "utr AS bank_utr",
        "completions",
        "sole.record_id AS switch_record_id",
        "sole.utr AS switch_utr",
        "if(completions = 1, (sole.amount_minor = amount_minor) IS TRUE, NULL) AS same_amount",
    )
