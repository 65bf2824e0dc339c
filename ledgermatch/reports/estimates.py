"""Approximate metrics from sketches and samples, which shuffle far less than a full run."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    array_literal,
    literal,
    union_all,
)
from ledgermatch.functions.rules import payee_prefix
from ledgermatch.operators.exact import exact_pass

# Sketches of 2^14 entries have a standard error under 1%.
SKETCH_BITS = 14

# Hash the UTR first: Spark's sketches skip empty strings, which are valid references here.
_REFERENCE_HASH = "xxhash64(utr)"


def build_daily_reference_sketches(records: DataFrame) -> DataFrame:
    """Build a row count and HyperLogLog sketch of non-null references per side and arrival date."""
    return aggregate(
        records.filter("utr IS NOT NULL"),
        ["side", "date(received_at) AS arrival_date"],
        "count(*) AS referenced_rows",
        f"hll_sketch_agg({_REFERENCE_HASH}, {SKETCH_BITS}) AS sketch",
    )


def estimate_reference_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and rolling 7-day distinct reference counts."""
    current_day = "FILTER (WHERE days_ago = 0)"
    return aggregate(
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_ago"),
        ["side", "date_add(arrival_date, days_ago) AS arrival_date"],
        f"sum(referenced_rows) {current_day} AS referenced_rows",
        f"sum(hll_sketch_estimate(sketch)) {current_day} AS day_references",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS week_references",
    ).filter("referenced_rows IS NOT NULL")


def weekly_reference_sketches(ledger: DataFrame) -> DataFrame:
    """Build shareable theta sketches of one side's references per settlement week."""
    return aggregate(
        ledger.filter("utr IS NOT NULL AND settlement_date IS NOT NULL"),
        ["date_sub(settlement_date, weekday(settlement_date)) AS week_start"],
        f"theta_sketch_agg({_REFERENCE_HASH}, {SKETCH_BITS}) AS sketch",
    )


def estimate_reference_overlap(
    switch_sketches: DataFrame, bank_sketches: DataFrame
) -> DataFrame:
    """Estimate the weekly distinct reference counts of each side and of their intersection."""
    estimate_expr = "coalesce(theta_sketch_estimate({}), 0)".format
    weekly_sketches = switch_sketches.withColumnRenamed("sketch", "switch").join(
        bank_sketches.withColumnRenamed("sketch", "bank"), "week_start", "full"
    )
    overlap_expr = estimate_expr("theta_intersection(switch, bank)")
    return weekly_sketches.selectExpr(
        "week_start",
        f"{estimate_expr('switch')} AS switch_references",
        f"{estimate_expr('bank')} AS bank_references",
        f"least({overlap_expr}, {estimate_expr('switch')}, {estimate_expr('bank')}) AS shared_references",
    )


def estimate_amount_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles per side and currency, with a rank error of 1 / `accuracy`."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = aggregate(
        records.filter("amount_minor IS NOT NULL"),
        ["side", "currency"],
        "count(*) AS amounts",
        f"approx_percentile(amount_minor, array({probabilities}), {accuracy:d}) AS quantiles",
    )
    return quantiles.selectExpr(
        "*",
        f"inline(arrays_zip({array_literal(percentiles)}, quantiles)) AS (percentile, amount_minor)",
    ).selectExpr("side", "currency", "percentile", "amounts", "amount_minor")


def find_hot_blocks(
    records: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the (payee, amount) blocking keys that account for at least `share` of a side's rows.

    Uses a single-pass frequent-items sketch whose error is at most `tolerance / 2`, as a fraction
    of the rows. No block below `share - tolerance` is reported.
    """
    top_k = ceil(1 / (share - tolerance))
    max_items_tracked = ceil(8 / tolerance)
    top_blocks = aggregate(
        records.filter("counterparty IS NOT NULL AND amount_minor IS NOT NULL"),
        ["side"],
        "count(*) AS side_rows",
        f"approx_top_k(concat(amount_minor, ' ', {payee_prefix()}), {top_k}, {max_items_tracked}) AS blocks",
    )
    return (
        top_blocks.selectExpr(
            "side", "side_rows", "inline(blocks) AS (block, estimated_rows)"
        )
        .filter(f"estimated_rows >= {share - tolerance / 2}D * side_rows")
        .selectExpr(
            "side",
            "substring(block, instr(block, ' ') + 1) AS payee",
            "bigint(substring_index(block, ' ', 1)) AS amount_minor",
            "estimated_rows",
            "side_rows",
        )
    )


def estimate_match_rate(
    records: DataFrame, chance: float = 0.05, seed: int = 42
) -> DataFrame:
    """Estimate the exact-match rate by sampling each reference with probability `chance`.

    Sampling uses a seeded hash of the reference, so both sides pick the same ones without a join.
    """
    uniform_hash = (
        f"shiftrightunsigned(xxhash64({literal(seed)}, utr), 11) / pow(2, 53)"
    )
    sampled = exact_pass(
        records.filter(f"utr IS NOT NULL AND {uniform_hash} < {chance}D")
    )
    combined = union_all(
        sampled.filter("switch_rows > 0").select("outcome"), records.select("side")
    )
    return combined.selectExpr(
        "count_if(side = 'SWITCH') AS switch_rows",
        "count(outcome) AS sampled_references",
        "count_if(outcome = 'EXACT_MATCH') AS matched_references",
    ).selectExpr(
        "*", "try_divide(matched_references, sampled_references) AS estimated_rate"
    )
