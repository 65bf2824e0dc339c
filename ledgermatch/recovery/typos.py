"""An exact edit-distance join between the references of switch and bank residuals.

If a string is split into three segments, two edits leave at least one intact, at almost the same
position in the other string (Li et al., "Pass-Join", 2011). References that share such a segment go
into the same bucket. That alone is quadratic here, since references share channel and date
prefixes. Oversized buckets are therefore split again after removing their common segment: the
remaining strings of a matching pair are still within two edits. Only buckets that cost a few
comparisons per row are joined.
"""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup, tiled_join
from ledgermatch.functions.expressions import aggregate, is_in, union_all
from ledgermatch.recovery.references import MIN_REFERENCE_LENGTH
from ledgermatch.sources.workspace import stage

COMPARISONS_PER_ROW = 32


def find_typo_pairs(
    residuals: DataFrame,
    max_edits: int = 2,
    min_length: int = MIN_REFERENCE_LENGTH,
    comparisons_per_row: int = COMPARISONS_PER_ROW,
) -> DataFrame:
    """Find all switch and bank residual pairs whose references differ by 1 to `max_edits` edits."""
    rows_to_split = _bucket_by_length(
        residuals.filter(f"length(utr) >= {min_length:d}"), max_edits
    )
    # With at most `max_edits` characters left, a bucket's switch references are already within
    # `max_edits` of each other, so it is not split further.
    is_oversized_expr = f"""min(width) > {max_edits:d}
        AND 1D * count_if(side = 'SWITCH') * count_if(side = 'BANK')
            > {comparisons_per_row:d} * count(*)"""
    final_buckets = []
    while True:
        bucketed_rows = _bucket_by_segment(rows_to_split, max_edits)
        bucket_stats = aggregate(
            bucketed_rows,
            ["bucket"],
            "count_if(side = 'SWITCH') > 0 AND count_if(side = 'BANK') > 0 AS has_both_sides",
            f"{is_oversized_expr} AS is_crowded",
        )
        bucketed_rows = stage(
            join_lookup(
                bucketed_rows, bucket_stats.filter("has_both_sides"), ["bucket"]
            )
        )
        final_buckets.append(bucketed_rows.filter("NOT is_crowded"))
        rows_to_split = bucketed_rows.filter("is_crowded")
        if rows_to_split.isEmpty():
            return _compare(union_all(*final_buckets), max_edits)
        rows_to_split = rows_to_split.distinct()


def _bucket_by_length(references: DataFrame, max_edits: int) -> DataFrame:
    """Bucket by switch reference length (`width`), including bank references of similar length."""
    switch_lengths = (
        references.filter("side = 'SWITCH'")
        .selectExpr("length(utr)")
        .distinct()
        .collect()
    )
    tolerance_expr = f"if(side = 'BANK', {max_edits:d}, 0)"
    width_expr = f"explode(sequence(length(utr) - {tolerance_expr}, length(utr) + {tolerance_expr})) AS width"
    return (
        references.selectExpr(
            "side", "record_id", "utr", "amount_minor", "utr AS rest", width_expr
        )
        .filter(is_in("width", (length for (length,) in switch_lengths)))
        .selectExpr("*", "xxhash64(width) AS bucket")
    )


def _bucket_by_segment(rows: DataFrame, max_edits: int) -> DataFrame:
    """Assign each row to the buckets of its segments, removing that segment from `rest`.

    Some intact segment i has at most i edits before it and `max_edits` - i after it, which bounds
    how far it can have shifted in the bank reference.
    """
    num_segments = max_edits + 1
    segment_shifts = ", ".join(
        f"struct({segment} AS segment, {shift} AS shift)"
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    )
    start_expr, stop_expr = (
        f"({boundary} * width) DIV {num_segments}"
        for boundary in ("segment", "(segment + 1)")
    )
    return (
        rows.selectExpr("*", f"inline(array({segment_shifts}))")
        .filter("side = 'BANK' OR shift = 0")
        .filter(f"abs(length(rest) - width - shift) <= {max_edits:d} - segment")
        .selectExpr(
            "*",
            f"int({start_expr} + shift) AS start",
            f"int({stop_expr} - {start_expr}) AS size",
        )
        .filter("start >= 0 AND start + size <= length(rest)")
        .selectExpr(
            "side",
            "record_id",
            "utr",
            "amount_minor",
            "concat(left(rest, start), substring(rest, start + size + 1)) AS rest",
            "width - size AS width",
            "xxhash64(bucket, segment, substring(rest, start + 1, size)) AS bucket",
        )
    )


def _compare(bucketed_rows: DataFrame, max_edits: int) -> DataFrame:
    def select_side(side: str) -> DataFrame:
        columns = (
            f"{name} AS {side}_{name}" for name in ("record_id", "utr", "amount_minor")
        )
        return bucketed_rows.filter(f"side = '{side.upper()}'").selectExpr(
            "bucket", *columns
        )

    return (
        tiled_join(select_side("switch"), select_side("bank"), ["bucket"])
        .selectExpr(
            "switch_record_id",
            "bank_record_id",
            "switch_utr",
            "bank_utr",
            f"bigint(levenshtein(switch_utr, bank_utr, {max_edits:d})) AS edit_distance",
            "(switch_amount_minor = bank_amount_minor) IS TRUE AS same_amount",
        )
        .filter("edit_distance > 0")
        .distinct()
    )
