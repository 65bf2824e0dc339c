"""Exact order statistics of 64-bit values, without sorting or shuffling the values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate, is_in

BITS_PER_PASS = 10
FINAL_BUCKET_ROWS = 4096


def nth_smallest(
    values: DataFrame, targets: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Return the `value` at each (`series`, rank) in `targets`. Ranks are 1-based.

    Uses radix selection: each pass builds a histogram of the next `BITS_PER_PASS` leading bits
    within the buckets known to contain a target rank. Once all of those buckets are small, a final
    pass reads their values. The amount collected depends on the number of ranks, not the row count.
    """
    # Each search tracks the bit prefix found so far, the rank among the values with that prefix,
    # and the count of those values.
    searches = {target: (None, target[1], float("inf")) for target in targets}
    remaining_bits = 64
    while searches and remaining_bits:
        is_final_pass = all(
            size <= FINAL_BUCKET_ROWS for _, _, size in searches.values()
        )
        pass_bits = (
            remaining_bits if is_final_pass else min(BITS_PER_PASS, remaining_bits)
        )
        candidates_df = values
        if remaining_bits < 64:
            prefixes = {prefix for prefix, _, _ in searches.values()}
            candidates_df = values.filter(
                is_in(f"shiftright(value, {remaining_bits})", prefixes)
            )
        remaining_bits -= pass_bits
        keys = ["series", f"shiftright(value, {remaining_bits})"]
        histogram = sorted(aggregate(candidates_df, keys, "count(*)").collect())
        for target, (prefix, rank, _) in searches.items():
            buckets = (
                (bucket, size)
                for series, bucket, size in histogram
                if series == target[0] and prefix in (None, bucket >> pass_bits)
            )
            searches[target] = _find_rank_bucket(rank, buckets)
    return {target: value for target, (value, _, _) in searches.items()}


def _find_rank_bucket(
    rank: int, buckets: Iterable[tuple[int, int]]
) -> tuple[int, int, int]:
    for bucket, size in buckets:
        if rank <= size:
            return bucket, rank, size
        rank -= size
    raise ValueError("a wanted rank exceeds the number of values")
