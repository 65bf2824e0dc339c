"""Key-clustered tables, and data-skipping predicates that limit a scan to a load's key ranges.

Parquet stores min/max statistics for every page. If the rows are sorted by a key, a filter on a
few ranges of that key reads only a few pages, regardless of table size.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate, literal
from ledgermatch.sources.files import parquet_writer

PAGE_ROWS = 1024
MAX_RANGES = 64

# Candidate prefix lengths for grouping keys; references start with channel and date.
PREFIX_LENGTHS = (0, 3, 6, 9, 12, 64)


def write_clustered(
    df: DataFrame, path: str, columns: Sequence[str], is_sorted: bool = False
) -> None:
    """Write Parquet clustered by `columns`, if any. A hot key is split across several files.

    Set `is_sorted` to skip the sort when the rows are read from files already in that order.
    """
    if columns and not is_sorted:
        repartitioned = df.selectExpr("*", "xxhash64(*) AS tie").repartitionByRange(
            *columns, "tie"
        )
        df = repartitioned.drop("tie").sortWithinPartitions(*columns)
    options = {"parquet.page.row.count.limit": PAGE_ROWS} if columns else {}
    parquet_writer(df).options(**options).parquet(path)


def build_covering_predicate(df: DataFrame, column: str) -> str:
    """Build a predicate of at most `MAX_RANGES` ranges that covers every value of the column.

    Uses one range per key prefix, at the longest prefix length that stays within the limit.
    """
    prefixes = [f"left(string({column}), {length})" for length in PREFIX_LENGTHS]
    bounds = (f"min({column})", f"max({column})")
    # Exact counts would shuffle every key. Estimates only rule out lengths far over the limit.
    count_exprs = (f"approx_count_distinct({prefix}, 0.1)" for prefix in prefixes)
    stats = df.selectExpr(*bounds, f"bool_or({column} IS NULL)", *count_exprs)
    low, high, has_nulls, *estimates = stats.first()
    eligible_prefixes = [
        prefix for prefix, count in zip(prefixes, estimates) if count <= 2 * MAX_RANGES
    ]
    is_single_range = len(eligible_prefixes) == 1 or low == high
    groups = (
        [("", low, high)]
        if is_single_range
        else aggregate(df, eligible_prefixes[-1:], *bounds).collect()
    )
    non_null_groups = [group for group in groups if group[1] is not None]
    candidates = (
        _get_prefix_ranges(non_null_groups, length)
        for length in reversed(PREFIX_LENGTHS)
    )
    ranges = next(candidate for candidate in candidates if len(candidate) <= MAX_RANGES)
    null_predicate = f"{column} IS NULL" if has_nulls else "false"
    return f"({null_predicate} OR {_build_range_predicate(column, ranges)})"


def _get_prefix_ranges(groups: Sequence[tuple], length: int) -> list[tuple]:
    """Merge groups by prefix of the given length and return their sorted (min, max) key ranges."""
    bounds = defaultdict(list)
    for prefix, low, high in groups:
        bounds[prefix[:length]] += [low, high]
    return sorted((min(keys), max(keys)) for keys in bounds.values())


def _build_range_predicate(column: str, ranges: Sequence[tuple]) -> str:
    """Build a predicate nested as a binary search tree, so each row is tested on few ranges."""
    if not ranges:
        return "false"
    lows, highs = zip(*ranges)
    in_bounds = (
        f"{column} >= {literal(min(lows))} AND {column} <= {literal(max(highs))}"
    )
    if not (mid := len(ranges) // 2):
        return f"({in_bounds})"
    return f"({in_bounds} AND ({_build_range_predicate(column, ranges[:mid])} OR {_build_range_predicate(column, ranges[mid:])}))"
