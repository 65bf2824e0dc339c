"""Skew-resistant joins that spread hot keys across multiple tasks.

Hot keys are common in ledgers: placeholder or null references, and a large payee's few prices.

- `join_salted` joins rows to their group aggregates. It is lazy and needs no extra pass.
- `join_lookup` joins rows to a lookup table that is usually small but may be of any size.
- `tiled_join` joins two large DataFrames, either of which may have hot keys.
- `split_by_bloom_filter` separates out rows that cannot match, so a join need not shuffle them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import aggregate, join_null_safe, row_hash
from ledgermatch.sources.workspace import stage

NUM_SALTS = 1024
COLLECT_SALTS_EXPR = "collect_set(salt) AS salts"

TILE_ROWS = 2_000
MAX_BROADCAST_GRIDS = 500_000
CENSUS_STRIDE = 64

MAX_BROADCAST_BYTES = 32 << 20
MAX_BLOOM_WORDS = 2 << 20
BLOOM_KEYS_PER_WORD = 8


def with_salt(df: DataFrame, identity: str) -> DataFrame:
    """Add `salt`, hashed from the `identity` columns so it is deterministic across task retries."""
    return df.selectExpr(
        "*", f"cast(pmod(xxhash64({identity}), {NUM_SALTS}) AS int) AS salt"
    )


def join_salted(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their group aggregates, which must include `COLLECT_SALTS_EXPR`.

    Each group is replicated once per distinct salt among its rows, so a hot group is spread over
    `NUM_SALTS` tasks while a single-row group is not replicated. The join is null-safe.
    """
    replicated_df = groups_df.selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
    return join_null_safe(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *measures: str, identity: str
) -> DataFrame:
    """Add group aggregates to each row, using a salted join in place of a window function."""
    salted_df = with_salt(df, identity)
    return join_salted(
        salted_df, aggregate(salted_df, keys, *measures, COLLECT_SALTS_EXPR), keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that splits each hot key into a grid of tiles.

    Each row is assigned to one line of its key's grid and replicated along it, so every matching
    pair is joined in exactly one tile. The line is chosen by row hash, so rows should include an
    id. Unless `how` is "inner", `right` must have one row per key.
    """
    key_hash = f"{_key_hash(left, keys)} AS key_hash"
    left, right = (
        df.selectExpr("*", key_hash, f"{row_hash(df)} AS row_hash")
        for df in (left, right)
    )
    grids_df = stage(_estimate_grid_sizes(left, right))
    # Use a salted join if there are too many grids to broadcast. Replication is affordable because
    # each grid represents more rows than there are salts.
    num_salts = 1 if grids_df.count() <= MAX_BROADCAST_GRIDS else NUM_SALTS
    grids_df = grids_df.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1})) AS grid_salt"
    )
    grids_df = F.broadcast(grids_df) if num_salts == 1 else grids_df

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = df.selectExpr("*", f"pmod(row_hash, {num_salts}) AS grid_salt")
        return salted_df.join(grids_df, ["key_hash", "grid_salt"], "left").selectExpr(
            "* EXCEPT (key_hash, grid_salt, row_hash, left_lines, right_lines)",
            f"pmod(row_hash, coalesce({side}_lines, 1)) AS {side}_line",
            f"explode(sequence(0L, coalesce({other_side}_lines, 1) - 1)) AS {other_side}_line",
        )

    tile_cols = ("left_line", "right_line")
    tiled_dfs = assign_tiles(left, "left", "right"), assign_tiles(
        right, "right", "left"
    )
    return join_null_safe(*tiled_dfs, [*keys, *tile_cols], how).drop(*tile_cols)


def _estimate_grid_sizes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate the left and right grid dimensions of each hot key; other keys use a single tile.

    The sizes only affect load balancing, so sampling one in `CENSUS_STRIDE` rows is enough.
    """
    hashes_df = left.selectExpr("key_hash", "row_hash", "true AS is_left").union(
        right.selectExpr("key_hash", "row_hash", "false")
    )
    grid_size_expr = f"least(count_if({{}}) * {CENSUS_STRIDE} DIV {TILE_ROWS} + 1, {NUM_SALTS}) AS {{}}".format
    grids_df = aggregate(
        hashes_df.filter(f"xxhash64(row_hash) % {CENSUS_STRIDE} = 0"),
        ["key_hash"],
        grid_size_expr("is_left", "left_lines"),
        grid_size_expr("NOT is_left", "right_lines"),
    )
    return grids_df.filter("left_lines * right_lines > 1")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a flat lookup table that has one row per key. The join is null-safe.

    The lookup table is staged and its size estimated first. Up to `MAX_BROADCAST_BYTES`, it is
    broadcast to avoid shuffling `df`. Larger tables use a tiled join; for an inner join, a Bloom
    filter on the lookup keys first removes most unmatched rows before the shuffle.
    """
    lookup_df = stage(lookup_df)
    varlen_cols = (
        name for name, dtype in lookup_df.dtypes if dtype in ("string", "binary")
    )
    length_exprs = (f"coalesce(octet_length({name}), 0)" for name in varlen_cols)
    row_bytes = " + ".join([f"{16 * len(lookup_df.columns)}L", *length_exprs])
    row_count, size_bytes = lookup_df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes}), 0)"
    ).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    if how == "inner" and row_count < 32 * MAX_BLOOM_WORDS:
        df, _ = _apply_bloom_filter(
            df, lookup_df, keys, words=min(row_count // 2 + 1, MAX_BLOOM_WORDS)
        )
    return tiled_join(df, lookup_df, keys, how)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches against a stored lookup table.

    `df` is not shuffled and the keys are not broadcast. Only the filter is, at one byte per key and
    up to `MAX_BLOOM_WORDS` words.
    """
    words = min(lookup_df.count() // BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
    return _apply_bloom_filter(df, lookup_df, keys, words)


def _apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass and fail a Bloom filter with three bits in one word per key."""
    key_hash = _key_hash(df, keys)
    word_index = f"pmod({key_hash} >> 18, {words}) AS sieve_word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = F.broadcast(
        aggregate(lookup_df, [word_index], f"bit_or({bitmask}) AS sieve_bits")
    )
    probed_df = df.selectExpr("*", word_index).join(bloom_df, "sieve_word", "left")
    might_contain = f"({bitmask}) & ~sieve_bits = 0"
    splits = (
        probed_df.filter(might_contain),
        probed_df.filter(f"({might_contain}) IS NOT TRUE"),
    )
    return tuple(split_df.drop("sieve_word", "sieve_bits") for split_df in splits)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL to hash the keys cast to their types in `df`, so both join sides hash the same."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
