"""Pairwise comparison of rows within a group, such as a hash bucket, in tiles of bounded size.

Each active row is compared with the passive rows in its group and, if `mingles` is set, with the
other active rows. An oversized group is split into active and passive blocks (counted by the
`*_lines` columns), and each pair of blocks to compare forms one tile. Row pairs exist only as
indices within a task and are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import aggregate
from ledgermatch.llm.words import concat_ranges

PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles. Tile t spans rows `starts[t]:ends[t]`, with active rows first."""

    rows: pa.Table
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    mingles: np.ndarray

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all pairs to compare, in batches of about `PAIRS_PER_BATCH`."""
        active_counts = self.middles - self.starts
        active_rows = concat_ranges(self.starts, active_counts)
        tile_indices = np.repeat(np.arange(len(active_counts)), active_counts)
        right_starts = np.where(
            self.mingles[tile_indices], active_rows + 1, self.middles[tile_indices]
        )
        pair_counts = self.ends[tile_indices] - right_starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIRS_PER_BATCH)) + 1
        )
        for left_rows, starts, counts in zip(
            *(
                np.split(x, split_points)
                for x in (active_rows, right_starts, pair_counts)
            )
        ):
            yield np.repeat(left_rows, counts), concat_ranges(starts, counts)


def replicate_to_tiles(
    df: DataFrame, group_cols: Sequence[str], load_expr: str
) -> DataFrame:
    """Replicate each row to every tile that it is compared in.

    `df` must have `node`, `is_active` and `mingles` columns, and is read twice. `load_expr` is a
    SQL expression for the fraction of a block's capacity that a row uses.
    """
    block_count_sql = (
        "int(ceil(sum(if({0}, decimal(1e9 * ({1})), 0)) / 1e9)) AS {2}_lines".format
    )
    block_counts = aggregate(
        df,
        group_cols,
        block_count_sql("is_active", load_expr, "active"),
        block_count_sql("NOT is_active", load_expr, "passive"),
    )
    joined = join_lookup(
        df,
        block_counts.filter("greatest(active_lines, passive_lines) > 1"),
        group_cols,
        "left",
    )
    block_expr = """CASE WHEN active_lines IS NULL THEN 0
        WHEN is_active THEN pmod(hash(node), active_lines)
        ELSE active_lines + pmod(hash(node), passive_lines) END"""
    paired_blocks_expr = """CASE WHEN active_lines IS NULL THEN array(0)
        WHEN is_active AND mingles THEN sequence(0, active_lines + passive_lines - 1)
        WHEN least(active_lines, passive_lines) = 0 THEN NULL
        WHEN is_active THEN sequence(active_lines, active_lines + passive_lines - 1)
        ELSE sequence(0, active_lines - 1) END"""
    replicated = joined.selectExpr(
        *df.columns, f"{block_expr} AS own", f"explode({paired_blocks_expr}) AS other"
    )
    return replicated.selectExpr(
        "* EXCEPT (own, other, is_active, mingles)",
        "shiftleft(bigint(least(own, other)), 32) + greatest(own, other) AS tile",
        "is_active AND own <= other AS is_active",
        "mingles AND own = other AS mingles",
    )


def map_tiles(
    tiled_df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare` to the output of `replicate_to_tiles`, batching small tiles together."""
    tile_keys = [*group_cols, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _iter_complete_tiles(batches, tile_keys))

    # A tile's byte size does not reflect its cost, so AQE must not coalesce partitions by size.
    num_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tiled_df.repartition(num_partitions, *tile_keys).sortWithinPartitions(
        *tile_keys, ~tiled_df["is_active"]
    )
    return sorted_df.mapInArrow(compare_partition, schema)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[TileBatch]:
    """Regroup sorted batches, buffering the last tile of each since it may continue in the next."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        key_changed = np.any(
            [np.diff(table[key].to_numpy()) != 0 for key in tile_keys], axis=0
        )
        starts = np.append(0, np.flatnonzero(key_changed) + 1)
        if len(starts) > 1:
            yield _build_tile_batch(table.slice(0, starts[-1]), starts[:-1])
        buffered = table.slice(starts[-1]).to_batches()
    if buffered:
        yield _build_tile_batch(pa.Table.from_batches(buffered), np.array([0]))


def _build_tile_batch(table: pa.Table, starts: np.ndarray) -> TileBatch:
    active_counts = np.add.reduceat(
        table["is_active"].to_numpy(), starts, dtype=np.int64
    )
    ends = np.append(starts[1:], table.num_rows)
    return TileBatch(
        table, starts, starts + active_counts, ends, table["mingles"].to_numpy()[starts]
    )
