"""Assign rows to shards using consistent hashing with virtual nodes and bounded loads.

Follows Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). A key
maps to the first virtual node clockwise from its hash; if that node's shard is full, it overflows
to the next node. All keys in an arc probe the same nodes in the same order, so overflow can be
resolved from per-arc row counts alone. Rows are processed only by built-in SQL functions.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.distributed.ordered import with_row_number
from ledgermatch.functions.expressions import quote_identifier
from ledgermatch.llm.rows import large_array_literal, stage_packed_rows, unpack_rows

MAX_RING_NODES = 1 << 20


class VirtualNode(NamedTuple):
    """A virtual node. Node i on the sorted ring marks the end of arc i."""

    position: int
    shard: int
    replica: int


class ShardAllocation(NamedTuple):
    """Maps `size` rows of an arc, from offset `skipped`, to shard slots starting at `first_slot`."""

    arc: int
    skipped: int
    size: int
    shard: int
    first_slot: int
    hops: int


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring with bounded loads.

    `slack` is the fraction by which a shard may exceed the mean load; more slack moves fewer keys.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of 0 or more"
            )
        if self.shards * self.virtual_nodes > MAX_RING_NODES:
            raise ValueError(
                f"a ring has at most {MAX_RING_NODES} virtual nodes in all"
            )

    def nodes(self, spark: SparkSession) -> list[VirtualNode]:
        """Return the virtual nodes in ring order. A shard's nodes are independent of other shards."""
        replicas = spark.range(0, self.shards * self.virtual_nodes, 1, 1).selectExpr(
            f"id DIV {self.virtual_nodes} AS shard",
            f"id % {self.virtual_nodes} AS replica",
        )
        hashed = replicas.selectExpr(
            "xxhash64('node', shard, replica)", "shard", "replica"
        )
        return sorted(VirtualNode(*node) for node in hashed.collect())

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's row capacity. With no slack, they sum to exactly `num_rows`."""
        if self.slack:
            return [ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        base_capacity, remainder = divmod(num_rows, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(df: DataFrame, ring: HashRing, key_col: str = "doc_id") -> DataFrame:
    """Add `shard`, `slot` (contiguous from 0 within each shard) and `hops` (full nodes skipped).

    No shard exceeds its capacity; with no slack, shard row counts differ by at most one. All rows
    are preserved. Null keys are hashed like any other value. Rows with the same key, including
    duplicate rows, get distinct slots and overflow when their shard is full. Empty input returns an
    empty result. Other columns are preserved unless they share a name with an output column.
    """
    nodes = ring.nodes(df.sparkSession)
    position_expr = f"xxhash64({quote_identifier(key_col)})"
    staged = stage_packed_rows(
        df, position=position_expr, arc=_arc_index(position_expr, nodes)
    )
    arc_counts = dict(staged.groupBy("arc").count().collect())
    allocations = list(
        allocate_arcs(arc_counts, nodes, ring.capacities(sum(arc_counts.values())))
    )

    # Row numbering splits the rows into even ranges, so a hot key is spread across many tasks.
    numbered = with_row_number(
        staged.drop("row"), ["arc"], ["position", "tie", "row_no"], "place"
    )
    allocations_df = F.broadcast(_allocations_to_df(df.sparkSession, allocations))
    allocated = numbered.join(allocations_df, "arc").filter(
        "place > skipped AND place <= skipped + size"
    )
    assignments = allocated.selectExpr(
        "row_no",
        "int(shard) AS shard",
        "first_slot + place - skipped - 1 AS slot",
        "hops",
    )
    return unpack_rows(staged.join(assignments, "row_no"), "shard", "slot", "hops")


def allocate_arcs(
    arc_counts: Mapping[int, int],
    nodes: Sequence[VirtualNode],
    capacities: Sequence[int],
) -> Iterator[ShardAllocation]:
    """Allocate each arc's rows to shards, advancing unassigned rows one node clockwise per round.

    A shard processes its virtual nodes in a fixed order, so mostly the same arcs overflow after
    the ring or the data changes. Each allocation exhausts an arc or fills a shard, so the number
    of allocations is at most the number of nodes plus the number of shards.
    """
    loads = [0] * len(capacities)
    pending, hops = dict(arc_counts), 0
    while pending:
        target_nodes = {arc: nodes[(arc + hops) % len(nodes)] for arc in pending}
        for arc in sorted(target_nodes, key=lambda arc: target_nodes[arc].replica):
            shard = target_nodes[arc].shard
            if size := min(pending[arc], capacities[shard] - loads[shard]):
                yield ShardAllocation(
                    arc, arc_counts[arc] - pending[arc], size, shard, loads[shard], hops
                )
                pending[arc] -= size
                loads[shard] += size
        pending = {arc: size for arc, size in pending.items() if size}
        hops += 1


def _arc_index(position_expr: str, nodes: Sequence[VirtualNode]) -> str:
    """Return SQL that binary-searches for the index of the first node at or after a position."""
    node_positions = large_array_literal(node.position for node in nodes)
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(nodes).bit_length()))
    )
    search_step = f"if(get({node_positions}, passed + stride - 1) < {position_expr}, passed + stride, passed)"
    return f"aggregate(array({strides}), 0, (passed, stride) -> {search_step}) % {len(nodes)}"


def _allocations_to_df(
    spark: SparkSession, allocations: Sequence[ShardAllocation]
) -> DataFrame:
    entries = F.from_json(F.lit(json.dumps(allocations)), "array<array<bigint>>")
    fields = (
        f"entry[{index}] AS {name}"
        for index, name in enumerate(ShardAllocation._fields)
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(F.explode(entries).alias("entry"))
        .selectExpr(*fields)
    )
