"""Compute clusters and exact link counts from hash buckets without materializing every link.

1. Exact duplicates are collapsed into a single weighted node.
2. Nodes in a hot bucket are compared with one anchor. By the triangle inequality, those within half
   the distance threshold of the anchor form a clique and need no pairwise comparison.
3. Other nodes that share a bucket are filtered by their sketches. The remaining candidates are
   grouped under their minimum node id, the group's leader.
4. Contents are fetched only for these nodes and compared exactly, by leader pair. Each node pair
   maps to one leader pair, so it is counted once regardless of how many buckets it shares.
5. Each tile returns link counts and a spanning forest, and the forests are merged into clusters.
"""

from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch.distributed.components import connected_components
from ledgermatch.distributed.skew import join_lookup, tiled_join, with_group_totals
from ledgermatch.functions.expressions import aggregate, over_clause, union_all
from ledgermatch.llm.tiles import TileBatch, replicate_to_tiles, map_tiles
from ledgermatch.llm.words import Ragged
from ledgermatch.sources.workspace import stage

SKETCHES_PER_LINE = 2048
CONTENTS_PER_LINE = 512
CONTENT_BYTES_PER_LINE = 2 << 20
CROWDED_BUCKET = 512


class Similarity(Protocol):
    """A similarity measure and its hash buckets. Its distance must obey the triangle inequality."""

    #: Minimum similarity for a pair to be linked.
    threshold: float
    #: The similarity at half the distance of `threshold`, or slightly above it.
    halfway: float
    #: SQL expression for an item's array of (bucket, is_resident). Items that only probe a bucket
    #: are paired only with the items indexed in it (`is_resident`).
    buckets: str

    def may_link(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return indices of pairs that pass the sketch filter. `sketches` has a byte row per item."""

    def reach(
        self, contents: pa.Array, left: slice, right: slice, threshold: float
    ) -> np.ndarray:
        """Return a left-by-right boolean matrix marking the content pairs that meet `threshold`."""


def cluster_by_similarity(
    items: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Cluster items, returning `n_links`, `root` and `class_id` for each `fingerprint` with links.

    `items` has `id`, `fingerprint` (equal for equal contents), `sketch` and `bytes`; `contents` has
    `fingerprint` and `content`, and may contain duplicates. Exact duplicates are linked to each
    other. `root` identifies the cluster, and `class_id` is its minimum id.
    """
    nodes = _distinct_nodes(items)
    members = nodes.selectExpr(
        "node", f"inline({similarity.buckets}) AS (bucket, is_resident)"
    )
    buckets = aggregate(
        members,
        ["bucket"],
        "count(*) > 1 AND bool_or(is_resident) AS is_shared",
        f"""if(count_if(is_resident) > {CROWDED_BUCKET}, min(node) FILTER (WHERE is_resident), NULL)
            AS anchor""",
    )
    collisions = stage(
        join_lookup(members, buckets.filter("is_shared").drop("is_shared"), ["bucket"])
    )
    verify = partial(_verify_candidates, nodes, contents, similarity)

    if collisions.filter("anchor IS NOT NULL").isEmpty():
        clique_links = []
        bucket_roles = collisions.selectExpr(
            "node", "bucket", "is_resident is_active", "bigint(NULL) clique"
        )
    else:
        cliques = _find_cliques(
            collisions, partial(verify, threshold=similarity.halfway)
        )
        clique_links = [
            _clique_links(cliques.join(nodes.select("node", "weight"), "node"))
        ]
        bucket_roles = _assign_bucket_roles(collisions, cliques)

    requests = _build_comparison_requests(
        _screen_candidates(bucket_roles, nodes, similarity)
    )
    links = stage(
        union_all(verify(requests, threshold=similarity.threshold), *clique_links)
    )
    roots = connected_components(links.selectExpr("node AS a", "hub AS b"))
    totals = aggregate(
        union_all(links, roots), ["node"], "sum(linked) linked", "min(root) root"
    )
    node_stats = nodes.join(totals, "node", "left").selectExpr(
        "node",
        "fingerprint",
        "first_id",
        "coalesce(linked, 0) + weight - 1 AS n_links",
        "coalesce(root, node) AS root",
    )
    clusters = with_group_totals(
        stage(node_stats.filter("n_links > 0")),
        ["root"],
        "min(first_id) AS class_id",
        identity="node",
    )
    return clusters.select("fingerprint", "n_links", "root", "class_id")


def _distinct_nodes(items: DataFrame) -> DataFrame:
    """Deduplicate by fingerprint. `node` is its hash, with the low byte resolving collisions."""
    columns = [name for name in items.columns if name not in ("id", "fingerprint")]
    deduplicated = aggregate(
        items,
        ["fingerprint"],
        "min(id) AS first_id",
        "count(*) AS weight",
        *(f"first({name}) AS {name}" for name in columns),
    )
    hash_prefix = "shiftleft(xxhash64(fingerprint), 8)"
    node_expr = f"{hash_prefix} + row_number() {over_clause([hash_prefix], 'fingerprint')} - 1 AS node"
    return stage(deduplicated.selectExpr("*", node_expr))


def _find_cliques(collisions: DataFrame, verify) -> DataFrame:
    """Return nodes close to the minimum anchor of their buckets, with that anchor as `clique`."""
    hot_bucket_members = collisions.filter("anchor IS NOT NULL AND is_resident")
    roles = aggregate(hot_bucket_members, ["node"], "min(anchor) AS anchor").selectExpr(
        "anchor", "stack(2, anchor, true, node, false) AS (node, is_active)"
    )
    comparison_expr = (
        "struct(anchor AS low, anchor AS high, is_active, false AS mingles)"
    )
    requests = aggregate(
        roles,
        ["node"],
        "bigint(NULL) AS clique",
        f"collect_set({comparison_expr}) AS meetings",
    )
    return stage(
        verify(requests).filter("NOT is_active").selectExpr("node", "low AS clique")
    )


def _clique_links(cliques: DataFrame) -> DataFrame:
    with_totals = with_group_totals(
        cliques, ["clique"], "sum(weight) AS total", identity="node"
    )
    return with_totals.selectExpr("node", "clique AS hub", "total - weight AS linked")


def _assign_bucket_roles(collisions: DataFrame, cliques: DataFrame) -> DataFrame:
    """In buckets dominated by a large clique, mark its members passive and all others active."""
    members = join_lookup(collisions, cliques, ["node"], "left")
    clique_sizes = aggregate(
        members.filter("is_resident"), ["bucket", "clique"], "count(clique) AS size"
    )
    large_cliques = clique_sizes.filter(f"size > {CROWDED_BUCKET}")
    dominant_cliques = aggregate(
        large_cliques, ["bucket"], "max(struct(size, clique)).clique AS crowd"
    )
    return join_lookup(members, dominant_cliques, ["bucket"], "left").selectExpr(
        "node",
        "bucket",
        "if(crowd IS NULL, is_resident, NOT clique <=> crowd) is_active",
        "clique",
    )


def _screen_candidates(
    bucket_roles: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter candidates by sketch, labelling each with its tile component's minimum node (`hub`)."""

    def screen_tiles(tiles: TileBatch) -> pa.RecordBatch:
        rows = tiles.rows
        sketches = Ragged.of_bytes(rows["sketch"].combine_chunks(), "u1").values
        sketches = sketches.reshape(rows.num_rows, -1)
        clique_labels = _clique_labels(rows)
        labels = np.arange(rows.num_rows)
        for left, right in tiles.pairs():
            if rows["clique"].null_count < rows.num_rows:
                is_cross_clique = clique_labels[left] != clique_labels[right]
                left = left[is_cross_clique]
                right = right[is_cross_clique]
            candidates = similarity.may_link(sketches, left, right)
            labels = _merge_components(labels, left[candidates], right[candidates])
        return _with_hubs(rows.select(["node", "clique"]), labels)

    tiled = replicate_to_tiles(
        bucket_roles.selectExpr("*", "true AS mingles"),
        ["bucket"],
        f"1 / {SKETCHES_PER_LINE}",
    )
    with_sketches = tiled.join(nodes.select("node", "sketch"), "node")
    return map_tiles(
        with_sketches,
        ["bucket"],
        screen_tiles,
        "node bigint, clique bigint, hub bigint",
    )


def _build_comparison_requests(candidates: DataFrame) -> DataFrame:
    """Build each node's `meetings` array, with one entry per leader group to compare it against."""
    by_node = aggregate(
        candidates, ["node"], "max(clique) AS clique", "collect_set(hub) AS hubs"
    )
    hub_members = stage(by_node).selectExpr(
        "node", "clique", "array_min(hubs) AS leader", "explode(hubs) AS hub"
    )
    hub_leaders = hub_members.selectExpr("hub", "leader AS other").distinct()
    comparisons_expr = """collect_set(struct(
        least(leader, other) AS low, greatest(leader, other) AS high,
        leader <= other AS is_active, leader = other AS mingles)) AS meetings"""
    leader_pairs = tiled_join(hub_members, hub_leaders, ["hub"])
    return aggregate(leader_pairs, ["node"], "max(clique) AS clique", comparisons_expr)


def _verify_candidates(
    nodes: DataFrame,
    contents: DataFrame,
    similarity: Similarity,
    requests: DataFrame,
    threshold: float,
) -> DataFrame:
    """Compare contents exactly and return each linked node's weighted degree and `hub` per tile."""

    def compare_tiles(tiles: TileBatch) -> pa.RecordBatch:
        rows = tiles.rows
        content = tiles.rows["content"].combine_chunks()
        weights = rows["weight"].to_numpy()
        clique_labels = _clique_labels(rows)
        link_counts = np.zeros(rows.num_rows, np.int64)
        labels = np.arange(rows.num_rows)
        for start, split, end, is_self_join in zip(
            tiles.starts, tiles.middles, tiles.ends, tiles.mingles
        ):
            tile = slice(start, end)
            left = slice(0, split - start)
            right = slice(0 if is_self_join else left.stop, end - start)
            links = similarity.reach(content[tile], left, right, threshold)
            links &= clique_labels[tile][left, None] != clique_labels[tile][right]
            links = np.triu(links, 1) if is_self_join else links
            link_counts[tile][left] += links @ weights[tile][right]
            link_counts[tile][right] += weights[tile][left] @ links
            left_indices, right_indices = np.nonzero(links)
            labels[tile] = start + _merge_components(
                np.arange(end - start), left_indices, right_indices + right.start
            )
        with_counts = rows.select(["node", "low", "is_active"]).append_column(
            "linked", [link_counts]
        )
        return _with_hubs(with_counts, labels)

    requests = stage(
        requests.join(nodes.select("node", "fingerprint", "weight", "bytes"), "node")
    )
    comparisons = requests.selectExpr(
        "node", "clique", "weight", "bytes", "inline(meetings)"
    )
    matched_contents = join_lookup(
        contents, requests.select("fingerprint", "node"), ["fingerprint"]
    )
    node_contents = aggregate(matched_contents, ["node"], "first(content) AS content")
    load_expr = (
        f"least(greatest(1 / {CONTENTS_PER_LINE}, bytes / {CONTENT_BYTES_PER_LINE}), 1)"
    )
    tiled = replicate_to_tiles(comparisons, ["low", "high"], load_expr).join(
        node_contents, "node"
    )
    schema = "node bigint, low bigint, is_active boolean, linked bigint, hub bigint"
    return map_tiles(tiled, ["low", "high"], compare_tiles, schema)


def _clique_labels(rows: pa.Table) -> np.ndarray:
    """Return an integer label per row, shared only by members of the same clique."""
    cliques = (
        rows["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    return np.where(cliques < 0, np.arange(rows.num_rows), -1 - cliques)


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges, labelling each row with its component's minimum index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed_labels := labels[labels]) != labels).any():
            labels = compressed_labels
    return labels


def _with_hubs(rows: pa.Table, labels: np.ndarray) -> pa.RecordBatch:
    """Add each component's minimum node as `hub` and drop singleton components."""
    hubs = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(hubs, labels, rows["node"].to_numpy())
    columns = {name: rows[name].combine_chunks() for name in rows.column_names}
    return pa.record_batch({**columns, "hub": hubs[labels]}).filter(
        np.bincount(labels)[labels] > 1
    )
