"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step
increases the edge count, and long chains converge in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import (
    COLLECT_SALTS_EXPR,
    join_salted,
    with_group_totals,
    with_salt,
)
from ledgermatch.functions.expressions import aggregate
from ledgermatch.sources.workspace import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one row per `node` in the edges (`a`, `b`), with its component's minimum as `root`.

    Self-loops are ignored.
    """
    oriented_df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        bidirectional_df = stage(oriented_df.distinct()).selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        salted_df = with_salt(bidirectional_df, "neighbour")
        nodes_df = stage(
            aggregate(
                salted_df,
                ["node"],
                "least(node, min(neighbour)) AS root",
                "count(*) AS degree",
                COLLECT_SALTS_EXPR,
            )
        )
        # Converged: every component is a star once only roots have more than one neighbour.
        if nodes_df.filter("root < node AND degree > 1").isEmpty():
            return nodes_df.selectExpr("node", "root")
        large_star_df = join_salted(
            salted_df.filter("neighbour > node"), nodes_df, ["node"]
        )
        oriented_df = _small_star(
            stage(large_star_df.selectExpr("neighbour AS high", "root AS low"))
        )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rooted_df = with_group_totals(
        edges_df, ["high"], "min(low) AS root", identity="low"
    )
    return rooted_df.selectExpr("if(low = root, high, low) AS high", "root AS low")
