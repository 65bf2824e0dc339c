"""Entity resolution for payee names: group the aliases that refer to the same payee."""

from pyspark.sql import DataFrame

from ledgermatch.distributed.components import connected_components
from ledgermatch.distributed.skew import with_group_totals
from ledgermatch.functions.expressions import aggregate
from ledgermatch.operators.exact import exact_pairs, exact_pass
from ledgermatch.sources.workspace import materialize


def find_alias_groups(records: DataFrame) -> DataFrame:
    """Return each linked name with its alias group's most frequent name and size.

    Two names are linked when they appear on opposite sides of an exact pair with equal amounts.
    Alias groups are the connected components of the resulting graph.
    """
    edges = (
        exact_pairs(exact_pass(records))
        .filter("switch_amount_minor = bank_amount_minor")
        .selectExpr("switch_counterparty AS a", "bank_counterparty AS b")
        .filter("a <> '' AND b <> ''")
    )
    name_counts = aggregate(records, ["counterparty AS node"], "count(*) AS name_rows")
    return with_group_totals(
        materialize(connected_components(edges).join(name_counts, "node")),
        ["root"],
        "min(struct(-name_rows, node)).node AS main_name",
        "count(*) AS group_names",
        identity="node",
    ).selectExpr("node AS counterparty", "name_rows", "main_name", "group_names")
