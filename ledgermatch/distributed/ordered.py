"""Running aggregates and row numbers over groups that may be too large for one task."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import aggregate, join_null_safe, over_clause
from ledgermatch.sources.workspace import materialize

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over a group's preceding rows, or its following rows if `ahead`."""

    name: str
    function: Literal["sum", "min", "max"]
    value: str
    ahead: bool = False

    def window(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        """Build the window expression that aggregates `value`, excluding the current row."""
        direction = "DESC" if self.ahead else "ASC"
        ordering = ", ".join(f"{column} {direction}" for column in order_by)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({value}) {over_clause(partition_by, ordering, frame)}"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of `keys`, sorted ascending by `order_by`.

    `order_by` must be unique within a group. Rows are range-partitioned evenly, so a hot group
    spans many partitions. Each partition is scanned independently, then combined with the partial
    aggregates of the group's other partitions. Only a partition's first and last groups can cross
    a boundary, so at most two rows per partition are broadcast. An empty sum is 0.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS slice_no"
        )
    )
    partition_keys = [*keys, "slice_no"]
    partials_df = (
        aggregate(
            partitioned_df,
            partition_keys,
            *(f"{m.function}({m.value}) AS {m.name}" for m in measures),
        )
        .selectExpr(
            *partition_keys,
            f"count(*) {over_clause(keys)} AS group_slices",
            *(
                f"{m.window(m.name, keys, ['slice_no'])} AS carried_{m.name}"
                for m in measures
            ),
        )
        .filter("group_slices > 1")
    )
    combined_exprs = (
        _COMBINE_TEMPLATES[m.function].format(
            m.window(m.value, partition_keys, order_by), f"carried_{m.name}"
        )
        + f" AS {m.name}"
        for m in measures
    )
    joined_df = join_null_safe(
        partitioned_df, F.broadcast(partials_df), partition_keys, "left"
    )
    return joined_df.selectExpr(*df.columns, *combined_exprs)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size, sorted ascending by `order_by`."""
    counted_df = with_running_aggregates(
        df, keys, order_by, RunningAggregate("rows_before", "sum", "1")
    )
    return counted_df.selectExpr(
        "* EXCEPT (rows_before)", f"rows_before + 1 AS {output_col}"
    )
