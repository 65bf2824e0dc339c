"""Small helpers for writing DataFrame code with SQL expressions.

Expressions are SQL strings rather than `Column` objects because every `Column` operation is a call
into the JVM. A run needs hundreds of them, and a stream rebuilds them for each micro-batch.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Constant = str | int | date


def literal(value: Constant) -> str:
    """Return the SQL literal for a string, an integer (as bigint) or a date."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value:d}L"


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def row_hash(df: DataFrame) -> str:
    """Build a hash of all columns. Spark cannot hash maps or variants, so they are cast to string."""
    columns = (
        (
            f"cast({quote_identifier(name)} AS string)"
            if "map<" in dtype or "variant" in dtype
            else quote_identifier(name)
        )
        for name, dtype in df.dtypes
    )
    return f"xxhash64({', '.join(columns)})"


def array_literal(values: Iterable[Constant]) -> str:
    """Build a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expr: str, values: Iterable[Constant]) -> str:
    """Build an IN predicate for `expr`, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expr} IN ({in_list})" if in_list else "false"


def map_lookup(expr: str, mapping: Mapping[Constant, Constant]) -> str:
    """Build a CASE expression that looks up `expr` in `mapping`, defaulting to null."""
    branches = (
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expr} {' '.join(branches)} END"


def ordered_map(key: str, value: str) -> str:
    """Build an aggregate that collects a few report rows into a key-sorted map, skipping null keys."""
    entries = f"collect_list(struct({key}, {value})) FILTER (WHERE {key} IS NOT NULL)"
    return f"map_from_entries(sort_array({entries}))"


def over_clause(
    partition_cols: Sequence[str], order_expr: str = "", frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {order_expr}" if order_expr else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Apply `groupBy(keys).agg(measures)`, with both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared keys using null-safe equality."""
    right_aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    )
    return joined_df.drop(*right_aliases.values())


def build_dimension_grid(
    spark: SparkSession, **dimensions: Sequence[Constant]
) -> DataFrame:
    """Build the Cartesian product of small dimensions, so reports include groups with no data."""
    rows_sql = ", ".join(
        f"({', '.join(map(literal, row))})" for row in product(*dimensions.values())
    )
    return spark.sql(
        f"SELECT * FROM VALUES {rows_sql} AS report({', '.join(dimensions)})"
    )
