"""Helpers for passing input columns through an operator, regardless of their names and types."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import quote_identifier, row_hash
from ledgermatch.sources.workspace import stage


def pack_rows(df: DataFrame, **helper_cols: str | Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add helper columns without name collisions."""
    columns = (
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in helper_cols.items()
    )
    return df.select(F.struct("*").alias("row"), *columns)


def stage_packed_rows(df: DataFrame, **helper_cols: str | Column) -> DataFrame:
    """Stage `pack_rows` output so callers can use a narrow projection and join back on `row_no`.

    `tie` is a content hash used as a tiebreaker; adding `row_no` also distinguishes duplicate rows.
    """
    id_cols = {"tie": row_hash(df), "row_no": "monotonically_increasing_id()"}
    return stage(pack_rows(df, **helper_cols, **id_cols))


def unpack_rows(df: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `output_cols`, replacing any fields of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    )
    return df.selectExpr(
        *(
            f"row.{quote_identifier(name)} AS {quote_identifier(name)}"
            for name in passthrough_cols
        ),
        *output_cols,
    )


def large_array_literal(values: Iterable[int]) -> str:
    """Return SQL for a large array, encoded as one string that the optimizer constant-folds once."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"
