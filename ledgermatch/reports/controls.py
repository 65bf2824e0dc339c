"""Data quality checks on the inputs, to review before relying on a run's results."""

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import (
    aggregate,
    is_in,
    build_dimension_grid,
    union_all,
)
from ledgermatch.operators.summary import EMPTY_BANK_ALARM
from ledgermatch.schema import LEDGER_SCHEMA, SIDES

# One value column per data type, so columns of all types can be unpivoted and counted together.
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "bigint": "number",
    "timestamp_ntz": "instant",
    "date": "day",
}


def ledger_profile(records: DataFrame) -> DataFrame:
    """Profile each column per side: nulls, cardinality, top value frequency and string quality."""
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{name}'",
                *(
                    name if dtype == value_type else "NULL"
                    for value_type in _VALUE_COLUMN_BY_TYPE
                ),
            ]
        )
        for name, dtype in LEDGER_SCHEMA.items()
    )
    value_columns = list(_VALUE_COLUMN_BY_TYPE.values())
    unpivoted = records.selectExpr(
        "side",
        f"stack({len(LEDGER_SCHEMA)}, {stack_args}) AS (column_name, {', '.join(value_columns)})",
    )
    frequencies = aggregate(
        unpivoted, ["side", "column_name", *value_columns], "count(*) AS frequency"
    )
    grid = build_dimension_grid(
        records.sparkSession, side=SIDES, column_name=list(LEDGER_SCHEMA)
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    is_string = is_in(
        "column_name",
        (name for name, dtype in LEDGER_SCHEMA.items() if dtype == "string"),
    )

    def count_where(condition: str) -> str:
        return f"coalesce(sum(frequency) FILTER (WHERE {condition}), 0)"

    return aggregate(
        union_all(frequencies, grid),
        ["side", "column_name"],
        f"{count_where('true')} AS total_rows",
        f"{count_where(is_null)} AS null_rows",
        f"count_if(NOT ({is_null})) AS distinct_values",
        f"coalesce(max(frequency) FILTER (WHERE NOT ({is_null})), 0) AS top_value_rows",
        f"if({is_string}, {count_where('length(text) = 0')}, NULL) AS empty_rows",
        f"if({is_string}, {count_where('text <> trim(text)')}, NULL) AS padded_rows",
        f"if({is_string}, coalesce(max(length(text)), 0L), NULL) AS max_length",
    )


def _aggregate_loaded_batches(bank: DataFrame) -> DataFrame:
    return aggregate(
        bank,
        ["batch_id"],
        "count(*) AS loaded_rows",
        "sum(amount_minor) AS loaded_amount_minor",
    )


def check_batch_control_totals(bank: DataFrame, trailers: DataFrame) -> DataFrame:
    """Compare each bank batch's loaded row count and amount with its trailer's control totals."""
    control_totals = trailers.selectExpr(
        "batch_id", "declared_rows", "declared_amount_minor", "true AS has_trailer"
    ).distinct()
    batches = control_totals.join(_aggregate_loaded_batches(bank), "batch_id", "full")
    return batches.fillna({"loaded_rows": 0, "loaded_amount_minor": 0}).selectExpr(
        "batch_id",
        "declared_rows",
        "loaded_rows",
        "declared_amount_minor",
        "loaded_amount_minor",
        """CASE
            WHEN has_trailer IS NULL THEN 'NO_TRAILER'
            WHEN declared_rows IS NULL OR declared_amount_minor IS NULL THEN 'UNDECLARED'
            WHEN loaded_rows = 0 THEN 'EMPTY'
            WHEN loaded_rows <> declared_rows THEN 'COUNT_DIFFERS'
            WHEN loaded_amount_minor <> declared_amount_minor THEN 'AMOUNT_DIFFERS'
            ELSE 'OK' END AS verdict""",
    )


def check_settlement_files(
    switch: DataFrame, bank: DataFrame, trailers: DataFrame
) -> DataFrame:
    """Check whether each business date's bank file is missing, empty or late in every batch."""
    batches = (
        trailers.selectExpr(
            "batch_id",
            "business_date",
            "datediff(date(received_at), business_date) > 1 AS is_late",
        )
        .distinct()
        .join(_aggregate_loaded_batches(bank), "batch_id", "left")
    )
    expected_counts = aggregate(
        switch, ["settlement_date AS business_date"], "count(*) AS due_rows"
    )
    return aggregate(
        union_all(batches, expected_counts).filter("business_date IS NOT NULL"),
        ["business_date"],
        "coalesce(sum(due_rows), 0) AS switch_rows",
        "count(batch_id) AS batches",
        "count_if(is_late) AS late_batches",
        "coalesce(sum(loaded_rows), 0) AS bank_rows",
    ).selectExpr(
        "*",
        f"""CASE
            WHEN batches = 0 THEN 'FILE_MISSING'
            WHEN bank_rows = 0 THEN '{EMPTY_BANK_ALARM}'
            WHEN late_batches = batches THEN 'FILE_LATE' END AS alarm""",
    )
