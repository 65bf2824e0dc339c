"""Validate, parse and deduplicate ledger messages that arrive as text and may be redelivered."""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import COLLECT_SALTS_EXPR, join_salted, with_salt
from ledgermatch.functions.expressions import aggregate, is_in, union_all
from ledgermatch.functions.parsing import parse_strictly
from ledgermatch.schema import FEED_MESSAGE_SCHEMA, LEDGER_SCHEMA, SIDES
from ledgermatch.sources.workspace import materialize

TYPED_MESSAGE_SCHEMA = {**FEED_MESSAGE_SCHEMA, **LEDGER_SCHEMA}

_PARSE_EXPRS = {
    name: parse_strictly(name, dtype)
    for name, dtype in LEDGER_SCHEMA.items()
    if dtype != "string"
}

# Maps each validated field to the SQL condition under which it is invalid.
ERROR_CONDITIONS = {
    "side": f"({is_in('side', SIDES)}) IS NOT TRUE",
    "record_id": "record_id IS NULL",
    **{
        name: f"({name} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in _PARSE_EXPRS.items()
    },
}
IS_INVALID = f"({' OR '.join(ERROR_CONDITIONS.values())})"


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    """Parse valid messages into typed columns. String fields are left unchanged."""
    typed_exprs = (
        f"{_PARSE_EXPRS.get(name, name)} AS {name}" for name in TYPED_MESSAGE_SCHEMA
    )
    return feed.filter(f"NOT {IS_INVALID}").selectExpr(*typed_exprs)


def nullify_invalid_values(feed: DataFrame) -> DataFrame:
    """Replace unparseable values with null and list each row's invalid fields in `faults`."""
    error_exprs = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in ERROR_CONDITIONS.items()
    )
    nullify_exprs = {
        name: f"if({ERROR_CONDITIONS[name]}, NULL, {name})" for name in _PARSE_EXPRS
    }
    return feed.selectExpr(
        *(f"{nullify_exprs.get(name, name)} AS {name}" for name in FEED_MESSAGE_SCHEMA),
        f"nullif(array_join(sort_array(array({error_exprs})), ','), '') AS faults",
    )


def get_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return invalid messages with their raw values, deduplicated by `message_id`."""
    return (
        feed.filter(IS_INVALID)
        .selectExpr(*FEED_MESSAGE_SCHEMA)
        .dropDuplicates(["message_id"])
    )


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each side and record id, parsed into typed columns."""
    value_cols = ", ".join(name for name in LEDGER_SCHEMA if name != "record_id")
    latest_expr = f"max_by(struct({value_cols}, message_id), struct(received_at, message_id)) AS latest"
    records = aggregate(parse_valid_messages(feed), ["record_id", "side"], latest_expr)
    return records.selectExpr("side", "record_id", "latest.*")


def get_rejected_fields(feed: DataFrame) -> DataFrame:
    """Return one row per message and invalid field.

    `repaired` is true if a valid message for the same record arrived at the same time or later.
    """
    record_key = ("record_id", "side")
    rejects = with_salt(materialize(get_invalid_messages(feed)), "message_id")
    messages = union_all(
        rejects.selectExpr(*record_key, "salt"),
        parse_valid_messages(feed).selectExpr(*record_key, "received_at"),
    )
    last_valid = aggregate(
        messages, record_key, "max(received_at) AS last_valid_at", COLLECT_SALTS_EXPR
    )
    checks = ", ".join(
        f"'{name}', {name}, {cond}" for name, cond in ERROR_CONDITIONS.items()
    )
    return (
        join_salted(rejects, last_valid, record_key)
        .selectExpr(
            "message_id",
            f"stack({len(ERROR_CONDITIONS)}, {checks}) AS (field, raw_value, is_faulty)",
            "(last_valid_at >= received_at) IS TRUE AS repaired",
        )
        .filter("is_faulty")
        .drop("is_faulty")
    )
