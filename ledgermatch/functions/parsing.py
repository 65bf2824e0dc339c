"""Conversions to the ledger schema types. Values that cannot be converted become null."""

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# The only formats accepted from a text feed, by target type.
STRICT_FORMATS = {
    "bigint": r"[+-]?[0-9]+",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}",
}


def parse_strictly(column: str, target_type: str) -> str:
    """Parse a string that must match the target type's format exactly after trimming spaces.

    Spark's cast is too lenient for financial data: it accepts '2025' as a date, for example.
    """
    trimmed = f"trim({column})"
    well_formed = rf"{trimmed} RLIKE r'\A{STRICT_FORMATS[target_type]}\z'"
    return f"CASE WHEN {well_formed} THEN try_cast({trimmed} AS {target_type}) END"


def convert(column: str, source_type: str, target_type: str) -> str:
    """Cast between types, rounding fractional numbers where a plain cast would truncate them."""
    if target_type == "bigint":
        if source_type in ("float", "double"):
            column = f"bround({column})"
        elif source_type.startswith("decimal") or source_type == "string":
            column = f"try_cast({column} AS decimal(38, 0))"
    return f"try_cast({column} AS {target_type})"
