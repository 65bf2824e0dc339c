"""Exception queue reports for the operations team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.distributed.as_of import join_as_of
from ledgermatch.distributed.skew import COLLECT_SALTS_EXPR, join_salted, with_salt
from ledgermatch.functions.expressions import (
    aggregate,
    array_literal,
    over_clause,
    union_all,
)
from ledgermatch.operators.reconciliation import Reconciliation
from ledgermatch.schema import EXCEPTION_SCHEMA, EXCEPTION_CLASSES
from ledgermatch.sources.workspace import materialize

_AGING_COLUMNS = ("severity", "exception_class", "aging_bucket")
_AGING_GROUPING_SETS = (
    _AGING_COLUMNS,
    _AGING_COLUMNS[:2],
    ["severity"],
    ["aging_bucket"],
    [],
)


def build_aging_report(exceptions: DataFrame) -> DataFrame:
    """Count exceptions by severity, class and age, with subtotals and grand total marked 'ALL'."""
    # Grouping sets return no rows for empty input, so add a placeholder to get a grand total.
    placeholder = exceptions.sparkSession.range(1)
    grouped = union_all(exceptions, placeholder).groupingSets(
        _AGING_GROUPING_SETS, *_AGING_COLUMNS
    )
    totals = grouped.agg(
        F.count("severity").alias("exception_rows"),
        (F.count("severity") - F.count("settlement_date")).alias("undated_rows"),
        F.min("settlement_date").alias("oldest_date"),
        (F.grouping_id() == 0b111).alias("is_grand_total"),
    )
    report = totals.filter("exception_rows > 0 OR is_grand_total").drop(
        "is_grand_total"
    )
    return report.fillna("ALL", _AGING_COLUMNS)


def get_exceptions_at_risk(result: Reconciliation) -> DataFrame:
    """Return the exceptions with `currency` and `at_risk_minor`; `result` must include `currency`.

    Both values come from the exception's switch record, or from its bank record if it has none.
    For an amount mismatch, only the difference is at risk.
    """
    switch_or_bank = "if(switch_record_id IS NULL, bank_{0}, switch_{0})".format
    difference_expr = "switch_amount_minor - bank_amount_minor"
    monetary_columns = [
        "switch_currency",
        "bank_currency",
        "switch_amount_minor",
        "bank_amount_minor",
    ]
    return result.exceptions(keep=monetary_columns).selectExpr(
        *EXCEPTION_SCHEMA,
        f"{switch_or_bank('currency')} AS currency",
        f"""abs(if(exception_class = 'AMOUNT_MISMATCH', {difference_expr}, {switch_or_bank("amount_minor")}))
            AS at_risk_minor""",
    )


def build_worklist(at_risk: DataFrame, length: int = 50) -> DataFrame:
    """Return the top `length` exceptions by amount at risk for each severity and currency."""
    tiebreakers = ("settlement_date", "switch_record_id", "bank_record_id")
    order_by = ", ".join(
        ["at_risk_minor DESC", *(f"{name} NULLS LAST" for name in tiebreakers)]
    )
    return (
        at_risk.filter("currency IS NOT NULL AND at_risk_minor IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() {over_clause(['severity', 'currency'], order_by)} AS place",
        )
        .filter(f"place <= {length:d}")
        .selectExpr(
            "severity",
            "currency",
            "bigint(place) AS priority",
            "exception_class",
            "switch_record_id",
            "bank_record_id",
            "settlement_date",
            "at_risk_minor",
        )
    )


def compute_exposure(at_risk: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute INR exposure per class and age, using the latest valid FX rate as of each date."""
    group_columns = ["exception_class", "aging_bucket"]
    daily_totals = aggregate(
        at_risk,
        [*group_columns, "currency", "settlement_date"],
        "count(*) AS items",
        "count(at_risk_minor) AS items_with_amount",
        "sum(cast(at_risk_minor AS decimal(28, 0))) AS at_risk",
    )
    valid_rates = fx_rates.filter(
        "inr_rate > 0 AND inr_rate < double('Infinity')"
    ).selectExpr(
        "currency",
        "rate_date AS settlement_date",
        "struct(quote_id, inr_rate) AS entry",
    )
    priced = join_as_of(
        daily_totals, valid_rates, "currency", "settlement_date"
    ).selectExpr("*", "if(currency = 'INR', 1D, entry.inr_rate) AS rate")
    return aggregate(
        priced,
        group_columns,
        "sum(items) AS exception_rows",
        "sum(items - if(rate IS NULL, 0, items_with_amount)) AS unpriced_rows",
        "coalesce(sum(at_risk * rate), 0D) AS exposure_inr_minor",
    )


def detect_spikes(
    exceptions: DataFrame, records: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Flag spikes in each class's daily count, using its median and median absolute deviation."""
    date_class_grid = (
        records.selectExpr("settlement_date")
        .distinct()
        .selectExpr(
            "*", f"explode({array_literal(EXCEPTION_CLASSES)}) AS exception_class"
        )
    )
    occurrences = exceptions.selectExpr(
        "settlement_date", "exception_class", "true AS is_raised"
    )
    daily_counts = aggregate(
        union_all(occurrences, date_class_grid),
        ["settlement_date", "exception_class"],
        "count(is_raised) AS exception_rows",
    )
    class_window = over_clause(["exception_class"])
    deviation_expr = "(exception_rows - usual_rows)"
    return (
        daily_counts.selectExpr(
            "*", f"sum(exception_rows) {class_window} AS class_rows"
        )
        .filter("class_rows > 0 AND settlement_date IS NOT NULL")
        .selectExpr(
            "* EXCEPT (class_rows)",
            f"median(exception_rows) {class_window} AS usual_rows",
        )
        .selectExpr(
            "*", f"median(abs({deviation_expr})) {class_window} AS usual_deviation"
        )
        .selectExpr("*", f"{deviation_expr} / greatest(usual_deviation, 1) AS score")
        .selectExpr("*", f"score > {threshold:f} AS is_spike")
    )


def classify_amount_mismatches(items: DataFrame, fee_terms: DataFrame) -> DataFrame:
    """Classify each amount mismatch as SIGN, MINOR_UNIT, ROUNDING, agreed FEE or UNEXPLAINED."""
    mismatches = items.filter("outcome = 'AMOUNT_MISMATCH'").selectExpr(
        "switch_record_id",
        "bank_record_id",
        "switch_counterparty AS counterparty",
        "switch_settlement_date AS settlement_date",
        "cast(switch_amount_minor AS decimal(19, 0)) AS sent",
        "cast(bank_amount_minor AS decimal(19, 0)) AS paid",
    )
    mismatches = with_salt(materialize(mismatches), "switch_record_id")
    fee_history = fee_terms.selectExpr(
        "counterparty",
        "valid_from AS settlement_date",
        """struct(term_id, coalesce(fee_bps, 0) AS bps, coalesce(fixed_fee_minor, 0) AS fixed)
            AS entry""",
    )
    join_keys = ("counterparty", "settlement_date")
    effective_terms = join_as_of(
        aggregate(mismatches, join_keys, COLLECT_SALTS_EXPR), fee_history, *join_keys
    )
    fee_expr = "bigint(floor(abs(sent) * entry.bps * 0.0001)) + entry.fixed"
    return join_salted(mismatches, effective_terms, join_keys).selectExpr(
        "switch_record_id",
        "bank_record_id",
        "bigint(sent - paid) AS difference_minor",
        "entry.term_id",
        f"{fee_expr} AS expected_fee_minor",
        f"""CASE
            WHEN sent + paid = 0 THEN 'SIGN'
            WHEN sent = 100 * paid OR paid = 100 * sent THEN 'MINOR_UNIT'
            WHEN abs(sent - paid) = 1 THEN 'ROUNDING'
            WHEN sent - paid = {fee_expr} THEN 'FEE'
            ELSE 'UNEXPLAINED' END AS cause""",
    )
