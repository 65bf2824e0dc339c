"""Detect netted settlements: single bank payouts that settle several payments to one payee."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from ledgermatch.distributed.ordered import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from ledgermatch.distributed.skew import (
    COLLECT_SALTS_EXPR,
    join_salted,
    join_lookup,
    tiled_join,
    with_group_totals,
    with_salt,
)
from ledgermatch.functions.expressions import aggregate, over_clause, union_all
from ledgermatch.operators.fuzzy import HAS_CELL_KEY, with_cell_key
from ledgermatch.sources.workspace import stage

_ACCOUNT_KEY = ("payee", "currency")
_ACCOUNT_DAY_KEY = (*_ACCOUNT_KEY, "day")
_PAYMENT_GROUP_KEY = (*_ACCOUNT_DAY_KEY, "amount_minor")
_PAYOUT_GROUP_KEY = (*_ACCOUNT_KEY, "payout_day", "payout_minor")


def _filter_nettable(residuals: DataFrame) -> DataFrame:
    return with_cell_key(residuals).filter(
        f"status = 'SETTLED' AND currency IS NOT NULL AND {HAS_CELL_KEY}"
    )


def find_netted_settlements(residuals: DataFrame) -> DataFrame:
    """Return payments whose daily total per payee equals the amount of exactly one bank row."""
    rows = _filter_nettable(residuals)
    payments = with_salt(rows.filter("side = 'SWITCH'"), "record_id")
    daily_totals = aggregate(
        payments,
        _ACCOUNT_DAY_KEY,
        "sum(amount_minor) AS net_amount_minor",
        "count(*) AS netted_rows",
        COLLECT_SALTS_EXPR,
    )
    payouts = aggregate(
        rows.filter("side = 'BANK'"),
        [*_ACCOUNT_DAY_KEY, "amount_minor AS net_amount_minor"],
        "min(record_id) AS bank_record_id",
        "count(*) AS payouts",
    )
    netted = daily_totals.filter("netted_rows > 1").join(
        payouts.filter("payouts = 1"), [*_ACCOUNT_DAY_KEY, "net_amount_minor"]
    )
    return join_salted(payments, netted, _ACCOUNT_DAY_KEY).selectExpr(
        "record_id AS switch_record_id",
        "bank_record_id",
        "amount_minor",
        "net_amount_minor",
        "netted_rows",
    )


def find_partial_netting(unmatched: DataFrame, max_days: int = 2) -> DataFrame:
    """Explain unmatched payouts as sums of two or more unmatched payments, each used once.

    A payout's candidates are the payments with the same payee and currency, from `max_days` before
    the payout through the payout day. With many payments, some subset matches any amount by chance,
    so only the batching patterns that banks use count as evidence. The same exhaustive search runs
    regardless of the number of candidates. The result has one row per payout and linked payment,
    or one row with no payment for an unexplained payout. `finding` is one of:

    - WHOLE_DAY, BEFORE_CUT_OFF, AFTER_CUT_OFF: the payout is the sum of all of one day's payments,
      of those up to a cut-off time, or of those from a cut-off time onwards.
    - HELD_BACK: the payout is the sum of all but one of a day's payments.
    - BETWEEN_CUT_OFFS: consecutive payments sum to it once the day's other batches are removed.
    - TWO_PAYMENTS: two candidates that belong to no batch sum to it. `rival_sums` counts the other
      available pairs of (amount, day) that would also match.
    - UNEXPLAINED: none of the above applies to the remaining unlinked payments.
    """
    rows = _filter_nettable(unmatched).filter("amount_minor <> 0")
    rows = stage(
        rows.selectExpr(
            "side", "record_id", "amount_minor", "txn_time", *_ACCOUNT_DAY_KEY
        )
    )
    running_counts = RunningAggregate("earlier", "sum", "1"), RunningAggregate(
        "later", "sum", "1", ahead=True
    )
    rows = stage(
        with_running_aggregates(
            rows,
            [*_ACCOUNT_DAY_KEY, "side"],
            ["txn_time", "record_id"],
            *running_counts,
        )
    )
    batch_links = union_all(*_search_until_converged(_find_batch_links, rows, max_days))
    pair_links = _search_until_converged(
        _find_pair_links, _exclude_linked_rows(rows, batch_links), max_days
    )

    payouts = _select_payouts(rows).select("bank_record_id", "payout_minor")
    links = union_all(_classify_batches(batch_links), *pair_links).select(
        *payouts.columns,
        "finding",
        "netted_rows",
        "rival_sums",
        "switch_record_id",
        "amount_minor",
    )
    unexplained = payouts.join(
        links.select("bank_record_id").distinct(), "bank_record_id", "anti"
    )
    defaults = {"finding": "UNEXPLAINED", "netted_rows": 0, "rival_sums": 0}
    return union_all(links, unexplained).fillna(defaults)


def _search_until_converged(
    search_fn: Callable, rows: DataFrame, max_days: int
) -> Iterator[DataFrame]:
    """Yield each iteration's links, searching again on unlinked rows of accounts with new links."""
    while True:
        yield (links := stage(search_fn(rows, max_days)))
        if links.isEmpty():
            return
        rows = _exclude_linked_rows(
            join_lookup(rows, links.select(*_ACCOUNT_KEY).distinct(), _ACCOUNT_KEY),
            links,
        )


def _exclude_linked_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    linked_keys = links.selectExpr(
        "stack(2, 'SWITCH', switch_record_id, 'BANK', bank_record_id) AS (side, record_id)"
    )
    return stage(rows.join(linked_keys.distinct(), ["side", "record_id"], "left_anti"))


def _select_payouts(rows: DataFrame) -> DataFrame:
    return rows.filter("side = 'BANK'").selectExpr(
        *_ACCOUNT_KEY,
        "day AS payout_day",
        "amount_minor AS payout_minor",
        "record_id AS bank_record_id",
    )


def _rank_payouts(rows: DataFrame) -> DataFrame:
    """Return payouts with `turn`, their 1-based allocation order among identical payouts."""
    return with_row_number(
        _select_payouts(rows), _PAYOUT_GROUP_KEY, ["bank_record_id"], "turn"
    )


def _find_batch_links(rows: DataFrame, max_days: int) -> DataFrame:
    """Join payouts to the prefix, suffix and leave-one-out sums of each day's unlinked payments.

    Each day matches one payout amount per call. If that amount is paid out several times, the day
    is split into equal-sized batches, assigned to payouts in order for as long as their sums match.
    """
    payments = with_running_aggregates(
        rows.filter("side = 'SWITCH'"),
        _ACCOUNT_DAY_KEY,
        ["earlier"],
        RunningAggregate("rows_before", "sum", "1"),
        RunningAggregate("sum_before", "sum", "amount_minor"),
        RunningAggregate("rows_after", "sum", "1", ahead=True),
        RunningAggregate("sum_after", "sum", "amount_minor", ahead=True),
    )
    payments = with_salt(stage(payments), "record_id")
    batches = payments.selectExpr(
        *_ACCOUNT_DAY_KEY,
        """stack(3,
            'FIRST', sum_before + amount_minor, rows_before + 1, -1L,
            'LAST', sum_after + amount_minor, rows_after + 1, -1L,
            'WITHOUT', sum_before + sum_after, rows_before + rows_after, rows_before
        ) AS (kind, payout_minor, netted_rows, held_back)""",
    ).filter("netted_rows > 1")
    target_sums = _select_payouts(rows).selectExpr(
        *_PAYOUT_GROUP_KEY,
        f"explode(sequence(payout_day - {max_days:d}, payout_day)) AS day",
    )
    join_key = [*_ACCOUNT_DAY_KEY, "payout_minor"]
    candidates = aggregate(
        batches, join_key, "min(struct(kind, netted_rows, held_back)) AS batch"
    )
    candidates = candidates.join(target_sums.distinct(), join_key).selectExpr(
        *join_key, "payout_day", "batch.*"
    )
    for partition_key in (_PAYOUT_GROUP_KEY, _ACCOUNT_DAY_KEY):
        rank_expr = f"row_number() {over_clause(partition_key, 'payout_day - day, netted_rows DESC, payout_minor')}"
        candidates = (
            candidates.selectExpr("*", f"{rank_expr} AS choice")
            .filter("choice = 1")
            .drop("choice")
        )

    matched_days = aggregate(payments, _ACCOUNT_DAY_KEY, COLLECT_SALTS_EXPR).join(
        candidates, list(_ACCOUNT_DAY_KEY)
    )
    prior_total_expr = "decode(kind, 'FIRST', {0}_before, 'LAST', {0}_after, 0)".format
    batch_payments = join_salted(payments, matched_days, _ACCOUNT_DAY_KEY).filter(
        "rows_before <> held_back"
    )
    batch_payments = batch_payments.selectExpr(
        "*",
        f"{prior_total_expr('rows')} DIV netted_rows + 1 AS turn",
        f"""({prior_total_expr("rows")} + 1) % netted_rows = 0
            AND {prior_total_expr("sum")} + amount_minor <> payout_minor * cast(turn AS decimal(19))
            AS misses""",
    )
    batch_count_expr = """least(min(if(misses, turn - 1, NULL)),
        min((rows_before + rows_after + 1) DIV netted_rows)) AS turns"""
    allocated = with_group_totals(
        stage(batch_payments), _ACCOUNT_DAY_KEY, batch_count_expr, identity="record_id"
    )
    allocated = allocated.filter("turn <= turns").withColumnRenamed(
        "record_id", "switch_record_id"
    )
    return join_lookup(allocated, _rank_payouts(rows), [*_PAYOUT_GROUP_KEY, "turn"])


def _classify_batches(batch_links: DataFrame) -> DataFrame:
    """Add each batch's `finding`, based on its position among all of that day's payments."""
    finding_expr = """CASE
        WHEN max(earlier) - min(earlier) >= count(*) THEN 'HELD_BACK'
        WHEN min(earlier) + min(later) = 0 THEN 'WHOLE_DAY'
        WHEN min(earlier) = 0 THEN 'BEFORE_CUT_OFF'
        WHEN min(later) = 0 THEN 'AFTER_CUT_OFF'
        ELSE 'BETWEEN_CUT_OFFS' END AS finding"""
    return with_group_totals(
        batch_links, ["bank_record_id"], finding_expr, identity="switch_record_id"
    )


def _find_pair_links(rows: DataFrame, max_days: int) -> DataFrame:
    """Link payouts to two payments each by searching distinct amounts, then assigning rows by rank.

    Identical payouts are distributed across the matching sums. Each requests its two amounts, which
    are allocated in one consistent order. A payout that gets only one is left to the next iteration.
    """
    payments = rows.filter("side = 'SWITCH'")
    ranked_payouts = _rank_payouts(rows)
    payment_counts = stage(aggregate(payments, _PAYMENT_GROUP_KEY, "count(*) AS held"))
    sums = _find_two_amount_sums(
        aggregate(ranked_payouts, _PAYOUT_GROUP_KEY, "count(*) AS copies"),
        payment_counts,
        max_days,
    )
    hash_expr = "xxhash64(payout_day, payout_minor, legs)"
    buckets = aggregate(
        sums,
        [*_PAYOUT_GROUP_KEY, "copies", f"pmod({hash_expr}, copies) AS lot"],
        f"min_by(struct(legs, times), {hash_expr}) AS drawn",
        "count(*) AS sums",
    )
    buckets = with_running_aggregates(
        stage(buckets),
        _PAYOUT_GROUP_KEY,
        ["lot"],
        RunningAggregate("served", "sum", "drawn.times"),
        RunningAggregate("sums_before", "sum", "sums"),
        RunningAggregate("sums_after", "sum", "sums", ahead=True),
    )
    assignments = buckets.filter("served < copies").selectExpr(
        *_PAYOUT_GROUP_KEY,
        "sums_before + sums + sums_after - 1 AS rival_sums",
        "drawn.legs",
        "explode(sequence(served + 1, least(served + drawn.times, copies))) AS turn",
    )
    payout_legs = assignments.join(
        ranked_payouts, [*_PAYOUT_GROUP_KEY, "turn"]
    ).selectExpr("* EXCEPT (legs)", "inline(legs)")
    payout_legs = with_row_number(
        stage(payout_legs), _PAYMENT_GROUP_KEY, ["bank_record_id", "leg"], "place"
    )
    ranked_payments = with_row_number(
        payments, _PAYMENT_GROUP_KEY, ["earlier"], "place"
    )
    return (
        payout_legs.join(ranked_payments, [*_PAYMENT_GROUP_KEY, "place"])
        .selectExpr(
            "*",
            "record_id AS switch_record_id",
            "'TWO_PAYMENTS' AS finding",
            f"count(*) {over_clause(['bank_record_id'])} AS netted_rows",
        )
        .filter("netted_rows = 2")
    )


def _find_two_amount_sums(
    payouts: DataFrame, payment_counts: DataFrame, max_days: int
) -> DataFrame:
    """Find each amount pair (`legs`) that sums to a payout and how many `times` it can be used."""
    candidates = payment_counts.selectExpr(
        "*", f"explode(sequence(day, day + {max_days:d})) AS payout_day"
    )
    smaller_legs = tiled_join(
        payouts, candidates, [*_ACCOUNT_KEY, "payout_day"]
    ).selectExpr("*", "payout_minor - amount_minor AS other_amount")
    larger_legs = candidates.selectExpr(
        *_ACCOUNT_KEY,
        "payout_day",
        "amount_minor AS other_amount",
        "day AS other_day",
        "held AS others",
    )
    sums = join_lookup(
        smaller_legs.filter("amount_minor <= other_amount"),
        larger_legs,
        [*_ACCOUNT_KEY, "payout_day", "other_amount"],
    )
    is_same_group_expr = "amount_minor = other_amount AND day = other_day"
    return (
        sums.filter("amount_minor < other_amount OR day <= other_day")
        .selectExpr(
            *payouts.columns,
            """array(
                struct(1 AS leg, day, amount_minor),
                struct(2 AS leg, other_day AS day, other_amount AS amount_minor)) AS legs""",
            f"if({is_same_group_expr}, held DIV 2, least(held, others)) AS times",
        )
        .filter("times > 0")
    )
