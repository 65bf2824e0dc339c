"""Greedy one-to-one matching of candidates: closest date first, then lowest ids.

The result is equivalent to processing all candidate pairs in order, without enumerating them.
Records are ranked by id within each cell and side. Same-day records are paired by rank, which
leaves surplus records on one side only. Adjacent days with surplus records on opposite sides form
a chain. In a chain of up to three days, every record is a candidate for every record on the other
side, so these are also paired by rank. Only in longer chains does one choice affect the next. Those
are resolved on run-length encoded records, and the resulting pair ranges are exploded and joined
back in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.distributed.ordered import with_row_number
from ledgermatch.distributed.skew import (
    COLLECT_SALTS_EXPR,
    join_salted,
    join_lookup,
    with_salt,
)
from ledgermatch.functions.expressions import aggregate, over_clause, union_all
from ledgermatch.functions.kernels import serve_chains
from ledgermatch.functions.rules import PAYEE_PREFIX_LENGTH
from ledgermatch.operators.fuzzy import (
    BLOCK_KEY,
    CELL_KEY,
    FuzzyRule,
    aggregate_cells,
    own_side_column,
    with_cell_key,
    with_candidate_counts,
)
from ledgermatch.sources.workspace import materialize, stage

RUNS_PER_ITERATION = 50_000
PAIRS_PER_CHUNK = 10_000

_CHAIN_KEY = (*BLOCK_KEY, "chain")
_ITERATION_RESULT_SCHEMA = """
    stretches array<struct<
        switch_day: int, switch_place: bigint, bank_day: int, bank_place: bigint, size: bigint>>,
    cursors array<struct<day: int, next_run: bigint, next_place: bigint>>"""


def pair_closest_first(
    residuals: DataFrame,
    prefix_length: int = PAYEE_PREFIX_LENGTH,
    runs_per_wave: int = RUNS_PER_ITERATION,
) -> DataFrame:
    """Greedily pair residuals at most a day apart; `contested` pairs had competing candidates."""
    ranked = materialize(
        _rank_candidate_records(residuals, FuzzyRule(1, prefix_length))
    )
    switch = ranked.where("side = 'SWITCH'").selectExpr(
        *BLOCK_KEY,
        "day AS switch_day",
        "place AS switch_place",
        "record_id AS switch_record_id",
        "NOT switch_is_matched AS contested",
        "place <= same_day_pairs AS is_same_day",
    )
    bank = ranked.where("side = 'BANK'").selectExpr(
        *BLOCK_KEY,
        "day AS bank_day",
        "place AS bank_place",
        "record_id AS bank_record_id",
    )
    surplus = ranked.where("chain IS NOT NULL AND place > same_day_pairs")
    surplus = with_row_number(surplus, [*_CHAIN_KEY, "side"], ["record_id"], "position")
    cross_day_pairs = union_all(
        _pair_by_rank(surplus.where("is_short_chain")),
        _explode_pair_ranges(
            _pair_chains(
                _build_runs(surplus.where("NOT is_short_chain")), runs_per_wave
            )
        ),
    )
    return (
        switch.join(cross_day_pairs, [*BLOCK_KEY, "switch_day", "switch_place"], "left")
        .selectExpr(
            "* EXCEPT (bank_day, bank_place)",
            "if(is_same_day, switch_day, bank_day) AS bank_day",
            "if(is_same_day, switch_place, bank_place) AS bank_place",
        )
        .where("bank_place IS NOT NULL")
        .join(bank, [*BLOCK_KEY, "bank_day", "bank_place"])
        .selectExpr(
            "switch_record_id",
            "bank_record_id",
            "bigint(abs(bank_day - switch_day)) AS date_distance",
            "contested",
        )
    )


def _rank_candidate_records(residuals: DataFrame, rule: FuzzyRule) -> DataFrame:
    """Return residuals that have a candidate, with rank per cell and side (`place`) and `chain`."""
    salted_rows = with_salt(with_cell_key(residuals, rule), "record_id")
    block_window = over_clause(BLOCK_KEY, "day")

    def chain_link_expr(window_fn: str, day_offset: int) -> str:
        return (
            f"({window_fn}(day) {block_window} = day + {day_offset}"
            f" AND {window_fn}(spare) {block_window} * spare < 0) IS TRUE"
        )

    cells = (
        with_candidate_counts(
            aggregate_cells(salted_rows, COLLECT_SALTS_EXPR), rule.max_days
        )
        .selectExpr("*", "sign(switch_rows - bank_rows) AS spare")
        .selectExpr(
            "*",
            f"{chain_link_expr('lag', -1)} AS follows",
            f"{chain_link_expr('lead', 1)} AS precedes",
        )
        .selectExpr(
            "*",
            "least(switch_rows, bank_rows) AS same_day_pairs",
            f"if(follows OR precedes, max(if(follows, NULL, day)) {block_window}, NULL) AS chain",
        )
        .selectExpr("*", f"count(*) {over_clause(_CHAIN_KEY)} <= 3 AS is_short_chain")
    )
    candidate_records = (
        join_salted(salted_rows, cells, CELL_KEY)
        .where(f"{own_side_column('candidates')} > 0")
        .select(
            *CELL_KEY,
            "side",
            "record_id",
            "switch_is_matched",
            "same_day_pairs",
            "chain",
            "is_short_chain",
        )
    )
    return with_row_number(
        candidate_records, [*CELL_KEY, "side"], ["record_id"], "place"
    )


def _pair_by_rank(surplus: DataFrame) -> DataFrame:
    """Pair surplus switch and bank records that have the same `position` within a chain."""
    switch, bank = (
        surplus.where(f"side = '{side.upper()}'").selectExpr(
            *_CHAIN_KEY, "position", f"day AS {side}_day", f"place AS {side}_place"
        )
        for side in ("switch", "bank")
    )
    return switch.join(bank, [*_CHAIN_KEY, "position"]).drop("chain", "position")


def _build_runs(surplus: DataFrame) -> DataFrame:
    """Run-length encode surplus records into same-day runs, in id order per chain and side."""
    return aggregate(
        surplus,
        [*_CHAIN_KEY, "side", "day", "position - place AS run"],
        "min(position) AS position",
        "min(place) AS place",
        "count(*) AS size",
    ).drop("run")


def _pair_chains(runs: DataFrame, runs_per_wave: int) -> DataFrame:
    """Pair each chain's runs and return the ranges of pairs that are one day apart.

    A task processes at most `runs_per_wave` runs per day of a chain. Anything it cannot resolve is
    deferred to the next iteration, so the limit bounds memory without changing the result.
    """
    runs = stage(runs)
    if runs.count() < runs_per_wave:
        # All runs fit in the first iteration, so they do not need distinct run numbers.
        runs = runs.selectExpr("*", "1L AS run_no")
    else:
        runs = stage(with_row_number(runs, CELL_KEY, ["place"], "run_no"))
    results = [
        _run_pairing_iteration(
            runs.selectExpr("*", "1 AS next_run", "0 AS next_place"), runs_per_wave
        )
    ]
    while not (
        cursors := results[-1].selectExpr(*BLOCK_KEY, "inline(served.cursors)")
    ).isEmpty():
        # Runs are stored sorted, so the scan can skip data outside the cursors' range.
        min_run, max_run = cursors.selectExpr("min(next_run)", "max(next_run)").first()
        pending_runs = runs.where(
            f"run_no >= {min_run} AND run_no < {max_run + runs_per_wave}"
        )
        results.append(
            _run_pairing_iteration(
                join_lookup(pending_runs, cursors, CELL_KEY), runs_per_wave
            )
        )
    return union_all(
        *(
            result.selectExpr(*BLOCK_KEY, "inline(served.stretches)")
            for result in results
        )
    )


def _run_pairing_iteration(runs: DataFrame, runs_per_wave: int) -> DataFrame:
    """Pair as much of each chain as possible, resuming at each day's `next_run` and `next_place`."""
    last_run_expr = f"next_run + {runs_per_wave - 1:d}"
    remaining_run_expr = f"""struct(position, side, day, run_no,
        greatest(place, next_place) AS place,
        size - greatest(next_place - place, 0) AS size,
        run_no = {last_run_expr} AS has_more)"""
    current_runs = runs.where(f"run_no BETWEEN next_run AND {last_run_expr}")
    chains = aggregate(
        current_runs,
        _CHAIN_KEY,
        f"sort_array(collect_list({remaining_run_expr})) AS runs",
    )
    pairing_udf = F.pandas_udf(serve_chains, _ITERATION_RESULT_SCHEMA)
    return materialize(chains.select(*BLOCK_KEY, pairing_udf("runs").alias("served")))


def _explode_pair_ranges(pair_ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per pair, splitting long ranges into chunks across tasks."""
    num_partitions = int(
        pair_ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        pair_ranges.selectExpr(
            "*", f"explode(sequence(0L, size - 1, {PAIRS_PER_CHUNK})) AS start"
        )
        .repartition(num_partitions, *BLOCK_KEY, "switch_day", "switch_place", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {PAIRS_PER_CHUNK}, size) - 1)) AS step",
        )
        .selectExpr(
            *BLOCK_KEY,
            "switch_day",
            "switch_place + step AS switch_place",
            "bank_day",
            "bank_place + step AS bank_place",
        )
    )
