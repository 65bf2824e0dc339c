"""Greedy matching that SQL cannot express, as an Arrow-batched function over bounded-size inputs.

The module is pickled by value, so executors do not need this package installed.
"""

import sys
from collections import defaultdict, deque

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_runs(runs: list[dict]) -> tuple[list[dict], list[dict]]:
    """Match switch records, in id order, to the lowest-id unmatched bank record on an adjacent day.

    A run is `size` records with the same side and day whose ids are consecutive within the chain;
    `runs` must be in id order. Matching stops early when it exhausts a run marked `has_more`,
    because the next run is not in the input. Returns the matched ranges and, if it stopped early,
    a resume cursor for each day.
    """
    switch_queue = deque(run for run in runs if run["side"] == "SWITCH")
    bank_queues = defaultdict(deque)
    for run in runs:
        if run["side"] == "BANK":
            bank_queues[run["day"]].append(run)
    current_run_by_day = {run["day"]: run for run in reversed(runs)}

    def consume(queue: deque, num_records: int) -> bool:
        run = current_run_by_day[queue[0]["day"]] = queue[0]
        run["place"] += num_records
        run["size"] -= num_records
        return run["size"] == 0 and queue.popleft()["has_more"]

    matched_ranges, needs_more_runs = [], False
    while switch_queue and not needs_more_runs:
        switch_run = switch_queue[0]
        candidates = [
            bank_queues[day]
            for day in (switch_run["day"] - 1, switch_run["day"] + 1)
            if bank_queues[day]
        ]
        if not candidates:
            needs_more_runs = consume(switch_queue, switch_run["size"])
            continue
        bank_queue = min(candidates, key=lambda queue: queue[0]["position"])
        size = min(switch_run["size"], bank_queue[0]["size"])
        matched_ranges.append(
            {
                "switch_day": switch_run["day"],
                "switch_place": switch_run["place"],
                "bank_day": bank_queue[0]["day"],
                "bank_place": bank_queue[0]["place"],
                "size": size,
            }
        )
        needs_more_runs = any([consume(switch_queue, size), consume(bank_queue, size)])
    cursors = [
        {
            "day": day,
            "next_run": run["run_no"] + (run["size"] == 0),
            "next_place": run["place"],
        }
        for day, run in current_run_by_day.items()
    ]
    return matched_ranges, cursors if needs_more_runs else []


def serve_chains(chains: pd.Series) -> pd.DataFrame:
    """Apply `match_runs` to each chain in a batch."""
    results = [match_runs([dict(run) for run in runs]) for runs in chains]
    return pd.DataFrame(results, columns=["stretches", "cursors"])
