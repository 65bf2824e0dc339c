"""Tests comparing skew-resistant joins, ordering and graph algorithms with naive equivalents."""

from random import Random

import pytest

from ledgermatch.distributed import selection, skew
from ledgermatch.distributed.components import connected_components
from ledgermatch.distributed.ordered import RunningAggregate, with_running_aggregates
from ledgermatch.functions.expressions import join_null_safe, literal
from ledgermatch.session import default_settings
from tests.support import SHUFFLE_JOIN_CONF, make_df, tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a tenth of the rest have a null key."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(id % 97) END AS key",
        "if(id % 7 = 0, NULL, id * 31 % 101) AS value",
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_GRIDS", 5)
    monkeypatch.setattr(skew, "CENSUS_STRIDE", 2)


def test_group_totals_match_window_sum(skewed):
    totals_df = skew.with_group_totals(
        skewed, ["key"], "sum(value) AS total", identity="id"
    )
    assert tuples(totals_df) == tuples(
        skewed, "*", "sum(value) OVER (PARTITION BY key)"
    )


def test_tiled_join_matches_null_safe_join(skewed, small_tiles):
    right_df = skewed.filter("id < 150").selectExpr("key", "id AS other_id")
    joined_df = skew.tiled_join(skewed, right_df, ["key"])
    assert tuples(joined_df) == tuples(join_null_safe(skewed, right_df, ["key"]))


def test_splits_all_hot_keys_when_too_many_to_broadcast(spark, small_tiles):
    df = spark.range(20_000).selectExpr("id", "id % 50 AS key")
    with default_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew.tiled_join(df, spark.range(50).toDF("key"), ["key"])
        key_partition_counts = tuples(joined_df, "key", "spark_partition_id()")
    assert (
        key_partition_counts.total() == 20_000
        and max(key_partition_counts.values()) < 250
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "limit", [0, skew.MAX_BROADCAST_BYTES], ids=["tiled", "broadcast"]
)
def test_tiled_and_broadcast_lookups_match_null_safe_join(
    spark, skewed, small_tiles, monkeypatch, how, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    rows = [
        {"key": key, "note": f"about {key}"} for key in ("hot", "5", "absent", None)
    ]
    lookup_df = make_df(spark, rows, {"key": "string", "note": "string"})
    joined_df = skew.join_lookup(skewed, lookup_df, ["key"], how)
    assert tuples(joined_df) == tuples(join_null_safe(skewed, lookup_df, ["key"], how))


def test_running_aggregates_match_window_functions(skewed):
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        RunningAggregate("total", "sum", "value"),
        RunningAggregate("peak", "max", "value"),
        RunningAggregate("next_low", "min", "value", ahead=True),
    )
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN {})".format
    preceding_window = window("UNBOUNDED PRECEDING AND 1 PRECEDING")
    assert tuples(result_df) == tuples(
        skewed,
        "*",
        f"coalesce(sum(value) {preceding_window}, 0) AS total",
        f"max(value) {preceding_window} AS peak",
        f"min(value) {window('1 FOLLOWING AND UNBOUNDED FOLLOWING')} AS next_low",
    )


@pytest.mark.parametrize("final_rows", [0, selection.FINAL_BUCKET_ROWS])
def test_nth_smallest_matches_full_sort(spark, monkeypatch, final_rows):
    monkeypatch.setattr(selection, "FINAL_BUCKET_ROWS", final_rows)
    rng = Random(3)
    series = {
        1: [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(498))],
        2: [rng.randrange(-3, 4) for _ in range(500)],
    }
    rows = [
        {"series": key, "value": value}
        for key, values in series.items()
        for value in values
    ]
    target_ranks = [(key, rank) for key in series for rank in (1, 2, 250, 500)]
    actual = selection.nth_smallest(
        make_df(spark, rows, dict.fromkeys(rows[0], "bigint")), target_ranks
    )
    assert actual == {
        (key, rank): sorted(series[key])[rank - 1] for key, rank in target_ranks
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(4).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (7, 7),
        (2, 1),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges * 2], {"a": "bigint", "b": "bigint"}
    )
    assert sorted(tuples(connected_components(edges_df)).elements()) == [
        (1, 1),
        (2, 1),
        *((node, 100) for node in range(100, 160)),
        *((node, 500) for node in [*range(500, 800), 999]),
    ]


def test_string_literals_escape_quotes_and_backslashes(spark):
    texts = ["O'NEIL", "\\", "\\'", "a\nb", ""]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
