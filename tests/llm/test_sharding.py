"""Test consistent hashing: exact balance, clockwise overflow and limited key reassignment."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from ledgermatch.llm import queries
from ledgermatch.llm.queries_sql import DOCUMENT_SIZES
from ledgermatch.llm.sharding import HashRing, assign_shards
from tests.llm.support import documents, edge_case_documents, edge_case_rows
from tests.support import assert_equals_sql, collect_dicts, tuples


def validate_slots_and_count(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_assigns_each_key_to_first_clockwise_shard_with_capacity(spark, slack):
    ring = HashRing(7, virtual_nodes=8, slack=slack)
    keys_df = spark.range(5000).selectExpr("id AS doc_id", "xxhash64(id) AS hashed")
    rows = collect_dicts(assign_shards(keys_df, ring))
    nodes = ring.nodes(spark)
    loads = validate_slots_and_count(rows)
    capacities = ring.capacities(5000)
    assert len(rows) == 5000 and any(row["hops"] for row in rows)
    assert all(load <= capacities[shard] for shard, load in loads.items())
    for row in rows:
        start_index = bisect_left(nodes, (row["hashed"],))
        *skipped_shards, final_shard = (
            nodes[(start_index + hop) % len(nodes)].shard
            for hop in range(row["hops"] + 1)
        )
        assert final_shard == row["shard"]
        assert all(loads[shard] == capacities[shard] for shard in skipped_shards)


def test_adding_shard_moves_few_keys_and_repartitioning_moves_none(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    baseline, repartitioned, resharded = (
        tuples(assign_shards(df, HashRing(num_shards)), "doc_id", "shard")
        for df, num_shards in (
            (keys_df, 24),
            (keys_df.repartition(3), 24),
            (keys_df, 25),
        )
    )
    assert baseline == repartitioned
    assert 1 / 25 <= len(resharded - baseline) / 20_000 < 0.08


def test_skewed_key_overflows_to_other_shards(spark):
    keys_df = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    rows = collect_dicts(assign_shards(keys_df, HashRing(24)))
    assert set(validate_slots_and_count(rows).values()) == {125}


def test_preserves_edge_case_rows_and_columns(spark):
    docs_df = edge_case_documents(spark)
    sharded_df = assign_shards(docs_df.selectExpr("*", "'own' AS shard"), HashRing(4))
    rows = collect_dicts(sharded_df)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot", "hops"]
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        edge_case_rows()
    )
    assert sorted(validate_slots_and_count(rows).values()) == [3, 4, 4, 4]
    assert assign_shards(documents(spark, []), HashRing(4)).isEmpty()


def test_balances_sample_documents_without_python_udfs(spark, small_book):
    sharded_df = queries.document_shards(spark, small_book)
    assert set(validate_slots_and_count(collect_dicts(sharded_df)).values()) == {8, 9}
    assert_equals_sql(sharded_df.select("doc_id", "size"), DOCUMENT_SIZES, small_book)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
