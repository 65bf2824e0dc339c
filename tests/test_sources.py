"""Test ledger readers and the tables that jobs persist."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgermatch import normalize_ledger, scan_ledger
from ledgermatch.schema import LEDGER_SCHEMA
from ledgermatch.sources.files import exists
from ledgermatch.sources.tables import AppendTable, KeyedTable
from ledgermatch.sources.versions import FULL, VersionedFolder, load_table, save_table
from ledgermatch.sources.workspace import (
    short_lived_stages,
    stage,
    stage_split,
    new_work_folder,
)
from tests.support import make_df, make_record, tuples

STOCK_SCHEMA = {"item": "string", "units": "bigint"}


def make_stock_df(spark, *rows):
    return make_df(spark, [dict(zip(STOCK_SCHEMA, row)) for row in rows], STOCK_SCHEMA)


def test_normalize_drops_extra_columns_and_preserves_strings(spark):
    normalized_df = normalize_ledger(make_df(spark, [make_record("S-1", " ref ")]))
    assert normalized_df.dtypes == list(LEDGER_SCHEMA.items())
    assert normalized_df.first().utr == " ref "


@pytest.mark.parametrize(
    ("value", "rounded"),
    [
        ("1.7D", 2),
        ("2.5D", 2),
        ("3.5D", 4),
        ("2.5BD", 3),
        ("-2.5BD", -3),
        ("' 2.5'", 3),
        ("7S", 7),
    ],
)
def test_fractional_amounts_are_rounded(spark, value, rounded):
    amounts_df = spark.sql(f"SELECT {value} AS Amount_Minor")
    assert (
        normalize_ledger(amounts_df, {"amount_minor": "bigint"}).first()[0] == rounded
    )


@pytest.mark.parametrize("column", ["amount_minor", "txn_time"])
def test_malformed_value_raises_even_if_column_is_unused(spark, column):
    raw_df = make_df(
        spark,
        [{"record_id": "S-1", column: "soon"}],
        dict.fromkeys(LEDGER_SCHEMA, "string"),
    )
    with pytest.raises(PySparkException, match=f"cannot read {column}"):
        normalize_ledger(raw_df).select("record_id").collect()


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="currency"):
        normalize_ledger(make_df(spark, []).drop("currency"))


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        scan_ledger(spark, f"{tmp_path}/nowhere")


@pytest.mark.parametrize(
    ("condition", "chosen"), [("units > 1", 1), ("true", 3), ("false", 0)]
)
def test_stage_split_preserves_all_rows(spark, condition, chosen):
    df = make_stock_df(spark, ("a", 1), ("b", 2), ("c", None))
    selected, remaining = map(tuples, stage_split(df, condition))
    assert selected.total() == chosen
    assert selected + remaining == tuples(df)


def test_short_lived_stages_deletes_only_data_staged_in_its_scope(spark):
    df = make_stock_df(spark, ("a", 1))
    outer_df = stage(df)
    with short_lived_stages(spark):
        scoped_df = stage(df)
        assert tuples(scoped_df) == tuples(df)
    assert not any(exists(spark, path) for path in scoped_df.inputFiles())
    assert tuples(outer_df) == tuples(df)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_uncommitted_version_is_never_read(spark, tmp_path):
    save_table(make_stock_df(spark, ("a", 1)), str(tmp_path))
    with pytest.raises(InterruptedError), VersionedFolder(
        spark, str(tmp_path)
    ).publish() as version_dir:
        make_stock_df(spark, ("a", 2)).write.parquet(version_dir)
        raise InterruptedError
    assert tuples(load_table(spark, str(tmp_path))) == {("a", 1): 1}
    save_table(make_stock_df(spark, ("a", 3)), str(tmp_path))
    assert tuples(load_table(spark, str(tmp_path))) == {("a", 3): 1}


def test_append_table_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), STOCK_SCHEMA)
    assert table.read().isEmpty()
    for version in (1, 2, 2):
        table.append(version, make_stock_df(spark, ("a", version)))
    assert tuples(table.read()) == {("a", 1): 1, ("a", 2): 1}
    assert tuples(table.read(through=1)) == {("a", 1): 1}


def test_keyed_table_matches_dict_model_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["item"], max_deltas=2)
    batches = [
        {"a": 1, "b": 1, None: 1, "never stocked": 0},
        {"a": 2, "b": 0},
        {None: 3, "b": None},
        {"a": 0, "c": 4},
        {None: 0},
    ]
    states = [{}]
    for version, batch in enumerate(batches, start=1):
        table.merge(
            version, make_stock_df(spark, *batch.items()), remove_where="units = 0"
        )
        states.append(
            {item: units for item, units in (states[-1] | batch).items() if units != 0}
        )
    table.merge(2, make_stock_df(spark, ("a", 99)))
    assert table.versions.find(4).kind == FULL
    for version, state in enumerate(states):
        assert tuples(table.read(through=version)) == dict.fromkeys(state.items(), 1)


def test_batch_older_than_table_version_is_rejected(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"due": "date"})
    df = make_df(spark, [{"due": date(2025, 3, 1)}], table.types)
    table.append(5, df)
    with pytest.raises(ValueError, match="already at version 5"):
        table.append(4, df)


def test_read_part_returns_latest_version_of_each_selected_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["item"])
    batches = [
        {"a": 1, "b": 1, "c": 1, None: 1},
        {"a": 2, "b": 0, "c": 2},
        {None: 0, "b": None},
    ]
    for version, batch in enumerate(batches, start=1):
        table.merge(
            version, make_stock_df(spark, *batch.items()), remove_where="units = 0"
        )

    def filter_and_label(df):
        return df.filter("NOT item <=> 'c'").selectExpr("*", "upper(item) AS label")

    for version in range(4):
        assert tuples(table.read_part(filter_and_label, version)) == tuples(
            filter_and_label(table.read(version))
        )
