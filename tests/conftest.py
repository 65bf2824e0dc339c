import os

import pyarrow.parquet as pq
import pytest

from ledgermatch import build_session
from tests.odd_tables import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ledgermatch-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale_factor):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{data_dir}/{scale_factor}"


@pytest.fixture(scope="session")
def small_book():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def large_book():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_book(small_book, tmp_path_factory):
    """The small dataset plus edge-case rows covering key collisions, ties and nulls."""
    data_dir = str(tmp_path_factory.mktemp("odd-book"))
    write_edge_case_dataset(small_book, data_dir, seed=1)
    return data_dir


@pytest.fixture(scope="session")
def empty_book(odd_book, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-book")
    for name in os.listdir(odd_book):
        pq.write_table(
            pq.read_schema(f"{odd_book}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)
