"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import create_arrow_table
from troyline.session import create_session
from troyline.sources.store import Store
from troyline.sources.tables import SCHEMAS

# Offset added to ids in the regular tables to avoid collisions with the edge-case rows.
MIN_REGULAR_ID = 1_000_000


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "root"))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def tables(tmp_path_factory, data_folder):
    """Return a directory where each input table has one file of regular rows and one of edge-case rows."""
    sf_dir = tmp_path_factory.mktemp("tables")
    for name, rows in awkward.generate_tables(seed=1).items():
        regular = pq.read_table(data_folder / "sf0.01" / f"{name}.parquet")
        for index, column in enumerate(regular.column_names):
            if column.endswith("_id") and column != "batch_id":
                regular = regular.set_column(
                    index, column, pc.add(regular[column], MIN_REGULAR_ID)
                )
        table_dir = sf_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(regular, table_dir / "regular.parquet")
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), table_dir / "awkward.parquet"
        )
    return str(sf_dir)
