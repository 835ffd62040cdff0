import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygate.session import build_local_session
from tallygate.sources.tables import SCHEMAS
from tallygate.storage import SharedPath
from tests.odd_tables import generate_edge_case_tables
from tests.support import make_arrow_table


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_local_session(
        8, {"spark.driver.memory": "6g", "spark.sql.shuffle.partitions": "4"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))


@pytest.fixture
def settings(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def write_tables(tmp_path_factory):
    """Return a function that writes raw tables to a temp directory. Omitted tables are empty."""

    def write(rows_by_table: dict[str, list[tuple]]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for table_name in SCHEMAS:
            arrow_table = make_arrow_table(
                table_name, rows_by_table.get(table_name, [])
            )
            pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
        return str(data_dir)

    return write


@pytest.fixture(scope="session")
def odd_data(write_tables) -> str:
    return write_tables(generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def publishable_odd_data(write_tables) -> str:
    return write_tables(generate_edge_case_tables(seed=2, passes_gates=True))


@pytest.fixture(scope="session")
def no_data(write_tables) -> str:
    return write_tables({})
