import os
from pathlib import Path

import pytest

from skyloom.session import build_session
from tests.awkward import generate_edge_case_tables, generate_corrupted_lines
from tests.plain_deliveries import load_reference_deliveries
from tests.support import read_records, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, data_dir, tmp_path_factory) -> str:
    """Directory of edge-case tables, including deliveries with randomly corrupted lines."""
    lines = generate_corrupted_lines(read_records(data_dir, "raw_lines"), seed=7)
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(7),
        raw_lines=lines
    )


@pytest.fixture(scope="session")
def delivered(awkward_dir):
    """Edge-case deliveries parsed by the pure-Python reference implementation."""
    return load_reference_deliveries(awkward_dir)
