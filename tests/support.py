"""Test helpers for comparing results and building small input tables."""

import math
import re
import threading
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyloom.plans.sky import Sky
from skyloom.schemas import SCHEMAS

ALPHABET = [
    {"greek_seq": 1, "abbr": "Arv", "name": "arva", "letter": "α"},
    {"greek_seq": 2, "abbr": "Bri", "name": "brisa", "letter": "β"},
    {"greek_seq": 12, "abbr": "Mo", "name": "mo", "letter": "μ"},
]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating paths or column lists."""
    truncation_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    with settings(df.sparkSession, dict.fromkeys(truncation_keys, "10000")):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession):
    """Yield a list that captures the physical plan of every write and checkpoint in the block."""
    plans, lock = [], threading.Lock()

    def with_plan_capture(method):
        def wrapper(self, *args, **kwargs):
            with lock:
                plans.append(
                    physical_plan(self if isinstance(self, DataFrame) else self._df)
                )
            return method(self, *args, **kwargs)

        return wrapper

    patch_targets = {"parquet": DataFrameWriter, "save": DataFrameWriter}
    with pytest.MonkeyPatch.context() as patch:
        for method_name, cls in (
            patch_targets | {"checkpoint": type(spark.range(0))}
        ).items():
            patch.setattr(
                cls, method_name, with_plan_capture(getattr(cls, method_name))
            )
        yield plans


def find_file_scans(plans: Iterable[str], pattern: str = "") -> list[str]:
    """Return the FileScan nodes in `plans` whose description matches `pattern`."""
    scans = re.findall("FileScan (?s:.*?)ReadSchema: .*", "\n".join(plans))
    return [scan for scan in scans if re.search(pattern, scan)]


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("set TimeZone = 'UTC'")
    for name in SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"create view {name} as select * from '{files}'")
    return connection


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls.

    `schema` is either a DDL string or a table name in `SCHEMAS`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_sky(spark: SparkSession, **tables: Iterable[Mapping | tuple]) -> Sky:
    """Build a Sky from `tables`. `greek_letters` defaults to `ALPHABET`, other tables to empty."""
    tables = {"greek_letters": ALPHABET, **tables}
    return Sky(load=lambda name: make_df(spark, name, tables.get(name, [])))


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the input tables to `data_dir` as Parquet, with the same defaults as `make_sky`."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables = {"greek_letters": ALPHABET, **tables}
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_fixed_width_line(**fields: tuple[int, str]) -> str:
    """Build a fixed-width line from (start, text) pairs, where start is 1-based."""
    line = ""
    for start, text in sorted(fields.values()):
        line = line.ljust(start - 1) + text
    return line


def read_records(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, in a deterministic order that tolerates floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(r.values() if isinstance(r, Mapping) else r) for r in result),
        key=sort_key,
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that rows match in any order, including duplicates, with floats within `tolerance`."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names, (
            actual.schema,
            expected.schema,
        )
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def unit_vectors(ra, dec) -> np.ndarray:
    ra, dec = np.radians(ra), np.radians(dec)
    return np.stack(
        [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)], axis=-1
    )


def pairwise_angles(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the angle in degrees between each vector in `u` and each vector in `v`."""
    sines = np.linalg.norm(np.cross(u[:, None], v[None]), axis=-1)
    return np.degrees(np.arctan2(sines, u @ v.T))


def reference_components(edges: Iterable[tuple]) -> list[set]:
    """Find connected components using breadth-first search."""
    neighbors = {}
    for a, b in edges:
        neighbors.setdefault(a, set()).add(b)
        neighbors.setdefault(b, set()).add(a)
    components, unvisited = [], set(neighbors)
    while unvisited:
        queue = [unvisited.pop()]
        for node in queue:
            queue.extend(neighbors[node] & unvisited)
            unvisited -= neighbors[node]
        components.append(set(queue))
    return components


def mst_edge_lengths(distances: np.ndarray) -> list[float]:
    """Return sorted minimum spanning tree edge lengths, using Kruskal's algorithm on all pairs."""
    component_ids = np.arange(len(distances))
    lengths = []
    for a, b in zip(*np.unravel_index(distances.argsort(axis=None), distances.shape)):
        if component_ids[a] != component_ids[b]:
            component_ids[component_ids == component_ids[a]] = component_ids[b]
            lengths.append(float(distances[a, b]))
    return lengths
