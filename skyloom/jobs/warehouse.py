"""Build, query, test and compare warehouse releases."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators.comparison import compute_bucket_checksums, diff_rows
from skyloom.plans.sky import Sky
from skyloom.quality import book, columns, models, pins
from skyloom.runtime import run_in_parallel, materialize, union_all
from skyloom.sources.store import Draft, Release, open_release
from skyloom.sources.tables import fingerprint_tables

SEED_TABLES = (
    "book_entries",
    "placements",
    "greek_letters",
    "constellations",
    "strokes",
    "stroke_points",
)
# Gold tables in dependency order. Tables in the same stage are written in parallel.
GOLD_STAGES = (("star_mart",), ("member_mart",), ("scene_mart", "stroke_point_mart"))
GOLD_TABLES = tuple(name for stage in GOLD_STAGES for name in stage)
LINKING_MODELS = ("resolved_names", "named_stars", "position_bridge")

INPUT_TABLES = (
    *columns.EXTRACTS,
    "book_entries",
    "figure_docs",
    "placements",
    "greek_letters",
)

_MEMBER_KEY = ("constellation", "member_type", "seq")

# A directory of input tables, or a `Sky` such as one from `jobs.deliveries.open_delivery`.
type Inputs = str | Sky
type DataTests = Mapping[str, Callable[[Sky], DataFrame]]


class Build:
    """An in-progress warehouse release. Each gold table reads from those written before it."""

    def __init__(self, sky: Sky, draft: Draft):
        self.sky = sky
        self._draft = draft

    @classmethod
    def start(cls, spark: SparkSession, inputs: Inputs, warehouse_dir: str) -> "Build":
        """Start a build, or resume an interrupted build of the same input directory."""
        input_fingerprint = (
            ""
            if isinstance(inputs, Sky)
            else fingerprint_tables(spark, inputs, INPUT_TABLES)
        )
        draft = open_release(spark, warehouse_dir).replacement(input_fingerprint)
        return cls(_resolve_sky(spark, inputs), draft)

    def write(self, *table_names: str) -> "Build":
        """Write the named tables. Seeds have no dependencies and run in parallel with gold."""
        seed_tasks = {
            name: partial(self._store, name)
            for name in table_names
            if name not in GOLD_TABLES
        }
        run_in_parallel(
            self._draft.spark,
            {"gold": partial(self._write_gold, table_names), **seed_tasks},
        )
        return self

    def publish(self) -> Release:
        return self._draft.publish()

    def _write_gold(self, table_names: Iterable[str]) -> None:
        for stage in GOLD_STAGES:
            tasks = {
                name: partial(self._store, name)
                for name in stage
                if name in table_names
            }
            if "star_mart" in tasks and self._is_pending("member_mart", table_names):
                # `member_mart` needs `star_mart` and the bridge, which can be built in parallel.
                tasks["position_bridge"] = lambda: materialize(self.sky.position_bridge)
            self.sky = self.sky.using(**run_in_parallel(self._draft.spark, tasks))

    def _is_pending(self, name: str, table_names: Iterable[str]) -> bool:
        return name in table_names and self._draft.recover(name) is None

    def _store(self, name: str) -> DataFrame:
        if (recovered_df := self._draft.recover(name)) is not None:
            return recovered_df
        df = self.sky[name]
        if name == "member_mart":
            # Sorted files let natural key lookups skip all but a page or two of each. A global
            # sort would run the last join twice and add another shuffle of the widest rows.
            df = df.sortWithinPartitions(*self.sky.scope, *_MEMBER_KEY)
        return self._draft.write(name, df)


def build_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    warehouse_dir: str,
    tables: Iterable[str] = (*SEED_TABLES, *GOLD_TABLES),
) -> Release:
    """Rebuild the warehouse from `inputs`, replacing the current release."""
    return Build.start(spark, inputs, warehouse_dir).write(*tables).publish()


def load_stored_sky(warehouse: Release, inputs: Inputs) -> Sky:
    """Return a `Sky` over the stored warehouse tables, reading extracts directly from `inputs`."""
    stored_tables = {name: warehouse.table(name) for name in warehouse.tables}
    return _resolve_sky(warehouse.spark, inputs).using(**stored_tables)


def register_views(sky: Sky) -> list[str]:
    """Register temp views for the models, gold tables and inputs (as `staged_<name>`)."""
    views = {f"staged_{name}": name for name in (*columns.EXTRACTS, *SEED_TABLES)}
    views |= {name: name for name in (*LINKING_MODELS, *GOLD_TABLES)}
    for view_name, table_name in views.items():
        sky[table_name].createOrReplaceTempView(view_name)
    return list(views)


def count_table_rows(warehouse: Release) -> DataFrame:
    """Return the layer and row count of each stored table."""
    return union_all(
        warehouse.table(name).selectExpr(
            f"'{'gold' if name in GOLD_TABLES else 'seed'}' as layer",
            f"'{name}' as table_name",
            "count(*) as n_rows",
        )
        for name in warehouse.tables
    )


def find_members(
    warehouse: Release, constellation: str, member_type: str, seq: int
) -> DataFrame:
    """Look up stored members by natural key. The filter is pushed down to the file scan."""
    members_df = warehouse.table("member_mart")
    for column, value in zip(_MEMBER_KEY, (constellation, member_type, seq)):
        members_df = members_df.where(F.col(column) == value)
    return members_df.select(
        "baily", "name", "caption", "latin", "vmag", "ra_deg", "dec_deg"
    )


def build_data_tests(
    ghosts: int = columns.PINNED_GHOSTS,
    min_names: int = columns.PINNED_MIN_NAMES,
    thorough: bool = False,
) -> DataTests:
    """Return the warehouse data tests by name. Each test returns its failing rows.

    `thorough` adds model constraints and input validation rules, for tables that did not go
    through delivery validation.
    """
    check_counts = partial(columns.pinned_counts, ghosts=ghosts, min_names=min_names)
    standard_tests = {
        "check_unique_keys": lambda sky: columns.unique_keys(sky).where("is_error"),
        "check_required_values": columns.required_values,
        "check_value_domains": columns.value_domains,
        "check_pinned_counts": lambda sky: check_counts(sky).where("not passed"),
        "reconcile_key_sets": columns.key_sets,
        "check_stroke_rules": book.stroke_rules,
        "check_placements_resolve": pins.placements_resolve,
        "check_unplaced_pins": pins.unplaced_pins,
        "check_naming_pins": pins.naming_pins,
    }
    extended_tests = {
        "check_model_guarantees": lambda sky: models.check_model_constraints(sky).where(
            "not passed"
        ),
        "check_dense_keys": columns.dense_keys,
        "check_contiguous_seq": book.contiguous_seq,
        "check_declared_counts": book.declared_counts,
        "check_undrawn_members": book.undrawn_members,
        "check_placement_kinds": book.placement_kinds,
        "check_known_rows": pins.known_rows,
        "check_shared_stars": pins.shared_stars,
    }
    return standard_tests | extended_tests if thorough else standard_tests


def run_data_tests(
    warehouse: Release,
    inputs: Inputs,
    failures_dir: str,
    tests: DataTests | None = None,
) -> DataFrame:
    """Return each test's status and publish its failing rows as a table in `failures_dir`.

    A test that cannot run gets the status `error`, with its message recorded in the manifest,
    and does not stop the other tests.
    """
    spark, tests = warehouse.spark, tests or build_data_tests()
    warehouse.require(*GOLD_TABLES)
    sky = load_stored_sky(warehouse, inputs)
    failures_draft = open_release(spark, failures_dir).replacement()
    errors = {}

    def run_test(name: str) -> DataFrame:
        try:
            failed_df = failures_draft.write(name, tests[name](sky))
        except (PySparkException, Py4JJavaError, OSError) as error:
            errors[name] = str(error)
            return spark.sql(
                f"select '{name}' as test_name, bigint(null) as n_failures, 'error' as status"
            )
        return failed_df.selectExpr(
            f"'{name}' as test_name",
            "count(*) as n_failures",
            "if(count(*) = 0, 'pass', 'fail') as status",
        )

    results = run_in_parallel(spark, {name: partial(run_test, name) for name in tests})
    failures_draft.publish(warehouse_release=warehouse.number, errors=errors)
    return union_all(results.values())


def compare_releases(
    first: Release, second: Release, tables: Iterable[str] = GOLD_TABLES
) -> DataFrame:
    """For each table, count the total rows in each release and the rows unique to that release."""

    def compare_table(name: str) -> DataFrame:
        first_df = first.table(name)
        second_df = second.table(name)
        checksums = compute_bucket_checksums(first_df, second_df)
        diff_df = diff_rows(first_df, second_df, checksums=checksums).selectExpr(
            "int(only_in = 'first') as n_only_first",
            "int(only_in = 'second') as n_only_second",
        )
        counts_df = union_all(
            [checksums.select("n_first", "n_second"), diff_df], fill_missing=True
        )
        return counts_df.selectExpr(
            f"'{name}' as table_name",
            *(
                f"coalesce(sum({column}), 0) as {column}"
                for column in counts_df.columns
            ),
        )

    tasks = {name: partial(compare_table, name) for name in tables}
    return union_all(run_in_parallel(first.spark, tasks).values())


def _resolve_sky(spark: SparkSession, inputs: Inputs) -> Sky:
    return inputs if isinstance(inputs, Sky) else Sky.open(spark, inputs)
