"""Versioned table store with atomic multi-table commits.

A job writes its tables to new subfolders, then commits a numbered manifest that lists them:

    <root>/manifest-000002.json
    <root>/<table>/000002-<token>/part-*

Readers use the latest manifest, so an interrupted job leaves the previous release intact. Nothing
is overwritten or deleted, and earlier releases stay readable. An upsert writes only its changes,
which are merged on read.

Before a part is added to a table, any part whose successors total at least `_COMPACTION_RATIO`
times its size is compacted with them. Sizes therefore decrease geometrically from oldest to newest:
after n updates a table has O(log n) parts, and a row has been rewritten O(log n) times.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyloom.functions.sql import named
from skyloom.runtime import run_in_parallel, union_all
from skyloom.sources import files
from skyloom.sources.tables import read_files, write_files

_COMPACTION_RATIO = 3


class MissingTableError(LookupError):
    """Raised when a requested table has not been published in the store."""


@dataclass
class Release:
    """A snapshot of the tables in one manifest. Number 0 means nothing has been published yet."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    meta: dict = field(default_factory=dict)

    def require(self, *names: str) -> None:
        if missing := ", ".join(name for name in names if name not in self.tables):
            raise MissingTableError(
                f"{self.root} holds no published {missing}; build it first"
            )

    def table(self, name: str) -> DataFrame:
        self.require(name)
        entry = self.tables[name]
        base_df = self._read(name, entry["parts"], entry["format"])
        if "changes" not in entry:
            return base_df
        latest_changes_df = self._newest_changes(name, entry["changes"])
        all_changes_df = self._read_changes(name, entry["changes"])
        dfs = base_df.join(
            all_changes_df, entry["keys"], "left_anti"
        ), latest_changes_df.where("not _removed")
        return union_all(df.select(*base_df.columns) for df in dfs)

    def _newest_changes(self, name: str, parts: list[str]) -> DataFrame:
        changes_df = self._read_changes(name, parts)
        keys = self.tables[name]["keys"]
        max_change_no_df = changes_df.groupBy(*keys).agg(
            *named(_change_no="max(_change_no)")
        )
        return changes_df.join(max_change_no_df, max_change_no_df.columns, "left_semi")

    def _read_changes(self, name: str, parts: list[str]) -> DataFrame:
        return self._read(
            name, parts, "parquet", _change_no="integer", _removed="boolean"
        )

    def _read(
        self, name: str, parts: list[str], file_format: str, **extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        for column, data_type in extra_columns.items():
            schema.add(column, data_type)
        paths = [f"{self.root}/{name}/{part}" for part in parts]
        return read_files(self.spark, paths, file_format, schema)

    def next(self) -> "Draft":
        """Create a draft of the next release that inherits this release's tables."""
        return Draft(
            self.spark, self.root, self.number + 1, dict(self.tables), dict(self.meta)
        )

    def replacement(self, inputs_token: str = "") -> "Draft":
        """Create an empty draft of the next release.

        Given `inputs_token`, a fingerprint of its inputs, the draft can `recover` tables completed
        by an interrupted draft with the same inputs.
        """
        return Draft(self.spark, self.root, self.number + 1, inputs_token=inputs_token)


@dataclass
class Draft(Release):
    """An uncommitted release, invisible to readers until it is published."""

    inputs_token: str = ""

    def new_part(self) -> str:
        """Generate a unique folder name for a new part."""
        return f"{self._part_prefix}{uuid.uuid4().hex[:12]}"

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace a table and return a DataFrame backed by the written files."""
        self._add_part(name, df, file_format, [])
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an append-only table, creating it if it does not exist."""
        existing_parts = self._folded(name)["parts"] if name in self.tables else []
        self._add_part(name, df, "parquet", existing_parts)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df` by `keys`, also deleting existing rows whose keys appear in `replacing`.

        Only `df` and tombstones for the deleted keys are written. Every upsert to a table must use
        the same `keys`, and key values must not be null.
        """
        if name not in self.tables:
            return self.write(name, df)
        changes_df = df.selectExpr("*", "false as _removed")
        if replacing is not None:
            tombstones_df = replacing.selectExpr(*keys, "true as _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add_changes(name, changes_df, keys, self._folded(name).get("changes", []))
        return self.table(name)

    def recover(self, name: str) -> DataFrame | None:
        """Reuse a table fully written by an interrupted draft with the same inputs, if any."""
        if not self.inputs_token:
            return None
        table_dir = f"{self.root}/{name}"
        for part in files.list_child_names(
            self.spark, table_dir, f"{self._part_prefix}*"
        ):
            if files.exists(self.spark, f"{table_dir}/{part}/_SUCCESS"):
                schema = self.spark.read.parquet(f"{table_dir}/{part}").schema
                self._list(name, schema, "parquet", [part])
                return self.table(name)
        return None

    def publish(self, **meta) -> Release:
        """Commit this draft as the current release. Fails if a concurrent job published first."""
        manifest = {
            "meta": self.meta | meta,
            "tables": dict(sorted(self.tables.items())),
        }
        manifest_json = json.dumps(manifest, ensure_ascii=False, separators=(",", ":"))
        files.create_text_atomically(
            self.spark, _manifest_path(self.root, self.number), manifest_json + "\n"
        )
        return Release(self.spark, self.root, self.number, **manifest)

    @property
    def _part_prefix(self) -> str:
        return f"{self.number:06d}-{self.inputs_token}"

    def _folded(self, name: str) -> dict:
        """Compact the oldest eligible part with all later ones, and return the manifest entry."""
        entry = self.tables[name]
        base_parts = entry["parts"]
        change_parts = entry.get("changes", [])
        if len(base_parts) + len(change_parts) <= _COMPACTION_RATIO:
            return entry
        paths = (f"{self.root}/{name}/{part}" for part in base_parts + change_parts)
        sizes = [files.get_size_bytes(self.spark, path) for path in paths]
        candidates = (
            i
            for i, size in enumerate(sizes)
            if _COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
        )
        if (start := next(candidates, None)) is None:
            return entry
        if not change_parts:
            df = self._read(name, base_parts[start:], entry["format"])
            self._add_part(
                name, df.hint("rebalance"), entry["format"], base_parts[:start]
            )
        elif start < len(base_parts):
            self.write(name, self.table(name).hint("rebalance"), entry["format"])
        else:
            to_retain = change_parts[: start - len(base_parts)]
            to_compact = change_parts[start - len(base_parts) :]
            latest_changes_df = (
                self._newest_changes(name, to_compact)
                .drop("_change_no")
                .hint("rebalance")
            )
            self._add_changes(name, latest_changes_df, entry["keys"], to_retain)
        return self.tables[name]

    def _add_changes(
        self, name: str, df: DataFrame, keys: Sequence[str], retained_parts: list
    ) -> None:
        part = self.new_part()
        changes_df = df.selectExpr("*", f"{len(retained_parts)} as _change_no")
        write_files(changes_df, f"{self.root}/{name}/{part}", "parquet")
        self.tables[name] = self.tables[name] | {
            "keys": list(keys),
            "changes": [*retained_parts, part],
        }

    def _add_part(
        self, name: str, df: DataFrame, file_format: str, retained_parts: list[str]
    ) -> None:
        part = self.new_part()
        write_files(df, f"{self.root}/{name}/{part}", file_format)
        self._list(name, df.schema, file_format, [*retained_parts, part])

    def _list(
        self, name: str, schema: StructType, file_format: str, parts: list[str]
    ) -> None:
        self.tables[name] = {
            "format": file_format,
            "parts": parts,
            "schema": schema.jsonValue(),
        }


def open_release(spark: SparkSession, root: str, version: int | None = None) -> Release:
    """Load the release numbered `version` from `root`, defaulting to the latest."""
    root = root.rstrip("/")
    if version is None:
        manifest_names = files.list_child_names(spark, root, "manifest-*.json")
        versions = (
            int(name.removeprefix("manifest-").removesuffix(".json"))
            for name in manifest_names
        )
        version = max(versions, default=0)
    if version == 0:
        return Release(spark, root)
    manifest = json.loads(files.read_text(spark, _manifest_path(root, version)))
    return Release(spark, root, version, **manifest)


def compact_tables(spark: SparkSession, root: str) -> Release:
    """Compact each upserted or appended table into a single part and publish a new release."""
    draft = open_release(spark, root).next()
    if not draft.tables:
        raise MissingTableError(f"{root} holds no published tables")
    steps = {
        name: partial(draft.write, name, draft.table(name), entry["format"])
        for name, entry in draft.tables.items()
        if "changes" in entry or len(entry["parts"]) > 1
    }
    run_in_parallel(spark, steps)
    return draft.publish()


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/manifest-{version:06d}.json"
