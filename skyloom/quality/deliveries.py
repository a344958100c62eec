"""Validation rules that a delivery's files must pass before any of its data is published.

Violation counts have the columns `delivery_id`, `file_kind`, `problem` and `n`.
"""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions import sphere, stars, text
from skyloom.functions.sql import literal, named
from skyloom.operators.checks import (
    find_rule_violations,
    find_duplicate_keys,
    rule,
    count_missing_keys,
)
from skyloom.operators.joins import anti_join
from skyloom.plans import ingest
from skyloom.plans.marts import MEMBER_TYPES
from skyloom.plans.sky import Sky
from skyloom.quality import book
from skyloom.quality.columns import GRADES
from skyloom.runtime import run_in_parallel, materialize, staged, union_all
from skyloom.sources.lines import Parsed, read_deliveries, build_delivery_inventory

DELIVERY_KEY = ("delivery_id",)
UPSTREAM_KINDS = ("crosswalk", "bright", "astrometry", "names", "clusters")
CURATED_KINDS = ("entries", "figures", "placements")


@dataclass(frozen=True)
class UpstreamFiles:
    """The five upstream files of all deliveries, each parsed once."""

    inventory: DataFrame
    crosswalk: Parsed
    bright: Parsed
    astrometry: Parsed
    cluster_lines: Parsed
    name_records: Parsed

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "UpstreamFiles":
        return cls.parse(read_deliveries(spark, folder, *UPSTREAM_KINDS), folder)

    @classmethod
    def parse(cls, raw_lines: DataFrame, folder: str | None = None) -> "UpstreamFiles":
        def parse_crosswalk_and_astrometry(
            staged_lines: DataFrame,
        ) -> dict[str, Parsed]:
            crosswalk = ingest.read_crosswalk(staged_lines).materialized()
            astrometry = ingest.read_astrometry(
                raw_lines, crosswalk.accepted
            ).materialized()
            return {"crosswalk": crosswalk, "astrometry": astrometry}

        # Skip staging the two star catalogues: they are most of the data and need only one pass.
        with _stage_by_kind(
            raw_lines, "crosswalk", "clusters", "names"
        ) as staged_lines:
            tasks = {
                "identified": lambda: parse_crosswalk_and_astrometry(staged_lines),
                "inventory": lambda: materialize(
                    build_delivery_inventory(raw_lines, folder)
                ),
                "bright": lambda: ingest.read_bright_stars(raw_lines).materialized(),
                "cluster_lines": lambda: ingest.read_cluster_lines(
                    staged_lines
                ).materialized(),
                "name_records": lambda: ingest.read_names(staged_lines).materialized(),
            }
            parsed = run_in_parallel(raw_lines.sparkSession, tasks)
        return cls(**parsed.pop("identified"), **parsed)

    @property
    def names(self) -> DataFrame:
        return self.name_records.accepted.drop("line_no")

    @cached_property
    def clusters(self) -> DataFrame:
        return ingest.merge_cluster_sections(self.cluster_lines.accepted)

    @cached_property
    def sky(self) -> Sky:
        """A Sky scoped by delivery, with the accepted records as its extract tables."""
        tables = {
            "crosswalk": self.crosswalk.accepted,
            "bright_stars": self.bright.accepted,
            "astrometry": self.astrometry.accepted,
            "star_clusters": self.clusters,
            "star_names": self.names,
        }
        return Sky(tables, scope=DELIVERY_KEY)

    @property
    def rejected(self) -> DataFrame:
        return _union_rejected_records(
            crosswalk=self.crosswalk,
            bright=self.bright,
            astrometry=self.astrometry,
            names=self.name_records,
            clusters=self.cluster_lines,
        )

    def violations(self, rejected: DataFrame | None = None) -> DataFrame:
        """Return violation counts. Pass a stored copy of `self.rejected` to avoid extra scans."""
        rejected = self.rejected if rejected is None else rejected
        crosswalk = self.crosswalk.accepted
        bright = self.bright.accepted
        astrometry = self.astrometry.accepted
        invalid_position = (
            f"{sphere.is_valid_position('ra_deg_j2000', 'dec_deg_j2000')} is not true"
        )
        hip_keys = (
            crosswalk.where("hip is not null").select("delivery_id", "hip").distinct()
        )
        return _sum_violations(
            [
                _find_missing_files(self.inventory, UPSTREAM_KINDS),
                _rejections_to_violations(rejected, "rejected_line"),
                _to_violations(
                    count_missing_keys(crosswalk, DELIVERY_KEY, "baily"),
                    "crosswalk",
                    "numbering",
                    "n",
                ),
                _to_violations(
                    count_missing_keys(bright, DELIVERY_KEY, "hr"),
                    "bright",
                    "numbering",
                    "n",
                ),
                _to_violations(
                    anti_join(hip_keys, astrometry, hip_keys.columns),
                    "astrometry",
                    "missing_hip",
                ),
                _check_row_rules(
                    crosswalk, "crosswalk", grade=f"id_quality not in {GRADES}"
                ),
                _check_row_rules(
                    bright.where("not is_ghost"),
                    "bright",
                    position=invalid_position,
                    magnitude=f"{stars.plausible_magnitude('vmag')} is not true",
                ),
                _check_row_rules(
                    astrometry.where("ra_deg is not null"),
                    "astrometry",
                    position=f"{sphere.is_valid_position('ra_deg', 'dec_deg')} is not true",
                ),
                _check_row_rules(self.clusters, "clusters", position=invalid_position),
                _check_row_rules(self.names, "names", blank_name="proper_name is null"),
            ]
        )


@dataclass(frozen=True)
class CuratedFiles:
    """The three manually curated files of all deliveries, each parsed once."""

    inventory: DataFrame
    entries: Parsed
    figures: Parsed
    placements: Parsed

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CuratedFiles":
        raw_lines = read_deliveries(spark, folder, *CURATED_KINDS)
        with _stage_by_kind(raw_lines, *CURATED_KINDS) as staged_lines:
            tasks = {
                "inventory": lambda: materialize(
                    build_delivery_inventory(raw_lines, folder)
                ),
                "entries": lambda: ingest.read_entries(staged_lines).materialized(),
                "figures": lambda: ingest.read_figures(staged_lines).materialized(),
                "placements": lambda: ingest.read_placements(
                    staged_lines
                ).materialized(),
            }
            return cls(**run_in_parallel(spark, tasks))

    @cached_property
    def sky(self) -> Sky:
        """A Sky scoped by delivery, with the accepted records as its curated tables."""
        tables = {
            "book_entries": self.entries.accepted,
            "figure_docs": self.figures.accepted,
            "placements": self.placements.accepted,
        }
        return Sky(tables, scope=DELIVERY_KEY)

    @property
    def rejected(self) -> DataFrame:
        return _union_rejected_records(
            entries=self.entries, figures=self.figures, placements=self.placements
        )

    def violations(self, rejected: DataFrame | None = None) -> DataFrame:
        """Return violation counts. Pass a stored copy of `self.rejected` to avoid extra scans."""
        rejected = self.rejected if rejected is None else rejected
        sky = self.sky

        def is_null_or_blank(column: str) -> str:
            return f"({text.is_blank(column)} is not false)"

        missing_key_counts = count_missing_keys(sky.book_entries, DELIVERY_KEY, "baily")
        duplicate_codes = find_duplicate_keys(sky.figure_docs, [*DELIVERY_KEY, "code"])
        return _sum_violations(
            [
                _find_missing_files(self.inventory, CURATED_KINDS),
                _rejections_to_violations(rejected, "rejected_record"),
                _to_violations(missing_key_counts, "entries", "numbering", "n"),
                _to_violations(book.contiguous_seq(sky), "entries", "broken_sequence"),
                _to_violations(duplicate_codes, "figures", "repeated_code"),
                _to_violations(book.declared_counts(sky), "figures", "declared_count"),
                _to_violations(book.undrawn_members(sky), "figures", "undrawn_member"),
                _to_violations(book.stroke_rules(sky), "figures"),
                _to_violations(book.placement_kinds(sky), "placements"),
                _check_row_rules(
                    sky.book_entries,
                    "entries",
                    member_type=f"member_type not in {MEMBER_TYPES}",
                    blank_text=f"{is_null_or_blank('latin')} or {is_null_or_blank('english')}",
                ),
                _check_row_rules(
                    sky.placements, "placements", blank_text=is_null_or_blank("note")
                ),
            ]
        )


def _stage_by_kind(
    raw_lines: DataFrame, *kinds: str
) -> AbstractContextManager[DataFrame]:
    """Stage lines of the given `kinds`, partitioned by file kind, for the duration of a block.

    The CSV, TOML and sectioned-file readers make two passes; partition pruning lets both skip
    all other files.
    """
    selected_lines = raw_lines.where(raw_lines["file_kind"].isin(*kinds))
    return staged(selected_lines, raw_lines.sparkSession, partition_by=["file_kind"])


def _union_rejected_records(**parsed_files: Parsed) -> DataFrame:
    return union_all(
        parsed.rejected.selectExpr(
            "delivery_id", f"'{kind}' as file_kind", "line_no", "problem"
        )
        for kind, parsed in parsed_files.items()
    )


def _rejections_to_violations(rejected: DataFrame, problem: str) -> DataFrame:
    return rejected.selectExpr(
        "delivery_id", "file_kind", f"'{problem}' as problem", "1L as n"
    )


def _find_missing_files(inventory: DataFrame, kinds: Sequence[str]) -> DataFrame:
    missing_kinds = f"array_except(array({', '.join(map(literal, kinds))}), kinds)"
    return inventory.selectExpr(
        "delivery_id",
        f"explode({missing_kinds}) as file_kind",
        "'missing_file' as problem",
        "1L as n",
    )


def _to_violations(
    df: DataFrame, kind: str, problem: str | None = None, count_expr: str = "1L"
) -> DataFrame:
    """Format invalid rows as violations of `problem`, defaulting to their `problem` column."""
    return df.selectExpr(
        "delivery_id",
        f"'{kind}' as file_kind",
        f"{literal(problem) if problem else 'problem'} as problem",
        f"{count_expr} as n",
    )


def _check_row_rules(df: DataFrame, kind: str, **failure_conditions: str) -> DataFrame:
    rules = (
        rule(condition, problem=literal(problem))
        for problem, condition in failure_conditions.items()
    )
    return _to_violations(find_rule_violations(df, DELIVERY_KEY, rules), kind)


def _sum_violations(violations: Iterable[DataFrame]) -> DataFrame:
    grouped = union_all(violations).groupBy("delivery_id", "file_kind", "problem")
    return grouped.agg(*named(n="sum(n)"))
