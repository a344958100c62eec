"""Dependency graph of the warehouse models."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators.joins import matched
from skyloom.plans import bridge, figures, marts, naming
from skyloom.runtime import run_in_parallel, materialize
from skyloom.schemas import SCHEMAS
from skyloom.sources.tables import read_table


class Sky:
    """Exposes the input tables and all derived models as DataFrame attributes.

    Each DataFrame is built on first access. Tables passed in `given`, such as a stored mart or an
    updated input, override the default and feed all downstream models. Most models are lazy; the
    member and scene models first checkpoint the intermediate results that they read twice.
    """

    def __init__(
        self,
        given: Mapping[str, DataFrame] | None = None,
        load: Callable[[str], DataFrame] | None = None,
        scope: Sequence[str] = (),
    ):
        self._given = dict(given or {})
        self._load = load
        self.scope = tuple(scope)
        vars(self).update(self._given)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Sky":
        """Create a Sky backed by the Parquet or CSV tables in `folder`."""
        return cls(load=cache(partial(read_table, spark, folder)))

    def using(self, **tables: DataFrame) -> "Sky":
        """Return a new Sky with the specified inputs or models overridden."""
        return Sky(self._given | tables, self._load, self.scope)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS or self._load is None:
            raise AttributeError(f"this sky has no table {name}")
        return self._load(name)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def constellations(self) -> DataFrame:
        return figures.constellations(self.figure_docs, self.scope)

    @cached_property
    def strokes(self) -> DataFrame:
        return figures.strokes(self.figure_docs, self.scope)

    @cached_property
    def stroke_points(self) -> DataFrame:
        return figures.stroke_points(self.figure_docs, self.scope)

    @cached_property
    def designations(self) -> DataFrame:
        return naming.designations(self.star_names, self.greek_letters, self.scope)

    @cached_property
    def label_matches(self) -> DataFrame:
        return naming.label_matches(self.designations, self.bright_stars, self.scope)

    @cached_property
    def name_claims(self) -> DataFrame:
        return naming.select_best_matches(self.label_matches, self.scope)

    @cached_property
    def resolved_names(self) -> DataFrame:
        return naming.resolved_names(self.name_claims, self.scope)

    @cached_property
    def named_stars(self) -> DataFrame:
        return naming.named_stars(
            self.bright_stars, self.name_claims, self.greek_letters, self.scope
        )

    @cached_property
    def key_bridge(self) -> DataFrame:
        return bridge.key_bridge(
            self.crosswalk, self.astrometry, self.bright_stars, self.scope
        )

    @cached_property
    def anchor_positions(self) -> DataFrame:
        return bridge.anchor_positions(self.placements, self.bright_stars, self.scope)

    @cached_property
    def position_bridge(self) -> DataFrame:
        clusters = bridge.resolve_cluster_placements(
            self.placements, self.star_clusters, self.scope
        )
        return bridge.position_bridge(
            self.key_bridge, clusters, self.anchor_positions, self.scope
        )

    @cached_property
    def star_mart(self) -> DataFrame:
        return marts.star_mart(self.named_stars, self.scope)

    @cached_property
    def member_mart(self) -> DataFrame:
        if "star_mart" in self._given:
            sky, stars = self, self.star_mart
        else:
            # Resolve names against all stars, but join them only to the stars the book references.
            sky = self._with_computed("position_bridge", "name_claims")
            book_stars = matched(
                sky.bright_stars, sky.position_bridge, [*sky.scope, "hr"]
            )
            stars = sky.using(bright_stars=book_stars).star_mart
        return marts.member_mart(
            sky.book_entries, sky.position_bridge, stars, sky.star_names, sky.scope
        )

    @cached_property
    def member_entries(self) -> DataFrame:
        """Book entries with a crosswalk match, for consumers that need no catalogue columns."""
        return self.book_entries.join(
            self.crosswalk, [*self.scope, "baily"], "left_semi"
        )

    @cached_property
    def located_entries(self) -> DataFrame:
        """Members with their keys and positions, for consumers that do not need names."""
        if "member_mart" in self._given:
            return self.member_mart
        return marts.located_entries(
            self.book_entries, self.position_bridge, self.scope
        )

    @cached_property
    def member_positions(self) -> DataFrame:
        """Member positions, computed once for consumers that read them repeatedly."""
        return self._reusable(self.located_entries, (*marts.VIEW_INPUTS, "seq"))

    @cached_property
    def scene_views(self) -> DataFrame:
        """Scenes with their view parameters, for consumers that do not need scene statistics."""
        if "scene_mart" in self._given:
            return self.scene_mart
        return marts.scene_views(self.constellations, self.member_positions, self.scope)

    @cached_property
    def scene_mart(self) -> DataFrame:
        members = self._reusable(self.member_mart, marts.SCENE_INPUTS)
        return marts.scene_mart(self.constellations, members, self.scope)

    @cached_property
    def stroke_point_mart(self) -> DataFrame:
        return marts.stroke_point_mart(
            self.stroke_points, self.located_entries, self.scope
        )

    def _with_computed(self, *models: str) -> "Sky":
        """Return a new Sky with the specified independent models materialized in parallel."""
        tasks = {name: lambda name=name: materialize(self[name]) for name in models}
        return self.using(**run_in_parallel(self.bright_stars.sparkSession, tasks))

    def _reusable(self, members: DataFrame, columns: Sequence[str]) -> DataFrame:
        projected = members.select(*self.scope, *columns)
        return projected if "member_mart" in self._given else materialize(projected)
