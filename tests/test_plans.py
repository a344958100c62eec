"""Check that physical plans have the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from skyloom.queries import catalogue, checks, deliveries, drawing, linking
from tests.support import settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that captures a query's plan with automatic broadcast joins disabled."""

    def explain(query) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        linking.position_bridge,
        linking.bridge_coverage,
        linking.name_resolution_audit,
        checks.check_contiguous_seq,
        checks.check_placements_resolve,
        drawing.stroke_edges,
        catalogue.positional_crossmatch,
        deliveries.ingest_astrometry_slice,
    ],
)
def test_plan_avoids_broadcasts_cross_joins_windows_and_python_udfs(plan_of, query):
    assert not re.search(
        "Broadcast|Cartesian|Window|Python|Arrow|collect_list", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        drawing.stroke_crossings,
        drawing.scene_backdrop_counts,
        drawing.scene_backdrop_stars,
        drawing.figure_spanning_strokes,
        catalogue.suggest_anchor_stars,
        linking.identity_components,
    ],
)
def test_search_steps_avoid_cross_joins_and_single_partitions(
    spark, small_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def recording_write(writer, *args):
        record_plan(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        record_plan(query(spark, small_dir))
    assert len(plans) > 1
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Coalesce 1", "\n".join(plans)
    )


def test_fixed_width_parsing_pushes_down_filter_and_avoids_shuffle(plan_of):
    plan = plan_of(deliveries.ingest_bright_stars)
    assert "EqualTo(file_kind,bright)" in plan and "Exchange" not in plan


@pytest.mark.parametrize("query", [linking.bridge_coverage, drawing.stroke_edges])
def test_unused_text_columns_are_pruned(plan_of, query):
    schemas = " ".join(re.findall("ReadSchema: .*", plan_of(query)))
    assert "constellation" in schemas and not re.search(
        "latin|caption|origin|note", schemas
    )


def test_stroke_walks_does_not_scan_catalogue_tables(plan_of):
    assert not re.search("bright_stars|astrometry", plan_of(drawing.stroke_walks))


def test_region_summary_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of(catalogue.region_summary)
