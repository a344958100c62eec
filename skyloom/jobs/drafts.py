"""Generate draft constellation figures for curators to refine."""

from pyspark.sql import SparkSession

from skyloom.plans import figures
from skyloom.plans.sky import Sky
from skyloom.sources.store import Release, open_release


def draft_spanning_strokes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Release:
    """Publish the minimum spanning tree of each figure's located stars as `draft_strokes`."""
    members_df = Sky.open(spark, input_dir).located_entries
    draft = open_release(spark, output_dir).next()
    draft.write("draft_strokes", figures.build_spanning_strokes(members_df))
    return draft.publish()
