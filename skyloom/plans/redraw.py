"""Propose new point orders for self-crossing strokes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions import sphere
from skyloom.functions.sql import named, struct
from skyloom.operators.joins import lookup, matched
from skyloom.operators.ordered import collect_ordered
from skyloom.operators.untangling import untangle
from skyloom.plans import figures
from skyloom.plans.figures import FIGURE_STAR_KEY, STROKE_KEY
from skyloom.runtime import (
    materialize,
    parallelism,
    write_scratch_table,
    register_module_by_value,
)

register_module_by_value(__name__)

# Number of candidate orders, tied on preserved edges, to score against the rest of the figure.
N_ORDERS = 6


def redraw_crossed_strokes(points: DataFrame, members: DataFrame) -> DataFrame:
    """Return one redraw proposal per self-crossing stroke, with metrics for curator review.

    A proposal preserves the stroke's stars, its endpoints and as many edges as the search could
    retain. The "after" crossings are recomputed with only that proposal applied.
    `may_worsen_figure` flags proposals that can add more crossings than they remove, alone or
    combined with others. Applying any unflagged proposals never increases a figure's crossings.
    """
    old_edges_df = materialize(figures.build_stroke_edges(points, members))
    self_crossings_df = figures.find_edge_crossings(old_edges_df).where(
        "stroke_a = stroke_b"
    )
    crossed_strokes_df = materialize(
        self_crossings_df.selectExpr("constellation", "stroke_a as stroke_seq")
    )
    proposals_df = materialize(
        _choose(
            write_scratch_table(_propose_orders(points, members, crossed_strokes_df)),
            old_edges_df,
        )
    )

    # Add each proposal to its figure as an extra stroke, keyed by the negated `stroke_seq`.
    edges_df = matched(old_edges_df, proposals_df, ["constellation"]).unionByName(
        _build_redrawn_edges(proposals_df), allowMissingColumns=True
    )
    lengths_df = (
        edges_df.withColumnRenamed("stroke_seq", "own")
        .selectExpr("*", "abs(own) as stroke_seq")
        .groupBy(*STROKE_KEY)
        .agg(
            *named(
                length_before_deg="sum(length_deg) filter (where own > 0)",
                length_after_deg="sum(length_deg) filter (where own < 0)",
            )
        )
    )
    return (
        proposals_df.join(
            _count_crossings(figures.find_edge_crossings(edges_df)), STROKE_KEY
        )
        .join(lengths_df, STROKE_KEY)
        .selectExpr(
            *STROKE_KEY,
            "stroke",
            "array_join(old_seqs, '-', '?') as old_walk",
            "array_join(transform(new_order, place -> old_seqs[place]), '-', '?') as new_walk",
            "size(old_seqs) - 1 as n_edges",
            "n_edges_kept",
            "self_crossings_before",
            "self_crossings_after",
            "other_crossings_before",
            "other_crossings_after",
            "length_before_deg",
            "length_after_deg",
            "most_added > self_crossings_before - self_crossings_after as may_worsen_figure",
        )
    )


def _count_crossings(crossings: DataFrame) -> DataFrame:
    """Count each stroke's crossings before and after its proposal, and the worst-case increase."""
    pair_counts_df = (
        crossings.selectExpr(
            "constellation",
            "stack(2, stroke_a, stroke_b, stroke_b, stroke_a) as (own, other)",
        )
        .selectExpr("*", "abs(own) as stroke_seq", "abs(other) as rival")
        .groupBy(*STROKE_KEY, "rival")
        .agg(
            *named(
                old_old="count_if(own > 0 and other > 0)",
                new_old="count_if(own < 0 and other > 0)",
                old_new="count_if(own > 0 and other < 0)",
                new_new="count_if(own < 0 and other < 0)",
            )
        )
    )
    self_sum_template = "sum(if(rival = stroke_seq, {}, 0))"
    other_sum_template = "sum(if(rival = stroke_seq, 0, {}))"
    return pair_counts_df.groupBy(*STROKE_KEY).agg(
        *named(
            self_crossings_before=self_sum_template.format("old_old div 2"),
            self_crossings_after=self_sum_template.format("new_new div 2"),
            other_crossings_before=other_sum_template.format("old_old"),
            other_crossings_after=other_sum_template.format("new_old"),
            most_added=other_sum_template.format(
                "greatest(new_old - old_old, new_new - old_new)"
            ),
        )
    )


def _propose_orders(
    points: DataFrame, members: DataFrame, crossed_strokes: DataFrame
) -> DataFrame:
    """Generate candidate `orders` for each self-crossing stroke, tied on preserved edge count."""
    aggregations = named(
        old_seqs=collect_ordered("seq", ["point_order"]),
        positions=collect_ordered(sphere.unit_vector("ra", "dec"), ["point_order"]),
    )
    strokes_df = (
        lookup(
            matched(points, crossed_strokes, STROKE_KEY),
            figures.deduplicate_figure_stars(members),
            FIGURE_STAR_KEY,
        )
        .repartition(parallelism(points.sparkSession), *STROKE_KEY)
        .groupBy(*STROKE_KEY, "stroke")
        .agg(*aggregations)
    )
    extra_columns = (
        "cast(null as array<array<int>>) as orders",
        "int(null) as n_edges_kept",
    )
    return strokes_df.mapInArrow(
        _untangle_strokes, strokes_df.selectExpr("*", *extra_columns).schema
    )


def _choose(strokes: DataFrame, old_edges: DataFrame) -> DataFrame:
    """Select each stroke's `new_order`: the first candidate that crosses other strokes least."""
    candidates_df = strokes.selectExpr(
        "* except (orders)", "posexplode(orders) as (rank, new_order)"
    )
    # Key each edge by its endpoints so that edges shared between candidates are tested only once.
    endpoints = "new_order[edge_no - 1], new_order[edge_no]"
    edge_id_expr = (
        f"bigint(least({endpoints})) * size(new_order) + greatest({endpoints})"
    )
    candidate_edges_df = _build_redrawn_edges(
        candidates_df, "rank", "new_order"
    ).withColumn("edge_no", F.expr(edge_id_expr))
    edge_keys = [*STROKE_KEY, "edge_no"]
    all_edges_df = matched(old_edges, strokes, ["constellation"]).unionByName(
        candidate_edges_df.drop("rank", "new_order").dropDuplicates(edge_keys),
        allowMissingColumns=True,
    )
    crossing_counts_df = (
        figures.find_edge_crossings(all_edges_df)
        .where("stroke_a < 0 and stroke_b > 0 and stroke_a != -stroke_b")
        .groupBy("constellation", *named(stroke_seq="stroke_a", edge_no="edge_a"))
        .count()
    )
    best_ranks_df = (
        lookup(
            candidate_edges_df.select(*edge_keys, "rank"), crossing_counts_df, edge_keys
        )
        .groupBy("constellation", *named(stroke_seq="-stroke_seq"), "rank")
        .agg(*named(n_crossings="coalesce(sum(count), 0)"))
        .groupBy(*STROKE_KEY)
        .agg(*named(rank="min_by(rank, struct(n_crossings, rank))"))
    )
    return candidates_df.join(best_ranks_df, [*STROKE_KEY, "rank"], "left_semi")


def _build_redrawn_edges(proposals: DataFrame, *passthrough_columns: str) -> DataFrame:
    edge_struct = struct(
        edge_no="i", start="positions[new_order[i - 1]]", end="positions[new_order[i]]"
    )
    edges_df = proposals.selectExpr(
        "constellation",
        *passthrough_columns,
        "-stroke_seq as stroke_seq",
        f"inline(transform(sequence(1, size(new_order) - 1), i -> {edge_struct}))",
    )
    return edges_df.selectExpr(
        "*", f"{sphere.angular_separation('start', 'end')} as length_deg"
    )


def _untangle_strokes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        orders, n_edges_kept = zip(*map(_untangle_stroke, batch.to_pylist()))
        batch = batch.append_column(
            "orders", pa.array(orders, pa.list_(pa.list_(pa.int32())))
        )
        yield batch.append_column("n_edges_kept", pa.array(n_edges_kept, pa.int32()))


def _untangle_stroke(stroke: dict) -> tuple[list[list[int]], int]:
    vectors = np.array([list(point.values()) for point in stroke["positions"]], float)
    return untangle(stroke["old_seqs"], vectors, N_ORDERS)
