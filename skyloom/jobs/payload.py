"""Export the gold tables as the JSON payload for the sky viewer."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import literal, named, struct
from skyloom.jobs.warehouse import GOLD_TABLES
from skyloom.plans import payload
from skyloom.quality.certified import unmet_counts
from skyloom.quality.deliveries import DELIVERY_KEY
from skyloom.runtime import run_in_parallel, materialize, union_all
from skyloom.sources.published import DeliveryTable, publish_by_delivery, read_published
from skyloom.sources.store import MissingTableError, Release, open_release

SCHEMA_VERSION = 1
DEFAULT_TITLE = "Skyloom"
DEFAULT_CREDITS = (
    "Entries, translations and figures: the book's curators",
    "Identifications: the crosswalk",
    "Positions and distances: the astrometry catalogue",
    "Magnitudes and designations: the bright-star catalogue",
    "Proper names and their origins: the name register",
)
COLLECTIONS = ("stars", "members", "constellations")
COUNTED_COLLECTIONS = (*COLLECTIONS, "strokes", "stroke_points")

_UNPIVOT_COUNTS_EXPR = f"explode(map({', '.join(f'{literal(name)}, n_{name}' for name in COUNTED_COLLECTIONS)}))"


class UnexpectedCountError(ValueError):
    """Raised when the payload's record counts do not match the expected counts."""


def export_payload(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    expected_counts: Mapping[str, int] | None = None,
    title: str = DEFAULT_TITLE,
    credits: Sequence[str] = DEFAULT_CREDITS,
    delivery_id: int | None = None,
) -> Release:
    """Write stars, members and constellations as sorted JSON Lines, followed by their manifest.

    `expected_counts` may cover these three collections, `strokes` and `stroke_points`. Nothing is
    written on a mismatch. `delivery_id` is required if the gold tables were built by delivery.
    """
    warehouse = open_release(spark, warehouse_dir)
    stars_df, members_df, scenes_df, points_df = (
        _filter_by_delivery(warehouse.table(name), delivery_id) for name in GOLD_TABLES
    )
    documents_df = materialize(
        payload.build_scene_documents(scenes_df, members_df, points_df)
    )

    counts = dict(_count_records(stars_df, members_df, documents_df).collect())
    mismatches = [
        f"{name}: expected {expected}, found {counts.get(name)}"
        for name, expected in (expected_counts or {}).items()
        if counts.get(name) != expected
    ]
    if mismatches:
        raise UnexpectedCountError("; ".join(mismatches))

    draft = open_release(spark, output_dir).replacement()
    collection_dfs = (
        payload.build_star_records(stars_df),
        payload.build_member_records(members_df),
        payload.build_scene_records(documents_df),
    )
    run_in_parallel(
        spark,
        {
            name: partial(draft.write, name, df, "json")
            for name, df in zip(COLLECTIONS, collection_dfs)
        },
    )
    return draft.publish(
        schema_version=SCHEMA_VERSION, title=title, counts=counts, credits=list(credits)
    )


def verify_payload(release: Release) -> DataFrame:
    """Return the record counts of the exported files alongside those declared in the manifest."""
    declared_counts = ", ".join(
        f"'{name}', {count}L" for name, count in release.meta["counts"].items()
    )
    return _count_records(*map(release.table, COLLECTIONS)).selectExpr(
        "*",
        f"map({declared_counts})[collection_name] as n_declared",
        f"{release.meta['schema_version']} as schema_version",
    )


def export_delivery_payloads(
    gold: Release,
    deliveries_df: DataFrame,
    output_dir: str,
    title: str = DEFAULT_TITLE,
    credits: Sequence[str] = DEFAULT_CREDITS,
    expected_counts: DataFrame | None = None,
) -> Release:
    """Export the three collections and a `manifest` for each given delivery in one query plan.

    A delivery that does not match its `expected_counts` (see `quality.certified`) is skipped and
    listed in `unmet_counts`. Existing payloads of skipped deliveries and of those not in
    `deliveries_df` are left unchanged.
    """
    stars_df, members_df, scenes_df, points_df = (
        gold.table(name).join(deliveries_df, "delivery_id", "left_semi")
        for name in GOLD_TABLES
    )
    documents_df = materialize(
        payload.build_scene_documents(scenes_df, members_df, points_df, DELIVERY_KEY)
    )
    counts_struct = struct(
        **{name: f"coalesce(n_{name}, 0)" for name in COUNTED_COLLECTIONS}
    )
    counts_df = materialize(
        _compute_collection_counts(stars_df, members_df, documents_df, DELIVERY_KEY)
    )
    draft = open_release(gold.spark, output_dir).next()
    draft.tables.pop("unmet_counts", None)
    if expected_counts is not None:
        expected_df = expected_counts.join(deliveries_df, "delivery_id", "left_semi")
        actual_df = counts_df.selectExpr(
            *DELIVERY_KEY, f"{_UNPIVOT_COUNTS_EXPR} as (name, n)"
        )
        mismatches_df = draft.write(
            "unmet_counts", unmet_counts(expected_df, actual_df)
        )
        deliveries_df = deliveries_df.join(mismatches_df, "delivery_id", "left_anti")

    manifests_df = deliveries_df.select(*DELIVERY_KEY).join(
        counts_df, "delivery_id", "left"
    )
    manifests_df = manifests_df.selectExpr(
        *DELIVERY_KEY,
        f"{SCHEMA_VERSION} as schema_version",
        f"{literal(title)} as title",
        f"{counts_struct} as counts",
        f"cast(array({', '.join(map(literal, credits))}) as array<string>) as credits",
    )
    book_order_cols = ["first_baily"]
    tables = {
        "stars": DeliveryTable(
            payload.build_star_records(stars_df, DELIVERY_KEY), "n_stars", ["hr"]
        ),
        "members": DeliveryTable(
            payload.build_member_records(members_df, DELIVERY_KEY),
            "n_members",
            ["baily"],
        ),
        "constellations": DeliveryTable(
            documents_df, "n_constellations", book_order_cols, book_order_cols
        ),
        "manifest": DeliveryTable(manifests_df, "1", []),
    }
    return publish_by_delivery(draft, tables, deliveries_df, "json")


def count_delivery_payloads(release: Release) -> DataFrame:
    """Count the records in the exported files of each delivery's current payload."""
    collection_dfs = (read_published(release, name) for name in COLLECTIONS)
    deliveries_df = release.table("deliveries").select(*DELIVERY_KEY)
    return deliveries_df.join(
        _compute_collection_counts(*collection_dfs, DELIVERY_KEY), "delivery_id", "left"
    ).fillna(0)


def _filter_by_delivery(table: DataFrame, delivery_id: int | None) -> DataFrame:
    if ("delivery_id" in table.columns) != (delivery_id is not None):
        raise MissingTableError(
            "name a delivery exactly when the tables were built by delivery"
        )
    return (
        table if delivery_id is None else table.where(f"delivery_id = {delivery_id:d}")
    )


def _compute_collection_counts(
    stars_df: DataFrame,
    members_df: DataFrame,
    documents_df: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return an `n_<name>` count column for each of `COUNTED_COLLECTIONS`, grouped by `scope`."""
    stroke_count_exprs = (
        "size(strokes) as strokes",
        "size(flatten(strokes.seqs)) as stroke_points",
    )
    count_dfs = [
        stars_df.selectExpr(*scope, "1 as stars"),
        members_df.selectExpr(*scope, "1 as members"),
        documents_df.selectExpr(*scope, "1 as constellations", *stroke_count_exprs),
    ]
    total_exprs = {
        f"n_{name}": f"coalesce(sum({name}), 0)" for name in COUNTED_COLLECTIONS
    }
    return (
        union_all(count_dfs, fill_missing=True)
        .groupBy(*scope)
        .agg(*named(**total_exprs))
    )


def _count_records(
    stars_df: DataFrame, members_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    counts_df = _compute_collection_counts(stars_df, members_df, documents_df)
    return counts_df.selectExpr(
        f"{_UNPIVOT_COUNTS_EXPR} as (collection_name, n_records)"
    )
