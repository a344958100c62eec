"""Validate and deduplicate the astrometry revision feed, and compute the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions import sphere
from skyloom.functions.sphere import ARCSEC_PER_DEGREE
from skyloom.functions.sql import named
from skyloom.operators.joins import lookup, matched
from skyloom.operators.ordered import RunningAggregate, with_running_aggregates
from skyloom.plans.bridge import with_j2000_position
from skyloom.runtime import materialize, union_all
from skyloom.schemas import ASTROMETRY_VALUES

IS_POSITIONED = f"({sphere.is_valid_position('ra_deg', 'dec_deg')} is true)"
IS_VALID = f"(is_withdrawn or ra_deg is null or {IS_POSITIONED})"

LATE_AFTER_HOURS = 24
JUMP_ARCSEC = 60
_MICROS_PER_HOUR = 3_600_000_000

# User-visible scene columns.
SCENE_FACTS = (
    "view_ra_deg",
    "view_dec_deg",
    "fov_deg",
    "n_unplaced",
    "brightest_name",
    "nearest_name",
    "farthest_name",
)


def latest_revision_expr(columns: Sequence[str]) -> str:
    """Build an aggregate for the latest revision (by issue time, then ID) as a struct with `columns`."""
    return f"max(struct(issued_at, revision_id, is_withdrawn, {', '.join(columns)}))"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each star's latest valid revision, regardless of arrival order or duplicate rows."""
    grouped_by_star = revisions.where(IS_VALID).groupBy("hip")
    return grouped_by_star.agg(
        *named(winner=latest_revision_expr(ASTROMETRY_VALUES))
    ).select("hip", "winner.*")


def build_version_history(astrometry: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build each star's SCD Type 2 history, with versions valid over [valid_from, valid_to).

    The stored row is the baseline and has no start time. A withdrawal closes the current version,
    no-op revisions are skipped, and ties on issue time are broken by the highest revision ID.
    States are ordered in hourly buckets to spread frequently revised stars across many tasks.
    """
    values_struct = f"struct({', '.join(ASTROMETRY_VALUES)})"
    updates_df = (
        revisions.where(IS_VALID)
        .groupBy("hip", "issued_at")
        .agg(*named(winner=latest_revision_expr(ASTROMETRY_VALUES)))
        .select("hip", "winner.*")
        .selectExpr(
            "hip",
            "revision_id",
            "issued_at",
            f"if(is_withdrawn, null, {values_struct}) as state",
        )
    )
    baseline_df = astrometry.selectExpr("hip", f"{values_struct} as state")
    states_df = union_all([updates_df, baseline_df], fill_missing=True).selectExpr(
        "*", f"coalesce(unix_micros(issued_at), {-(2**62)}) as moment"
    )

    def with_event_time_aggregates(
        df: DataFrame, **aggregations: RunningAggregate
    ) -> DataFrame:
        hour_bucket = f"moment div {_MICROS_PER_HOUR}"
        return with_running_aggregates(
            materialize(df), ["hip"], ["moment"], hour_bucket, **aggregations
        )

    with_previous_df = with_event_time_aggregates(
        states_df, previous=RunningAggregate("max", "struct(moment, state)")
    )
    changes_df = with_previous_df.where("not previous.state <=> state").drop("previous")
    intervals_df = with_event_time_aggregates(
        changes_df,
        earlier=RunningAggregate("sum", "int(state is not null)"),
        valid_to=RunningAggregate("min", "issued_at", after=True),
    )
    return intervals_df.where("state is not null").selectExpr(
        "hip",
        "earlier + 1 as version_no",
        "revision_id",
        "issued_at as valid_from",
        "valid_to",
        "state.*",
    )


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return added, removed and changed keys, with the changed column names and the new values."""
    values_struct = f"struct({', '.join(columns)})"
    joined_df = old_snapshot.selectExpr(key, f"{values_struct} as old").join(
        new_snapshot.selectExpr(key, f"{values_struct} as new"), key, "full"
    )
    return _describe_changes(joined_df, key, columns)


def compute_release_changes(astrometry: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the changes that merging the revisions would make, comparing only revised stars."""
    values_struct = f"struct({', '.join(ASTROMETRY_VALUES)})"
    updates_df = get_latest_revisions(revisions).selectExpr(
        "hip", f"if(is_withdrawn, null, {values_struct}) as new"
    )
    joined_df = updates_df.join(
        astrometry.selectExpr("hip", f"{values_struct} as old"), "hip", "left"
    )
    return _describe_changes(joined_df, "hip", ASTROMETRY_VALUES)


def daily_quality(revisions: DataFrame) -> DataFrame:
    """Count already deduplicated revisions by UTC issue date, regardless of session time zone."""
    issued_micros = "unix_micros(issued_at)"
    micros_per_day = 24 * _MICROS_PER_HOUR
    late_threshold_micros = LATE_AFTER_HOURS * _MICROS_PER_HOUR
    return (
        revisions.selectExpr(
            "*",
            f"date_from_unix_date(int(({issued_micros} - pmod({issued_micros}, {micros_per_day})) div {micros_per_day})) as issue_day",
        )
        .groupBy("issue_day")
        .agg(
            *named(
                n_revisions="count(*)",
                n_invalid=f"count_if(not {IS_VALID})",
                n_withdrawn="count_if(is_withdrawn)",
                n_late=f"count_if(unix_micros(received_at) - {issued_micros} > {late_threshold_micros})",
            )
        )
    )


def entry_positions(
    revisions: DataFrame, crosswalk: DataFrame, astrometry: DataFrame
) -> DataFrame:
    """Return the J2000 position per revision and book entry, flagging shifts over `JUMP_ARCSEC`."""
    position_expr = sphere.unit_vector("ra_deg_j2000", "dec_deg_j2000")
    affected_stars_df = matched(astrometry, revisions, ["hip"])
    baseline_df = with_j2000_position(affected_stars_df).selectExpr(
        "hip", f"{position_expr} as known"
    )
    revised_df = with_j2000_position(revisions).selectExpr(
        "*", f"{position_expr} as position"
    )
    shift_arcsec = (
        f"{sphere.angular_separation('position', 'known')} * {ARCSEC_PER_DEGREE}"
    )
    return (
        lookup(revised_df, baseline_df, ["hip"])
        .join(crosswalk.select("hip", "baily"), "hip")
        .selectExpr(
            "revision_id",
            "baily",
            "hip",
            "ra_deg_j2000",
            "dec_deg_j2000",
            f"{shift_arcsec} > {JUMP_ARCSEC} as is_jump",
        )
    )


def _describe_changes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    changed_column_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, null, '{name}')" for name in columns
    )
    return df.where("not old <=> new").selectExpr(
        key,
        """case when old is null then 'added' when new is null then 'removed' else 'changed' end
            as change_kind""",
        f"if(change_kind = 'changed', concat_ws(',', {changed_column_exprs}), null) as changed_columns",
        "new.*",
    )
