"""Reusable data quality checks. Each returns its violations, so an empty result is a pass."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from skyloom.functions.sql import literal, named, struct
from skyloom.operators.joins import lookup
from skyloom.operators.ordered import RunningAggregate, with_running_aggregates
from skyloom.runtime import union_all

type Rule = tuple[str, Mapping[str, str]]


def rule(violation_condition: str, **report_exprs: str) -> Rule:
    """Create a rule from a violation condition and the expressions to report for failing rows."""
    return violation_condition, report_exprs


def find_rule_violations(
    df: DataFrame, id_cols: Sequence[str], rules: Iterable[Rule]
) -> DataFrame:
    """Return one row per input row and violated rule, evaluating all rules in a single scan."""
    rules = list(rules)
    violations = ", ".join(
        f"if({condition}, {struct(**exprs)}, null)" for condition, exprs in rules
    )
    return df.where(" or ".join(f"({condition})" for condition, _ in rules)).selectExpr(
        *id_cols, f"inline(array_compact(array({violations})))"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count `n`, treating nulls as equal."""
    return df.groupBy(*keys).agg(*named(n="count(*)")).where("n > 1")


def find_key_gaps(df: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Return the missing ranges `first_key`..`last_key` between 1 and each group's maximum key.

    Keys are packed into 64-bit masks before the shuffle, which shrinks a dense table 64-fold. Only
    the first and last key of each run of set bits are processed afterwards.
    """
    masks = (
        df.where(f"{key} >= 1")
        .selectExpr(
            *group_cols, f"{key} div 64 as word", f"cast({key} % 64 as int) as bit"
        )
        .groupBy(*group_cols, "word")
        .agg(*named(mask="bit_or(shiftleft(1L, bit))"))
    )

    def bit_positions_expr(mask: str) -> str:
        return f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"

    runs = masks.selectExpr(
        *group_cols,
        "word",
        f"""inline(arrays_zip(
            if(mask = -1, array(0), {bit_positions_expr("mask & ~shiftleft(mask, 1)")}),
            if(mask = -1, array(63), {bit_positions_expr("mask & ~shiftrightunsigned(mask, 1)")})
        )) as (low, high)""",
    ).selectExpr(
        *group_cols, "word * 64 + low as run_start", "word * 64 + high as run_end"
    )
    return (
        with_running_aggregates(
            runs,
            group_cols,
            ["run_start"],
            "shiftright(run_start, 22)",
            held=RunningAggregate("max", "run_end"),
        )
        .selectExpr(
            *group_cols,
            "coalesce(held, 0) + 1 as first_key",
            "run_start - 1 as last_key",
        )
        .where("first_key <= last_key")
    )


def find_invalid_sequences(
    df: DataFrame, group_cols: Sequence[str], seq_col: str
) -> DataFrame:
    """Return the groups whose `seq_col` is not exactly 1..size, with the first missing value.

    Each row emits its own value and its successor. The lowest successor that is absent from the
    data is the first gap, so no sort is needed.
    """
    seq_counts = (
        df.selectExpr(
            *group_cols, f"posexplode(array({seq_col} + 1L, {seq_col})) as (held, slot)"
        )
        .groupBy(*group_cols, "slot")
        .agg(*named(held="sum(held)"))
    )
    summary = seq_counts.groupBy(*group_cols).agg(
        *named(
            n_rows="sum(held)",
            n_distinct="count_if(held > 0)",
            min_seq="min(slot) filter (where held > 0)",
            max_seq="max(slot) filter (where held > 0)",
            first_missing="""if(bool_or(slot = 1 and held > 0),
                min(slot) filter (where slot > 1 and held = 0), 1)""",
        )
    )
    return summary.where("first_missing <= n_rows")


def find_unmatched_keys(
    tables: Mapping[str, DataFrame], key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null `key` values found in only one table, named in `only_in`."""
    tagged = union_all(
        df.where(f"{key} is not null").selectExpr(
            *group_cols, key, f"{table_no} as side"
        )
        for table_no, df in enumerate(tables.values(), start=1)
    )
    return (
        tagged.groupBy(*group_cols, key)
        .agg(*named(side="min(side)", other_side="max(side)"))
        .where("side = other_side")
        .selectExpr(
            *group_cols, key, f"elt(side, {', '.join(map(literal, tables))}) as only_in"
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of every table.

    Each column is read once, and columns of the same type share an aggregation.
    """
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    columns_by_type = defaultdict(lambda: defaultdict(list))
    for column_no, (name, field) in enumerate(fields):
        columns_by_type[field.dataType][name].append(f"`{field.name}` as `{column_no}`")

    def count_values(columns_by_table: Mapping[str, list[str]]) -> DataFrame:
        unpivoted = union_all(
            tables[name].selectExpr(*exprs).unpivot([], None, "column_no", "value")
            for name, exprs in columns_by_table.items()
        )
        value_counts = unpivoted.groupBy(
            *named(column_no="int(column_no)"), "value"
        ).count()
        return value_counts.selectExpr("column_no", "value is null as is_null", "count")

    counts = (
        union_all(map(count_values, columns_by_type.values()))
        .groupBy("column_no")
        .agg(
            *named(
                n_rows="sum(count)",
                n_null="sum(count) filter (where is_null)",
                n_distinct="count_if(not is_null)",
            )
        )
    )
    rows_sql = ", ".join(
        f"({column_no}, {literal(name)}, {literal(field.name)})"
        for column_no, (name, field) in enumerate(fields)
    )
    columns = counts.sparkSession.sql(
        f"values {rows_sql} as t(column_no, table_name, column_name)"
    )
    return columns.join(counts, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({metric}, 0) as {metric}"
            for metric in ("n_rows", "n_null", "n_distinct")
        ),
    )


def count_missing_keys(df: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Return the groups of N rows whose keys are not exactly 1..N, with the missing count `n`."""
    group_sizes = df.groupBy(*group_cols).agg(*named(size="count(*)"))
    return (
        lookup(df.select(*group_cols, key).distinct(), group_sizes, group_cols, "inner")
        .groupBy(*group_cols, "size")
        .agg(*named(n=f"size - count_if({key} >= 1 and {key} <= size)"))
        .where("n > 0")
        .drop("size")
    )
