"""Running totals maintained in a stored table rather than in streaming state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.sources.store import Draft


def add_to_totals(
    draft: Draft,
    name: str,
    additions: DataFrame,
    key: str,
    merge: Mapping[str, str] | None = None,
) -> None:
    """Merge a micro-batch's totals into the stored totals.

    Columns are summed unless `merge` maps them to a different aggregate expression.
    """
    if name in draft.tables:
        sum_exprs = {
            column: f"sum({column})" for column in additions.columns if column != key
        }
        existing_df = draft.table(name).join(additions, key, "left_semi")
        merged_df = (
            additions.unionByName(existing_df)
            .groupBy(key)
            .agg(*named(**sum_exprs | dict(merge or {})))
        )
        draft.upsert(name, merged_df, [key], replacing=additions)
    else:
        draft.write(name, additions)
