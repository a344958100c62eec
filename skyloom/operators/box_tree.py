"""A distributed bounding box tree for exact searches that adapt to skewed point density.

Points are sorted along a space-filling curve and split into equal-sized pages. The pages' bounding
boxes are paged recursively until a single root page remains. A search routes probes down the
levels, and each page prunes the boxes that cannot affect a probe's result. A task processes one
page and a bounded shard of the probes, so hot pages are replicated across tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyloom.functions.sphere import AXES
from skyloom.functions.sql import named
from skyloom.functions.z_order import z_order
from skyloom.operators.box_pages import Page
from skyloom.operators.joins import lookup
from skyloom.operators.ordered import with_row_index
from skyloom.runtime import write_scratch_table, register_module_by_value, union_all

register_module_by_value(__name__)

PAGE_ITEMS = 4096
# Minimum distance between groups. Exceeds the distance between any two points on the unit sphere.
GROUP_GAP = 4

_CURVE_BITS = 32
_PROBES_PER_TASK = 8192
_PROBES_PER_BATCH = 512

# Maps a page and a batch of probes to the arrays `probe`, `item` and any extra columns. An item of
# -1 marks a final result row that is not passed to the next level.
PageVisitor = Callable[[Page, pa.RecordBatch], dict[str, np.ndarray]]


def coordinates_expr(vector: str) -> str:
    """Return a SQL expression that converts a probe's unit vector to the array column `at`."""
    return f"array({', '.join(f'{vector}.{axis}' for axis in AXES)}) as at"


@dataclass(frozen=True)
class BoxTree:
    """A paged spatial index over `points`.

    Each point has `n_axes` coordinates in `at` and a row index `place` less than `size`. Row
    indices may have gaps.
    """

    points: DataFrame
    size: int
    n_axes: int
    page_items: int

    def search(
        self,
        probes: DataFrame,
        visitor: PageVisitor,
        returned: Sequence[str],
        summaries: Mapping[str, str] | None = None,
        extra: str = "struct<>",
    ) -> DataFrame:
        """Search the tree by applying `visitor` at each level.

        The result has `probe`, a `point` struct of the `returned` columns, and the `extra` columns.
        `summaries` maps additional point columns to the aggregate function applied per box.
        """
        columns = [
            "place",
            "at as low",
            "at as high",
            "at as sample",
            *(summaries or {}),
        ]
        levels = [
            self.points.selectExpr(*columns, f"struct({', '.join(returned)}) as point")
        ]
        while self.page_items ** len(levels) < self.size:
            levels.append(self._boxes(levels[-1], summaries or {}))
        root_probes = probes.selectExpr("struct(*) as probe", "0L as place")
        active = write_scratch_table(root_probes if self.size else root_probes.limit(0))
        fields = [*active.schema, levels[0].schema["point"], *StructType.fromDDL(extra)]
        schema = StructType(fields).toNullable()
        results = []
        for boxes in reversed(levels[1:]):
            matches = write_scratch_table(self._visit(boxes, active, visitor, schema))
            results.append(matches.where("place is null"))
            active = matches.where("place is not null")
        return union_all(
            [*results, self._visit(levels[0], active, visitor, schema)]
        ).drop("place")

    def _boxes(self, items: DataFrame, summaries: Mapping[str, str]) -> DataFrame:
        def corner_expr(aggregate: str, name: str) -> str:
            return f"array({', '.join(f'{aggregate}({name}[{i}])' for i in range(self.n_axes))})"

        samples = ", ".join(f"min_by(sample[{i}], place)" for i in range(self.n_axes))
        box_aggs = {
            "low": corner_expr("min", "low"),
            "high": corner_expr("max", "high"),
        }
        box_aggs |= {
            name: f"{aggregate}({name})" for name, aggregate in summaries.items()
        }
        return (
            items.groupBy(F.expr(f"place div {self.page_items}").alias("page"))
            .agg(*named(**box_aggs, sample=f"array({samples})"))
            .withColumnRenamed("page", "place")
            .withColumn("point", F.lit(None).cast(items.schema["point"].dataType))
        )

    def _visit(
        self,
        items: DataFrame,
        active_probes: DataFrame,
        visitor: PageVisitor,
        schema: StructType,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def search_shard(probes: pa.Table, items: pa.Table) -> pa.Table:
            return pa.Table.from_batches(_visit_page(visitor, probes, items)).cast(
                arrow_schema
            )

        probes = active_probes.selectExpr("probe", "place as page")
        shards = probes.groupBy("page").agg(
            *named(n_shares=f"ceil(count(*) / {_PROBES_PER_TASK})")
        )
        probes = lookup(probes, shards, ["page"], "inner").selectExpr(
            "page", "pmod(xxhash64(probe), n_shares) as share", "probe"
        )
        replicas = (
            items.selectExpr("*", f"place div {self.page_items} as page")
            .join(shards, "page")
            .selectExpr(
                "page", "explode(sequence(0, n_shares - 1)) as share", *items.columns
            )
        )
        cogrouped = probes.groupBy("page", "share").cogroup(
            replicas.groupBy("page", "share")
        )
        return cogrouped.applyInArrow(search_shard, schema)


def build_box_tree(
    points: DataFrame,
    vector_cols: Sequence[str],
    keys: Sequence[str] = (),
    page_items: int = PAGE_ITEMS,
) -> BoxTree:
    """Build a box tree over the unit vectors in `vector_cols`.

    If `keys` are given, their hashes form two extra axes that separate the groups.
    """
    axes = [f"{vector}.{axis}" for vector in vector_cols for axis in AXES]
    z_keys = z_order([f"{axis} / 2.001d + 0.5d" for axis in axes], _CURVE_BITS)
    hashes = [f"xxhash64({seed}, {', '.join(keys)})" for seed in (0, 1) if keys]
    key_axes = [f"double({GROUP_GAP} * shiftright({digest}, 16))" for digest in hashes]
    coords_df = points.selectExpr("*", f"array({', '.join(axes + key_axes)}) as at")
    return BoxTree(
        *with_row_index(coords_df, key_axes + z_keys), len(axes + key_axes), page_items
    )


def _visit_page(
    visitor: PageVisitor, probes: pa.Table, items: pa.Table
) -> Iterator[pa.RecordBatch]:
    page = Page(pa.concat_batches(items.sort_by("place").to_batches()))
    probes = probes["probe"].combine_chunks()
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        batch = probes[start : start + _PROBES_PER_BATCH]
        result = visitor(page, pa.RecordBatch.from_struct_array(batch))
        probe_idx = result.pop("probe")
        item_idx = result.pop("item")
        hits = page.items.select(["place", "point"]).take(
            pa.array(item_idx, mask=item_idx < 0)
        )
        yield pa.record_batch(
            {
                "probe": batch.take(probe_idx),
                "place": hits["place"],
                "point": hits["point"],
                **result,
            }
        )
