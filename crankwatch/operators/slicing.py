"""Range-partition oversized groups into slices, so that no task has to sort a whole group.

Fixed time buckets would fail for a device with a stuck clock and add overhead to every small
group. Instead, boundaries come from a sample of bounded size, and only oversized groups are split.
The sample only determines how work is distributed; it never affects results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crankwatch.functions.evaluation import evaluate_once
from crankwatch.session import parallelism

MIN_SLICE_ROWS_SETTING = "spark.crankwatch.minSliceRows"

_MIN_SLICE_ROWS = 10_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for the oversized groups.

    ``levels`` stores the boundaries as a binary search tree, with one array per level.
    """

    is_split: Column
    position: Column
    levels: Sequence[Column]

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a slice ID that is non-decreasing in each group's order, and 0 for unsplit groups."""
        sort_key = evaluate_once(F.when(self.is_split, self.position))
        df = df.withColumn("_position", sort_key).withColumn(output_col, F.lit(0))
        for boundaries in self.levels:
            branch_bit = F.when(
                F.get(boundaries, output_col) < F.col("_position"), 1
            ).otherwise(0)
            df = df.withColumn(
                output_col, F.shiftleft(output_col, 1).bitwiseOR(branch_bit)
            )
        return df.drop("_position")


def plan_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicePlan | None:
    """Plan slices for the groups of ``df``, or return None if every group fits in one task.

    Scans the key and order columns once. The plan applies to any DataFrame with those columns, so
    it can be computed on a stored table and reused on DataFrames derived from it.
    """
    spark = df.sparkSession
    max_slices = min(_SLICES_PER_TASK * parallelism(spark), _MAX_SLICES)
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
    group_hash_expr = f"xxhash64({', '.join(keys) or 0})"
    sort_key = F.struct(F.expr(group_hash_expr).alias("_group"), *order)

    # Every `stride` sampled rows represent one slice. The sampling fraction keeps slices from
    # being too small, and the limit, applied in two stages, caps the number of slices.
    sample = (
        df.select(sort_key.alias("cut"))
        .sample(stride / min_slice_rows, seed=1)
        .repartition(math.isqrt(max_slices))
        .orderBy(F.rand(seed=2))
        .limit(stride * max_slices)
    )
    window = Window.partitionBy("cut._group").orderBy("cut")
    has_next_slice = F.lead("cut", stride).over(window).isNotNull()
    is_boundary = (F.row_number().over(window) % stride == 0) & has_next_slice
    boundaries = (
        sample.withColumn("is_cut", is_boundary).filter("is_cut").orderBy("cut")
    )
    boundary_rows = boundaries.select("cut._group", F.to_json("cut")).collect()
    if not boundary_rows:
        return None

    group_hashes, json_boundaries = zip(*boundary_rows)
    level_schema = ArrayType(sample.schema["cut"].dataType)
    levels = [
        F.from_json(F.lit(f"[{','.join(level)}]"), level_schema)
        for level in _build_tree_levels(json_boundaries)
    ]
    is_split = F.expr(
        f"{group_hash_expr} IN ({', '.join(f'{value}L' for value in sorted(set(group_hashes)))})"
    )
    return SlicePlan(is_split, sort_key, levels)


def _build_tree_levels(sorted_items: Sequence[str]) -> list[Sequence[str]]:
    """Arrange sorted items into the levels of a binary search tree, starting at the root."""
    steps = [2**bit for bit in reversed(range(len(sorted_items).bit_length()))]
    return [sorted_items[step - 1 :: 2 * step] for step in steps]
