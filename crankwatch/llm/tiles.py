"""Split skewed similarity-search buckets into tiles to spread their comparisons across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.operators.lookup import left_join_dimension
from crankwatch.sources.scratch import materialize


def assign_tiles(entries: DataFrame, side: int) -> DataFrame:
    """Replicate entries into numbered ``tile``s with up to roughly ``side`` rows per join side.

    Each entry has a ``bucket`` and a ``node``, and is either an index row (``resident`` is true)
    or a probe row. Every index-probe pair within a bucket appears in exactly one tile. Most
    buckets fit in a single tile.
    """

    def count_blocks(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / side), F.lit(1))

    is_index_row = F.col("resident")
    grid_sizes = entries.groupBy("bucket").agg(
        count_blocks(is_index_row).alias("rows"),
        count_blocks(~is_index_row).alias("columns"),
    )
    skewed_buckets = materialize(grid_sizes.filter("rows * columns > 1"))
    num_rows, num_columns = (F.coalesce(name, F.lit(1)) for name in ("rows", "columns"))
    row, column = (
        F.pmod(F.xxhash64("node"), count) for count in (num_rows, num_columns)
    )
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    tile = F.explode(F.when(is_index_row, row_tiles).otherwise(column_tiles))
    return left_join_dimension(entries, skewed_buckets, "bucket").select(
        *entries.columns, tile.alias("tile")
    )
