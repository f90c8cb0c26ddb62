"""Exact ranks, row numbers and percentiles that never sort a large input in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ordered import OrderedGroups, preceding_sum, following_sum
from crankwatch.session import parallelism


def with_rank(df: DataFrame, score_col: str, output_col: str = "rank") -> DataFrame:
    """Add a rank: 1 plus the number of rows with a higher score. Scores must not be null."""
    counts = df.groupBy(score_col).agg(F.count("*").alias("_rows"))
    cumulative_counts = OrderedGroups.sized_on(df, [], [score_col]).annotate(
        counts, _above=following_sum("_rows")
    )
    ranks = cumulative_counts.select(
        score_col, (F.zeroifnull("_above") + 1).alias(output_col)
    )
    return left_join_dimension(df, ranks, score_col).select(*df.columns, output_col)


def with_row_index(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a consecutive zero-based index by a unique ``order``, independent of partitioning."""
    counted = OrderedGroups.sized_on(df, [], order).annotate(
        df, _before=preceding_sum(F.lit(1))
    )
    return counted.withColumn(output_col, F.zeroifnull("_before")).drop("_before")


def top_n(df: DataFrame, order: Sequence[Column], n: int, output_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1.

    The top rows of each input partition are merged in two stages, so that no single task receives
    the candidates from every partition.
    """
    index_in_partition = F.monotonically_increasing_id() % 2**33
    indexed = df.sortWithinPartitions(*order).withColumn(output_col, index_in_partition)
    num_merge_partitions = math.isqrt(parallelism(df.sparkSession))
    merged = (
        indexed.filter(F.col(output_col) < n)
        .repartition(num_merge_partitions)
        .orderBy(*order)
        .limit(n)
    )
    return merged.withColumn(output_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so large groups add no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of each group's non-null values, one column per percentile.

    ``counts`` holds the ``count`` of each distinct value per group, and should be materialized.
    """
    counts = counts.filter(F.col(value_col).isNotNull())
    annotated = OrderedGroups.sized_on(counts, keys, [value_col]).annotate(
        counts, _below=preceding_sum("count"), _above=following_sum("count")
    )
    cumulative_count = F.zeroifnull("_below") + F.col("count")
    total = cumulative_count + F.zeroifnull("_above")
    return annotated.groupBy(*keys).agg(
        *(
            F.min(
                F.when(cumulative_count * 100 >= total * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
