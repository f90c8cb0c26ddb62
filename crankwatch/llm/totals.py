"""Aggregate fixed-size count vectors over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batch_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_batch`` to each Arrow batch and sum the resulting vectors of length ``size``.

    Counts are pre-aggregated per partition and merged in a shuffle, so the driver collects at most
    ``size`` counts regardless of the number of rows or partitions.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_batch, batches), np.zeros(size, np.int64))
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "count": counts[slots]})

    partial_counts = df.mapInArrow(count_partition, "slot long, count long")
    merged_counts = (
        partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[merged_counts["slot"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals
