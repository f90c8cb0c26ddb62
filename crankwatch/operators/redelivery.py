"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key. The stream's rows should be narrow.

    State is retained indefinitely unless the key includes the stream's watermark column.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would go to
    a single task. Duplicates are therefore first dropped within each Arrow batch, before the shuffle.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)
