"""Process documents in ``doc_id`` order, using one partition per id range."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crankwatch.operators.slicing import SlicePlan, plan_slices


@dataclass(frozen=True)
class IdRanges:
    """Up to 32,768 contiguous id ranges with roughly equal row counts."""

    slices: SlicePlan | None

    @classmethod
    def of(cls, documents: DataFrame) -> "IdRanges":
        return cls(plan_slices(documents, [], ["doc_id"]))

    @property
    def count(self) -> int:
        return 2 ** len(self.slices.levels) if self.slices else 1

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a ``range_no`` column that is non-decreasing in ``doc_id``."""
        if self.slices is None:
            return df.withColumn("range_no", F.lit(0))
        return self.slices.numbered(df, "range_no")

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition using ``range_no`` as the partition id."""
        return df.repartitionById(self.count, "range_no")


def build_document_ring(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in id order, wrapping around at the end.

    Each partition holds one sorted range, followed by a lookahead copy of the next range's first
    document, flagged ``is_lent``. As long as those rows are retained, `with_next_value` can look
    ahead again without a shuffle. Null ids sort first, and ties are broken by text.
    """
    documents = documents.select("doc_id", "text")
    ranges = IdRanges.of(documents)
    numbered = ranges.numbered(documents)
    min_doc_id = F.min(F.struct("doc_id"))["doc_id"]
    range_starts = sorted(numbered.groupBy("range_no").agg(min_doc_id).collect())
    boundaries = documents.sparkSession.createDataFrame(
        [
            (doc_id, range_starts[i - 1].range_no)
            for i, (_, doc_id) in enumerate(range_starts)
        ],
        "first_id long, borrower int",
    )
    targets = F.posexplode(F.array_compact(F.array("range_no", "borrower")))
    joined = numbered.join(
        F.broadcast(boundaries), F.expr("doc_id <=> first_id"), "left"
    )
    partitioned = ranges.dealt(
        joined.select("doc_id", "text", targets.alias("is_lent", "range_no"))
    )
    order = ["is_lent", "doc_id", "text"]
    next_text = F.lead("text").over(Window.partitionBy("range_no").orderBy(*order))
    ring = partitioned.withColumn("next_text", next_text).sortWithinPartitions(
        "range_no", *order
    )
    return ring.select("doc_id", "text", "next_text", F.col("is_lent").cast("boolean"))


def with_next_value(ring: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the next row's ``input_col`` as ``output_col`` and drop the lookahead rows.

    ``ring`` must be derived from `build_document_ring`.
    """

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            pending = [rows[-1:]]
            yield rows[:-1].append_column(output_col, rows[input_col][1:])

    schema = StructType([*ring.schema]).add(output_col, ring.schema[input_col].dataType)
    return ring.mapInArrow(shift, schema).filter("NOT is_lent").drop("is_lent")
