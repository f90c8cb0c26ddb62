"""Write a corpus as shards in a reproducible random order, using only Spark built-in functions.

This is a two-pass external shuffle. The first pass distributes records by seeded hash into buckets
that fit in memory. The second shuffles each bucket with Fisher-Yates and writes it as one file.
Concatenating a shard's buckets gives a uniform random permutation of its records.
"""

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crankwatch.llm.columns import nest_row, text_or_empty, unnest_row

BUCKET_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64
# A key jumps about ln(num_shards) times, so this limit is never reached in practice.
_MAX_JUMPS = 64


def assign_shard(key: Column | str, num_shards: int, seed: int = 0) -> Column:
    """Assign a key to a shard using jump consistent hashing (Lamping and Veach, 2014).

    Keys are distributed uniformly. When a shard is added, keys only ever move to the new shard.
    """

    def jump(state: Column, step: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, step), 11) + 1
        ) / 2.0**53
        next_shard = F.floor(F.least((state[1] + 1) / uniform, F.lit(num_shards))).cast(
            "int"
        )
        return F.when(state[1] < num_shards, F.array(state[1], next_shard)).otherwise(
            state
        )

    steps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(steps, F.lit([0, 0]).cast("array<int>"), jump)[0]


def write_shuffled_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all documents to ``path/shard=N`` in random order, then read them back.

    Adds ``shard`` and ``slot`` (zero-based position within the shard), replacing existing columns
    with those names. Slots increase within each file and across files in name order. Shard
    assignment depends only on ``doc_id``, the seed and the number of shards. The order also depends
    on the other documents, but not on input partitioning or task retries.

    Null, empty and very long texts are written unchanged. Rows with duplicate or null ids share a
    shard but get distinct slots. Text and source are not partition keys, so duplicate texts do not
    cause skew. The path must not exist. Texts are shuffled once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_bytes = F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES
    total_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 1
    buckets_per_shard = math.ceil(total_bytes / num_shards / bucket_bytes)
    num_buckets = num_shards * buckets_per_shard

    local_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", F.lit("bucket")), F.lit(buckets_per_shard)
    )
    bucket = (
        assign_shard("doc_id", num_shards, seed) * buckets_per_shard + local_bucket
    ).cast("int")
    shard = F.expr(f"int(bucket div {buckets_per_shard})")
    rows = nest_row(documents, bucket=bucket)

    # Spark's `shuffle` is Fisher-Yates, seeded by the partition id. Each bucket has its own
    # partition with the same id, so its permutation is deterministic across task attempts.
    first_slot = F.sum("count").over(
        Window.partitionBy(shard).orderBy("bucket")
    ) - F.col("count")
    positions = F.sequence(F.lit(0), F.col("count").cast("int") - 1)
    permutations = (
        rows.groupBy("bucket")
        .count()
        .withColumn("first_slot", first_slot)
        .repartitionById(num_buckets, "bucket")
        .withColumn("places", F.shuffle(positions, random.Random(seed).getrandbits(62)))
    )

    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("row.doc_id", "row.text")
    )
    bucketed = rows.repartitionById(num_buckets, "bucket").withColumn(
        "arrival", row_number
    )
    slot = F.col("first_slot") + F.element_at("places", F.col("arrival"))
    shuffled = unnest_row(
        bucketed.join(permutations.hint("merge"), "bucket"), shard=shard, slot=slot
    )
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)
