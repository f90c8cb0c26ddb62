"""Primary-key semantics for DataFrames."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAY_MATCH = "_may_match"

_FILTER_BLOCKS = 2**19
_BLOCK_WORDS = 4


def latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort lowest), plus any ``aggregates``.

    Uses an aggregation instead of a window so that duplicates are combined before the shuffle.
    """
    row_struct = F.struct(
        *order, *(name for name in df.columns if name not in (*key, *order))
    )
    # Comparing whole rows is faster and breaks ties deterministically, but maps are not orderable.
    has_maps = any("map<" in dtype for _, dtype in df.dtypes)
    max_row = F.max_by(row_struct, F.struct(*order)) if has_maps else F.max(row_struct)
    latest = max_row.alias("_latest")
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    deduplicated = (
        df.groupBy(*key).agg(latest, *extra_aggs).select(*key, "_latest.*", *aggregates)
    )
    return deduplicated.select(*df.columns, *aggregates)


def with_key_match(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a `MAY_MATCH` flag, which is false only for rows that match none of ``keys``.

    ``df`` is not shuffled. The keys are broadcast as a Bloom filter of at most 2^27 bits regardless
    of their count, giving a false positive rate of about 5% at 20 million keys.
    """
    # Cast to the same types, since equal numbers of different types hash differently.
    cast_keys = [
        F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns
    ]
    key_hash = F.xxhash64(*cast_keys)
    block_id = F.pmod(key_hash, F.lit(_FILTER_BLOCKS))
    bit_positions = {
        f"_word{word}": F.shiftright(key_hash, 32 + 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOCK_WORDS)
    }
    words = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), position)).alias(
            name
        )
        for name, position in bit_positions.items()
    ]
    bloom_filter = keys.groupBy(block_id.alias("_block")).agg(*words)
    all_bits_set = reduce(
        operator.and_,
        (F.bit_get(name, position) == 1 for name, position in bit_positions.items()),
    )
    joined = df.join(F.broadcast(bloom_filter), block_id == F.col("_block"), "left")
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(MAY_MATCH)
    )


def split_by_key_match(
    df: DataFrame, keys: DataFrame, include_if: Column | bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` or satisfy ``include_if``, and the rest.

    Each output scans ``df`` separately, and neither shuffles it. ``include_if`` must never be null.
    """
    flagged = with_key_match(df, keys)
    is_selected = F.col(MAY_MATCH) | include_if
    return flagged.filter(is_selected).drop(MAY_MATCH), flagged.filter(
        ~is_selected
    ).drop(MAY_MATCH)


def prefilter_matching_keys(
    left: DataFrame,
    keys: DataFrame,
    right: DataFrame,
    extract_candidates: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Filter both sides to their shared keys, plus a few false positives, without a shuffle join.

    Each side is filtered by the other, so false positives from a saturated Bloom filter go through
    a second one. ``keys`` must contain every key of ``left``. ``extract_candidates`` is called once
    per side with the output of `with_key_match`, and returns the rows that may match.
    """
    right_candidates = extract_candidates(with_key_match(right, keys))
    left_candidates = extract_candidates(
        with_key_match(left, right_candidates.select(*keys.columns))
    )
    return left_candidates, right_candidates


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Replace or insert whole rows by key. Both sides must have unique, non-null keys.

    With ``version``, a target row is kept if its version is greater than its update's. Only the
    update keys are joined to the target, so the target is not shuffled as long as they are small
    enough for Spark to broadcast.
    """
    update_keys = updates.select(*key)
    if version:
        matched_target = target.filter(F.col(version).isNotNull()).join(
            update_keys, list(key), "left_semi"
        )
        updates = latest_by_key(updates.unionByName(matched_target), key, [version])
    return (
        target.join(update_keys, list(key), "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )
