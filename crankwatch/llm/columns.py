"""Column expressions shared by several corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_BLOCK = 256


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def nest_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_row(df: DataFrame, **results: Column) -> DataFrame:
    """Undo `nest_row` and add the result columns, replacing any with the same name."""
    row = F.col("row")
    for name in results:
        row = row.withField(name, F.col("results")[name])
    result_struct = F.struct(*(column.alias(name) for name, column in results.items()))
    return (
        df.select("row", result_struct.alias("results"))
        .select(row.alias("row"))
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array: element i folds the first i values, from 0.

    A fold copies its accumulator array at every step, so the scan runs in blocks of bounded size.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_total(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(initial).cast("array<int>"), append_total)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 1, _SCAN_BLOCK),
            )

        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(let(scan(block_totals, F.lit(0)), scan_from_prefixes))

    return let(let(values, split_into_blocks), scan_blocks)
