"""Window calculations over ordered groups of any size.

A Spark window sorts each group in a single task. Here an oversized group is processed slice by
slice (see `slicing`), and only partial aggregates are propagated between slices. When no group is
oversized, the plan is a single ordinary window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crankwatch.operators.slicing import SlicePlan, plan_slices

_SLICE = "_slice"
_IS_DATA_ROW = "_own"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's preceding rows, or its following rows if ``ahead``.

    Without ``aggregate``, the result is the nearest non-null value.
    """

    value: Column | str
    aggregate: Callable[[str], Column] | None = None
    ahead: bool = False

    def of_slice(self, column: str, sort_key: Column) -> Column:
        if self.aggregate:
            return self.aggregate(column)
        nearest_by = F.min_by if self.ahead else F.max_by
        return nearest_by(column, F.when(F.col(column).isNotNull(), sort_key))

    def over(self, column: str, window: WindowSpec) -> Column:
        agg_expr = (
            self.aggregate(column)
            if self.aggregate
            else F.last(column, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def directed(self, order: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.ahead else F.asc(name) for name in order]


def previous(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(value)


def following(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate(value, ahead=True)


def preceding_sum(value: Column | str) -> RunningAggregate:
    """Build a running sum over all preceding rows."""
    return RunningAggregate(value, F.sum)


def following_sum(value: Column | str) -> RunningAggregate:
    """Build a running sum over all following rows."""
    return RunningAggregate(value, F.sum, ahead=True)


def preceding_max(value: Column | str) -> RunningAggregate:
    """Build a running maximum over all preceding rows."""
    return RunningAggregate(value, F.max)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order`` within each group."""

    keys: Sequence[str]
    order: Sequence[str]
    slices: SlicePlan | None

    @classmethod
    def sized_on(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Plan slices for the oversized groups of ``df``, at the cost of one extra scan."""
        return cls(keys, order, plan_slices(df, keys, order))

    def per(self, key: str) -> "OrderedGroups":
        """Return a copy with an additional grouping key and the same slice plan."""
        return OrderedGroups([*self.keys, key], self.order, self.slices)

    def annotate(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate, null where its frame has no non-null values.

        Each slice of a split group starts with a seed row that summarizes the other slices.
        """
        values = {name: _to_column(agg.value) for name, agg in aggregates.items()}
        df = self._sliced(df.withColumns(values))
        if self.slices is None:
            return _apply_window_aggregates(df, aggregates, self.keys, self.order)

        sort_key = F.struct(*self.order)
        partial_aggs = (
            df.filter(self.slices.is_split)
            .groupBy(*self._scope)
            .agg(
                *(
                    agg.of_slice(name, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        seeded = _union_seed_rows(
            _apply_window_aggregates(partial_aggs, aggregates, self.keys, [_SLICE]), df
        )
        annotated = _apply_window_aggregates(
            seeded, aggregates, self._scope, self.order, first=[_IS_DATA_ROW]
        )
        return annotated.filter(_IS_DATA_ROW).drop(_IS_DATA_ROW, _SLICE)

    def trailing(self, df: DataFrame, value: str, n: int, output_col: str) -> DataFrame:
        """Add an array of the ``n`` values preceding each row, or fewer at the start of a group.

        Values must not be null. Each slice of a split group is seeded with the rows just before it.
        """
        df = self._sliced(df)
        window = (
            Window.partitionBy(*self._scope).orderBy(*self.order).rowsBetween(-n, -1)
        )
        values = F.collect_list(value).over(window)
        if self.slices is None:
            return df.withColumn(output_col, values)
        seeded = _union_seed_rows(self._rows_before_slices(df, value, n), df)
        return (
            seeded.withColumn(output_col, values)
            .filter(_IS_DATA_ROW)
            .drop(_IS_DATA_ROW, _SLICE)
        )

    def stretches(
        self, df: DataFrame, label: str, value: str, min_length: int = 1
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same non-null label.

        Each run has the keys, its ``label`` and ``length``, the ``lowest`` and ``highest`` value,
        and the order columns of its ``first`` and ``last`` row as structs. ``next`` holds the first
        order column of the row after the run; that order column must not be null.
        """
        df = self._sliced(df).select(
            *self._scope,
            *self.order,
            F.col(label).alias("label"),
            F.col(value).alias("_value"),
        )
        window = Window.partitionBy(*self._scope).orderBy(*self.order)
        annotated = df.withColumns(
            {
                "_opens_slice": F.lag(F.lit(False), default=True).over(window),
                "_label_before": F.lag("label").over(window),
                "_label_after": F.lead("label").over(window),
                "next": F.lead(self.order[0]).over(window),
            }
        )
        # Most rows are not part of a run, so filter them out before aggregating.
        is_candidate = F.isnotnull("label")
        if min_length > 1:
            is_candidate = F.expr("label IN (_label_before, _label_after)")
        if self.slices:
            is_candidate |= self.slices.is_split & F.expr(
                "_opens_slice OR next IS NULL"
            )
        is_run_start = F.expr("(label = _label_before) IS NOT TRUE")
        numbered = annotated.filter(is_candidate).withColumn(
            "_stretch", F.count_if(is_run_start).over(window)
        )
        partial_runs = self._merged(numbered.withColumns(self._as_single_stretch()))
        is_valid_run = F.isnotnull("label") & (F.col("length") >= min_length)
        runs = (
            self._joined_across_cuts(partial_runs, is_valid_run)
            if self.slices
            else partial_runs
        )
        columns = ("label", "length", "lowest", "highest", "first", "last", "next")
        return runs.filter(is_valid_run).select(*self.keys, *columns)

    def _rows_before_slices(self, df: DataFrame, value: str, n: int) -> DataFrame:
        """Return the ``n`` rows preceding each slice, which may span up to ``n`` short slices."""
        descending_window = Window.partitionBy(*self._scope).orderBy(
            *map(F.desc, self.order)
        )
        preceding_slices = (
            Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(-n, -1)
        )
        latest = F.slice(F.sort_array("_tails", asc=False), 1, n)
        return (
            df.filter(self.slices.is_split)
            .withColumn("_from_end", F.row_number().over(descending_window))
            .filter(F.col("_from_end") <= n)
            .groupBy(*self._scope)
            .agg(F.collect_list(F.struct(*self.order, value)).alias("_tail"))
            .withColumn(
                "_tails", F.flatten(F.collect_list("_tail").over(preceding_slices))
            )
            .select(*self._scope, F.inline(latest))
        )

    def _joined_across_cuts(
        self, partial_runs: DataFrame, is_valid_run: Column
    ) -> DataFrame:
        """Merge runs across slice boundaries. Only each slice's first and last run are regrouped."""
        is_at_boundary = self.slices.is_split & F.expr("_opens_slice OR next IS NULL")
        window = Window.partitionBy(*self._scope).orderBy("first")
        continues_run = F.col("_opens_slice") & (
            F.col("label") == F.lag("label").over(window)
        )
        next_order_value = F.coalesce(
            "next", F.lead(f"first.{self.order[0]}").over(window)
        )
        return self._merged(
            partial_runs.filter(is_at_boundary | is_valid_run)
            .withColumn(_SLICE, F.when(~is_at_boundary, F.col(_SLICE)))
            .withColumns(
                {"_starts": ~continues_run.eqNullSafe(True), "next": next_order_value}
            )
            .withColumn("_stretch", F.count_if("_starts").over(window))
        )

    def _as_single_stretch(self) -> dict[str, Column]:
        """Return the columns that represent a row as a run of length one."""
        endpoints = dict.fromkeys(["first", "last"], F.struct(*self.order))
        return {
            "length": F.lit(1),
            "lowest": F.col("_value"),
            "highest": F.col("_value"),
            **endpoints,
        }

    def _merged(self, partial_runs: DataFrame) -> DataFrame:
        """Merge partial runs with the same ``_stretch`` ID into a single run."""
        return partial_runs.groupBy(*self._scope, "_stretch", "label").agg(
            F.sum("length").alias("length"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("next", "last").alias("next"),
            F.bool_or("_opens_slice").alias("_opens_slice"),
        )

    @property
    def _scope(self) -> list[str]:
        return [*self.keys, _SLICE] if self.slices else [*self.keys]

    def _sliced(self, df: DataFrame) -> DataFrame:
        return self.slices.numbered(df, _SLICE) if self.slices else df


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _apply_window_aggregates(
    df: DataFrame,
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            name: agg.over(name, window.orderBy(*first, *agg.directed(order)))
            for name, agg in aggregates.items()
        }
    )


def _union_seed_rows(seed_rows: DataFrame, df: DataFrame) -> DataFrame:
    data_rows = df.withColumn(_IS_DATA_ROW, F.lit(True))
    return data_rows.unionByName(
        seed_rows.withColumn(_IS_DATA_ROW, F.lit(False)), allowMissingColumns=True
    )
