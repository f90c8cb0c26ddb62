"""As-of joins: match each row to the closest event in time with the same join key."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.operators.ordered import OrderedGroups, following, previous

Direction = Literal["backward", "forward", "nearest"]

# Row tiebreakers span the 32-bit range. Events use a value outside it to sort before or after all
# rows with the same timestamp.
_AFTER_ALL_ROWS = 2**31


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    direction: Direction = "backward",
    tolerance: int | None = None,
    *,
    row_id: str,
    sized_on: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to its matching event. Unmatched rows get null event columns.

    The match is the last event at or before the row (backward), the first at or after it
    (forward), or the closer of the two with ties going to the later (nearest), within
    ``tolerance``. Events must be unique by key and time. Null keys and times never match.

    Both sides are unioned into one sorted timeline, so the cost does not depend on how many events
    are near a row. Skewed keys are detected from the inputs or, if those are expensive to compute,
    from ``sized_on``: a cheap DataFrame of ``key``, ``row_time`` and ``row_id`` whose distribution
    resembles both inputs.
    """
    event_cols = [name for name in events.columns if name != key]
    event_tiebreaker = (
        _AFTER_ALL_ROWS if direction == "forward" else -_AFTER_ALL_ROWS - 1
    )
    event_rows = events.dropna(subset=[key, event_time]).select(
        key,
        F.col(event_time).alias(row_time),
        F.lit(event_tiebreaker).alias("_place"),
        F.struct(*event_cols).alias("_event"),
    )
    timeline = _with_tiebreaker(df, row_id).unionByName(
        event_rows, allowMissingColumns=True
    )
    sizing_df = timeline if sized_on is None else _with_tiebreaker(sized_on, row_id)
    groups = OrderedGroups.sized_on(sizing_df, [key], [row_time, "_place"])

    def time_diff(event_col: str) -> Column:
        return F.abs(F.try_subtract(F.col(event_col)[event_time], row_time))

    if direction == "nearest":
        candidates = groups.annotate(
            timeline, _before=previous("_event"), _after=following("_event")
        )
        before_if_closer = F.when(
            time_diff("_before") < time_diff("_after"), F.col("_before")
        )
        matched = candidates.withColumn(
            "_match", F.coalesce(before_if_closer, "_after", "_before")
        )
    else:
        window_fn = {"backward": previous, "forward": following}[direction]
        matched = groups.annotate(timeline, _match=window_fn("_event"))

    is_valid = (
        F.col(row_time).isNotNull()
        if tolerance is None
        else time_diff("_match") <= tolerance
    )
    return (
        matched.filter(F.col("_place") != event_tiebreaker)
        .withColumn("_match", F.when(is_valid, F.col("_match")))
        .select(*df.columns, "_match.*")
    )


def _with_tiebreaker(df: DataFrame, row_id: str) -> DataFrame:
    """Add a hash tiebreaker so rows sharing a skewed timestamp can be split across partitions."""
    return df.withColumn("_place", F.hash(row_id).cast("long"))
