"""Activity over a period, rolled up by user, by city and for the whole fleet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.fleet import devices
from crankwatch.facts.runs import runs
from crankwatch.facts.statuses import disconnects
from crankwatch.operators.ranking import with_rank
from crankwatch.periods import DEFAULT_PERIOD, Period
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table, read_tables
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace

USER_ROLLUP = "analyticuser"
CITY_ROLLUP = "analyticcity"
FLEET_ROLLUP = "analyticadmin"


def compute_user_totals(
    messages: DataFrame, statuses: DataFrame, gensets: DataFrame, period: Period
) -> DataFrame:
    """Sum run time (whole ``seconds``) and ``disconnects`` per owner with either in the period.

    Each run is attributed in full to the period of its closing message. Activity is pre-aggregated
    per device before the registry join, so even a high-volume device contributes only one row.
    """
    device_runs = runs(messages.filter(period.contains("time"))).selectExpr(
        "rpi", "length_ms", "0 AS drops"
    )
    disconnect_events = disconnects(statuses).filter(period.contains("at_ms"))
    return (
        device_runs.unionByName(
            disconnect_events.selectExpr("rpi", "0 AS length_ms", "1 AS drops")
        )
        .groupBy("rpi")
        .agg(F.sum("length_ms").alias("length_ms"), F.sum("drops").alias("drops"))
        .join(devices(gensets).filter("user_id IS NOT NULL"), "rpi")
        .groupBy("user_id")
        .agg(
            F.expr("sum(length_ms) div 1000 AS seconds"),
            F.sum("drops").alias("disconnects"),
        )
    )


def build_user_rollup(totals: DataFrame, period: Period) -> DataFrame:
    """Rank users by run time. Ties share a rank.

    ``totals`` is the output of `compute_user_totals` and should be materialized.
    """
    return with_rank(totals, "seconds").select(
        _row_id(F.col("user_id"), period),
        "user_id",
        "rank",
        F.col("seconds").alias("total_time_active"),
        F.col("disconnects").alias("disconnects_count"),
        _epoch_ms_literal(period.stop_ms, "time"),
    )


def build_city_rollup(
    totals: DataFrame, profiles: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the output of `compute_user_totals` by the city in each user's profile."""
    user_cities = profiles.filter("city IS NOT NULL").selectExpr(
        "msgid AS user_id", "city"
    )
    city_totals = (
        totals.join(user_cities, "user_id")
        .groupBy(F.col("city").cast("string").alias("city_id"))
        .agg(
            F.count("*").alias("total_user"),
            F.sum("seconds").alias("total_time_active"),
            _top_user(),
        )
    )
    return city_totals.select(
        _row_id(F.col("city_id"), period),
        "*",
        _epoch_ms_literal(period.stop_ms, "time"),
    )


def build_fleet_rollup(totals: DataFrame, period: Period) -> DataFrame:
    """Aggregate the output of `compute_user_totals` into one row, even if no user was active."""
    return totals.agg(
        _row_id(F.lit("fleet"), period),
        F.count("*").alias("total_user"),
        _epoch_ms_literal(period.start_ms, "start"),
        _epoch_ms_literal(period.stop_ms, "stop"),
        F.coalesce(F.sum("disconnects"), F.lit(0)).alias("disconnect"),
        _top_user(),
        _epoch_ms_literal(period.stop_ms, "time"),
    )


def _top_user() -> Column:
    return F.min_by("user_id", F.struct(-F.col("seconds"), "user_id")).alias("top_user")


def _row_id(entity_id: Column, period: Period) -> Column:
    return F.concat(entity_id, F.lit(f"-{period.stop_ms}")).alias("id")


def _epoch_ms_literal(epoch_ms: int, name: str) -> Column:
    return F.lit(epoch_ms).cast("long").alias(name)


def read_user_totals(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Read the input tables and apply `compute_user_totals`."""
    messages = read_table(spark, data_dir, "messenger", during=period)
    statuses, gensets = read_tables(spark, data_dir, "status_messages", "gensets")
    return compute_user_totals(messages, statuses, gensets, period)


@job
def user_rollup_ranked(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert a period's run seconds, disconnects and rank into the user rollup table."""
    rollup = build_user_rollup(
        materialize(read_user_totals(spark, data_dir, period)), period
    )
    return (workspace or Workspace(spark)).table(USER_ROLLUP).upsert(rollup).read()


@job
def city_rollup(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert a period's active users, run seconds and top user into the city rollup table."""
    profiles = read_table(spark, data_dir, "user_profiles")
    rollup = build_city_rollup(
        read_user_totals(spark, data_dir, period), profiles, period
    )
    return (workspace or Workspace(spark)).table(CITY_ROLLUP).upsert(rollup).read()


@job
def fleet_rollup(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert a period's fleet-wide active users, disconnects and top user into the admin table."""
    rollup = build_fleet_rollup(read_user_totals(spark, data_dir, period), period)
    return (workspace or Workspace(spark)).table(FLEET_ROLLUP).upsert(rollup).read()
