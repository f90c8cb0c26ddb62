"""Nearest-neighbour search for similar sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import with_metrics
from crankwatch.learning.statistics import fit_scaling
from crankwatch.metrics import HYDROGEN_SULPHIDE, POWER, VOLTAGE, WATER_TEMPERATURE
from crankwatch.operators.neighbours import nearest_neighbours
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize


def build_session_profiles(messages: DataFrame) -> DataFrame:
    """Aggregate five load and condition features per session, dropping incomplete profiles."""
    return (
        with_metrics(messages, (POWER, VOLTAGE, HYDROGEN_SULPHIDE, WATER_TEMPERATURE))
        .groupBy("sessionid")
        .agg(
            F.avg(POWER).alias("power"),
            F.avg(VOLTAGE).alias("voltage"),
            F.avg(HYDROGEN_SULPHIDE).alias("gas"),
            F.max(WATER_TEMPERATURE).alias("hottest"),
            F.min(WATER_TEMPERATURE).alias("coldest"),
        )
        .dropna()
    )


@job
def similar_sessions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each session's nearest neighbours so technicians can compare similar cases.

    The search is exact and uses Euclidean distance between standardised profiles.
    """
    profiles = materialize(
        build_session_profiles(read_table(spark, data_dir, "messenger"))
    )
    scaling = fit_scaling(profiles, profiles.columns[1:])
    return nearest_neighbours(
        scaling.apply(profiles), "sessionid", scaling.columns, count
    )
