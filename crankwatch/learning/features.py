"""Feature tables and feature vectors for model training."""

import itertools
import operator
from functools import reduce
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import with_metrics
from crankwatch.facts.sessions import STARTUP_SPEED_THRESHOLD, startup_seconds
from crankwatch.functions.numbers import is_finite
from crankwatch.learning.statistics import compute_pairwise_statistics
from crankwatch.metrics import FEATURES, RUN_BEGIN, SPEED, WATER_TEMPERATURE
from crankwatch.plans.ingest import TELEMETRY_FEED, with_source_flag
from crankwatch.registry import job
from crankwatch.schemas import WIDE_COLUMNS
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace

FEATURE_VECTORS = "feature_vectors"


def cast_features_to_double(wide_df: DataFrame) -> DataFrame:
    """Cast the float columns of the wide electrical table to double."""
    return wide_df.selectExpr(
        "id", *(f"double({name}) AS {name}" for name in WIDE_COLUMNS)
    )


def filter_complete_features(wide_df: DataFrame) -> DataFrame:
    """Cast the electrical features to double and keep rows where all six are finite."""
    return cast_features_to_double(wide_df).filter(
        reduce(operator.and_, map(is_finite, FEATURES))
    )


def pivot_electrical_metrics(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per electrical message, with a column per metric plus ``extra_cols``."""
    pivoted = with_metrics(messages.filter("type = 'electrical'"), WIDE_COLUMNS)
    return pivoted.selectExpr("msgid AS id", *WIDE_COLUMNS, *extra_cols)


def assemble_features(
    wide_df: DataFrame, invalid: Literal["error", "skip", "keep"] = "error"
) -> DataFrame:
    """Add the MLlib vector column ``features``. ``invalid`` controls null and NaN handling."""
    assembler = VectorAssembler(
        inputCols=[*FEATURES], outputCol="features", handleInvalid=invalid
    )
    return assembler.transform(wide_df)


def extract_session_features(
    messages: DataFrame, speed_threshold: float = STARTUP_SPEED_THRESHOLD
) -> DataFrame:
    """Compute start-up seconds and max, min and mean water temperature for each session."""
    metrics_df = with_metrics(messages, (RUN_BEGIN, SPEED, WATER_TEMPERATURE))
    return (
        metrics_df.filter("sessionid IS NOT NULL")
        .groupBy("sessionid")
        .agg(
            startup_seconds(speed_threshold).alias("durationstart"),
            F.max(WATER_TEMPERATURE).alias("maxtem"),
            F.min(WATER_TEMPERATURE).alias("mintem"),
            F.avg(WATER_TEMPERATURE).alias("avrtem"),
        )
        .selectExpr("sessionid AS id", "*")
    )


def _upsert_wide_table(
    messages: DataFrame, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Pivot the messages, upsert them into the wide table and return the updated table.

    ``messages`` must have a ``source`` column. If a message is corrected to a non-electrical type,
    its wide row is deleted and any seed row from ``data_dir`` that it overwrote is restored.
    """
    stored = cast_features_to_double(
        read_table(workspace.spark, str(data_dir), "ml_readings")
    )
    seed = stored.withColumn("source", F.lit("ml_readings"))
    table = workspace.table("ml_readings", seed=seed)
    with staged(
        workspace.spark, pivot_electrical_metrics(messages, "source")
    ) as updates:
        if not workspace.table("ml_readings").exists():
            return table.upsert(updates).read()
        non_electrical_ids = messages.filter("NOT type <=> 'electrical'").selectExpr(
            "msgid AS id"
        )
        return table.replace(
            updates.unionByName(seed.join(non_electrical_ids, "id", "left_semi")),
            non_electrical_ids,
        ).read()


def _publish_feature_vectors(
    wide_df: DataFrame, invalid: str, workspace: Workspace
) -> DataFrame:
    vectors = assemble_features(wide_df, invalid).drop(*FEATURES)
    stored = workspace.snapshot(FEATURE_VECTORS).replace(vectors).read()
    arrays_df = stored.withColumn("features", vector_to_array(F.col("features")))
    elements = {f"x{index}": F.col("features")[index] for index in range(len(FEATURES))}
    return arrays_df.withColumns(elements).drop("features")


@job
def electrical_wide_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Pivot electrical messages to one column per metric and upsert into the model input table."""
    messages = read_table(spark, data_dir, "messenger").withColumn(
        "source", F.lit("messenger")
    )
    return _upsert_wide_table(messages, data_dir, workspace or Workspace(spark)).drop(
        "source"
    )


@job
def session_features_table(
    spark: SparkSession,
    data_dir: str,
    speed_threshold: float = STARTUP_SPEED_THRESHOLD,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert per-session start-up time and water temperature statistics into the feature table."""
    features = extract_session_features(
        read_table(spark, data_dir, "messenger"), speed_threshold
    )
    return (workspace or Workspace(spark)).table("feature").upsert(features).read()


@job
def feature_vector_assembly(
    spark: SparkSession,
    data_dir: str,
    invalid: str = "error",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Store the wide electrical rows as feature vectors and return their elements as columns.

    A row with a null or NaN fails the job, unless ``invalid`` is "skip" or "keep".
    """
    wide_df = read_table(spark, data_dir, "ml_readings")
    return _publish_feature_vectors(wide_df, invalid, workspace or Workspace(spark))


def valid_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `feature_vector_assembly`, skipping rows with null or NaN features."""
    return feature_vector_assembly(spark, data_dir, invalid="skip")


@job
def wire_to_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    invalid: str = "error",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Ingest raw telemetry, upsert it into the wide table and store the feature vectors.

    ``source`` identifies each vector's input table. A wide row with a null or NaN fails the job,
    unless ``invalid`` is "skip" or "keep".
    """
    workspace = workspace or Workspace(spark)
    telemetry = TELEMETRY_FEED.table(workspace, data_dir)
    TELEMETRY_FEED.load(
        read_table(spark, data_dir, "broker_records"), telemetry, workspace
    )
    source = F.when(F.col("from_topic"), "broker_records").otherwise("messenger")
    messages = with_source_flag(telemetry.read()).withColumn("source", source)
    return _publish_feature_vectors(
        _upsert_wide_table(messages, data_dir, workspace), invalid, workspace
    )


def wire_to_valid_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `wire_to_feature_vectors`, skipping rows with null or NaN features."""
    return wire_to_feature_vectors(spark, data_dir, invalid="skip")


@job
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation for each electrical feature pair where both are finite."""
    df = cast_features_to_double(read_table(spark, data_dir, "ml_readings"))
    return compute_pairwise_statistics(df, itertools.combinations(FEATURES, 2)).drop(
        "mean", "deviation"
    )
