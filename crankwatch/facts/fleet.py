"""Device dimension lookups against the genset registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.operators.lookup import left_join_dimension

# Sentinel for a city, model or year that is missing from the registry.
UNKNOWN_MODEL = -1


def devices(gensets: DataFrame) -> DataFrame:
    """Map the genset table to the column names used by telemetry and reports."""
    return gensets.select(
        F.col("msgid").alias("rpi"),
        F.col("userid").alias("user_id"),
        "city",
        "size",
        F.col("type").cast("int").alias("model"),
        F.col("insatll").alias("installed_ms"),
    )


def with_device_columns(df: DataFrame, gensets: DataFrame, *columns: str) -> DataFrame:
    """Left join the given `devices` columns on ``rpi``. Unregistered devices get nulls."""
    return left_join_dimension(df, devices(gensets).select("rpi", *columns), "rpi")


def with_model(df: DataFrame, gensets: DataFrame) -> DataFrame:
    """Add the device's ``model``, defaulting to `UNKNOWN_MODEL`."""
    return with_device_columns(df, gensets, "model").fillna(UNKNOWN_MODEL, ["model"])


def enrich_batch_with_owner(batch: DataFrame, gensets: DataFrame) -> DataFrame:
    """Add ``user_id`` to a staged micro-batch without shuffling the entire registry."""
    return left_join_dimension(
        batch, devices(gensets).select("rpi", "user_id"), "rpi", few_facts=True
    )
