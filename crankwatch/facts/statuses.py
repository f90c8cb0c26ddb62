"""Connection status reports. They have no time field, so event time is parsed from the id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.functions.evaluation import evaluate_once
from crankwatch.functions.identifiers import id_time

ONLINE = "online"
OFFLINE = "offline"


def extract_status_reports(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a device, known status and timestamp ``at_ms``, keeping duplicates."""
    return (
        deliveries.filter(
            F.col("rpi").isNotNull() & F.col("status").isin(ONLINE, OFFLINE)
        )
        .withColumn("at_ms", evaluate_once(id_time("msgid")))
        .filter("at_ms IS NOT NULL")
    )


def extract_offline_reports(deliveries: DataFrame) -> DataFrame:
    """Return the `extract_status_reports` rows whose status is offline."""
    return extract_status_reports(deliveries).filter(F.col("status") == OFFLINE)


def status_events(deliveries: DataFrame) -> DataFrame:
    """Return distinct ``(rpi, at_ms, status)``. Sorting by these puts offline first on ties."""
    return (
        extract_status_reports(deliveries).select("rpi", "at_ms", "status").distinct()
    )


def disconnects(deliveries: DataFrame) -> DataFrame:
    """Return each distinct ``(rpi, at_ms)`` at which a device went offline."""
    return extract_offline_reports(deliveries).select("rpi", "at_ms").distinct()
