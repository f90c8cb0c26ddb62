"""Broker records: raw deliveries with ``seq``, ``topic``, ``payload`` and ``received_ms``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crankwatch.operators.json_codec import decode_json
from crankwatch.schemas import KEYED_MESSAGE, TELEMETRY

# Topics that devices and the registry publish to.
TELEMETRY_TOPIC = "messenger"
STATUS_TOPIC = "status"
USER_TOPIC = "user"
GENSET_TOPIC = "generator"
DOCUMENT_TOPIC = "mongodb"

DEVICE_TOPICS = (TELEMETRY_TOPIC, STATUS_TOPIC)

# Header that links a republished record to its source delivery.
SEQ_HEADER = "seq BIGINT"

ROUTED = "routed"
NO_KEY = "no_key"
BAD_JSON = "bad_json"


def filter_by_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Return records whose topic exactly matches one of ``topics``."""
    return records.filter(F.col("topic").isin(*topics))


def validate_records(
    records: DataFrame, schema: StructType = KEYED_MESSAGE
) -> DataFrame:
    """Add the payload's fields and an ``outcome``: routed, no_key (no ``msgid``) or bad_json."""
    outcome = F.when(~F.col("is_object"), BAD_JSON).when(F.isnull("msgid"), NO_KEY)
    decoded = decode_json(records, schema)
    return decoded.withColumn("outcome", outcome.otherwise(ROUTED)).drop("is_object")


def filter_valid_records(validated_records: DataFrame) -> DataFrame:
    """Filter the `validate_records` output to payloads that are JSON objects with a message key."""
    return validated_records.filter(F.col("outcome") == ROUTED).drop("outcome")


def get_quarantine_records(validated_records: DataFrame) -> DataFrame:
    """Return invalid records in their raw form, with the rejection reason."""
    invalid_records = validated_records.filter(F.col("outcome") != ROUTED)
    return invalid_records.select("seq", "topic", "payload", "received_ms", "outcome")


def parse_telemetry_deliveries(records: DataFrame) -> DataFrame:
    """Parse valid telemetry messages, returning one row per delivery with its ``seq``."""
    messages = filter_valid_records(
        validate_records(filter_by_topics(records, TELEMETRY_TOPIC), TELEMETRY)
    )
    return messages.select("seq", *TELEMETRY.names)
