"""Genset ownership: current owners, ownership history and registry consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.fleet import devices
from crankwatch.facts.records import GENSET_TOPIC, filter_by_topics
from crankwatch.facts.runs import runs
from crankwatch.functions.times import hours
from crankwatch.operators.asof import asof_join
from crankwatch.operators.components import find_pointer_components
from crankwatch.operators.json_codec import decode_json
from crankwatch.operators.keyed import latest_by_key
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ordered import (
    OrderedGroups,
    preceding_sum,
    following,
    previous,
)
from crankwatch.plans.dimensions import build_city_dimension
from crankwatch.registry import job
from crankwatch.schemas import OWNERSHIP_CLAIM
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace


def build_ownership_claims(gensets: DataFrame, records: DataFrame) -> DataFrame:
    """Return one ownership claim per device (``rpi``) and timestamp (``claimed_ms``).

    The owner may be null. Duplicates resolve to the latest broker record, falling back to the
    stored row.
    """
    columns = ("msgid AS rpi", "time AS claimed_ms", "userid AS user_id")
    broker_claims = decode_json(
        filter_by_topics(records, GENSET_TOPIC), OWNERSHIP_CLAIM
    ).selectExpr(*columns, "seq")
    claims = broker_claims.unionByName(
        gensets.selectExpr(*columns), allowMissingColumns=True
    )
    key_cols = ["rpi", "claimed_ms"]
    return latest_by_key(claims.dropna(subset=key_cols), key_cols, ["seq"]).drop("seq")


def build_ownership_intervals(claims: DataFrame) -> DataFrame:
    """Collapse each device's consecutive claims with the same owner into SCD Type 2 intervals.

    ``claims`` should be materialized.
    """
    timeline = OrderedGroups.sized_on(claims, ["rpi"], ["claimed_ms"])
    lagged = timeline.annotate(claims, before=previous(F.struct("user_id")))
    changes = lagged.filter("before IS NULL OR before.user_id IS DISTINCT FROM user_id")
    intervals = timeline.annotate(
        changes, older=preceding_sum(F.lit(1)), to=following("claimed_ms")
    )
    return intervals.select(
        F.col("rpi").alias("device"),
        (F.zeroifnull("older") + 1).cast("int").alias("version"),
        F.col("user_id").alias("userid"),
        F.col("claimed_ms").alias("valid_from"),
        F.col("to").alias("valid_to"),
    )


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    gensets = read_table(spark, data_dir, "gensets")
    return materialize(
        build_ownership_claims(gensets, read_table(spark, data_dir, "broker_records"))
    )


@job
def owner_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each telemetry message with the device's owner and the owner's city.

    The dimension tables are joined first, so the telemetry is only joined once.
    """
    users = read_table(spark, data_dir, "user_profiles").selectExpr(
        "msgid AS user_id", "name AS user_name", "city AS city_id"
    )
    cities = build_city_dimension(read_table(spark, data_dir, "map_lines"))
    users_with_city = left_join_dimension(
        users, cities.selectExpr("id AS city_id", "name AS city_name"), "city_id"
    )
    device_owners = devices(read_table(spark, data_dir, "gensets")).select(
        "rpi", "user_id"
    )
    owner_lookup = materialize(
        left_join_dimension(device_owners, users_with_city, "user_id")
    )
    messages = read_table(spark, data_dir, "messenger").select("msgid", "rpi")
    enriched = left_join_dimension(messages, owner_lookup, "rpi")
    return enriched.select(
        "msgid", "rpi", "user_id", "user_name", "city_id", "city_name"
    )


@job
def ownership_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rebuild each genset's ownership history, since the registry table overwrites past owners."""
    table = (workspace or Workspace(spark)).snapshot("ownership_history")
    return table.replace(
        build_ownership_intervals(_read_claims(spark, data_dir))
    ).read()


@job
def run_hours_by_owner_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum run hours per user, attributing each run to the genset's owner as of its start time."""
    device_runs = runs(
        read_table(spark, data_dir, "messenger").filter("rpi IS NOT NULL")
    )
    device_runs = materialize(
        device_runs.select("msgid", "rpi", "begin_ms", "length_ms")
    )
    claims = _read_claims(spark, data_dir)
    return (
        asof_join(device_runs, claims, "rpi", "begin_ms", "claimed_ms", row_id="msgid")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("rpi").alias("devices"),
            hours(F.sum("length_ms")).alias("hours"),
        )
    )


@job
def registry_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity issues between telemetry, gensets and users.

    Broken references cause activity to be left out of the rollups.
    """
    registered = devices(read_table(spark, data_dir, "gensets"))
    profiles = read_table(spark, data_dir, "user_profiles")

    reporting_devices = (
        read_table(spark, data_dir, "messenger").select("rpi").dropna().distinct()
    )
    telemetry_issues = reporting_devices.join(
        registered, "rpi", "left_anti"
    ).selectExpr(
        "'unregistered_device' AS issue",
        "rpi AS subject",
        "CAST(NULL AS STRING) AS other",
    )

    user_cities = profiles.selectExpr(
        "msgid AS user_id", "city AS home", "true AS has_profile"
    )
    genset_issues = left_join_dimension(registered, user_cities, "user_id").selectExpr(
        """CASE
            WHEN user_id IS NULL THEN 'no_owner'
            WHEN has_profile IS NULL THEN 'unknown_owner'
            WHEN city != home THEN 'city_differs'
        END AS issue""",
        "rpi AS subject",
        "user_id AS other",
    )

    user_devices = profiles.selectExpr("msgid", "generator_id AS rpi").dropna()
    device_owners = registered.selectExpr("rpi", "user_id", "true AS known")
    user_issues = left_join_dimension(user_devices, device_owners, "rpi").selectExpr(
        """CASE
            WHEN known IS NULL THEN 'unknown_device'
            WHEN user_id != msgid THEN 'owner_differs'
        END AS issue""",
        "msgid AS subject",
        "rpi AS other",
    )
    return (
        telemetry_issues.unionByName(genset_issues)
        .unionByName(user_issues)
        .filter("issue IS NOT NULL")
    )


@job
def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and gensets linked by ownership or device references.

    A genset has at most one owner and a user references at most one device, so each node has at
    most one outgoing edge.
    """
    device_edges = read_table(spark, data_dir, "gensets").selectExpr(
        "concat('device:', msgid) AS node", "concat('user:', userid) AS target"
    )
    user_edges = read_table(spark, data_dir, "user_profiles").selectExpr(
        "concat('user:', msgid) AS node", "concat('device:', generator_id) AS target"
    )
    nodes = find_pointer_components(device_edges.unionByName(user_edges))
    nodes = nodes.withColumn("kind", F.substring_index("node", ":", 1))
    components = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count_if(F.col("kind") == "user").alias("users"),
        F.count_if(F.col("kind") == "device").alias("devices"),
    )
    return left_join_dimension(nodes, components, "component").selectExpr(
        "kind",
        "substring(node, length(kind) + 2) AS id",
        "group_id",
        "users",
        "devices",
    )
