"""Left joins from a large fact table to a dimension table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.functions.evaluation import evaluate_once
from crankwatch.session import parallelism

_MAX_SALTS = 32


def left_join_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, few_facts: bool = False
) -> DataFrame:
    """Left join ``facts`` to ``dimension`` on ``join_key``.

    The dimension is broadcast only if its size is within the session's broadcast threshold.
    Otherwise a shuffle join is used, and adaptive query execution (AQE) splits skewed keys.
    Stateful streams do not support AQE, so the key is salted instead.

    With ``few_facts``, as in a micro-batch, a large dimension is first filtered to the fact keys.
    """
    if _fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_key, "left")
    if few_facts:
        dimension = dimension.join(
            facts.select(join_key).distinct(), join_key, "left_semi"
        )
    if not _can_use_aqe_skew_join(facts):
        return _salted_join(facts, dimension, join_key)
    # AQE only splits a skewed join that has its own shuffles. Reprojecting the key before and
    # after the join prevents an adjacent aggregation on that key from sharing them.
    reprojected_key = evaluate_once(F.col(join_key))
    return facts.join(
        dimension.withColumn(join_key, reprojected_key), join_key, "left"
    ).withColumn(join_key, reprojected_key)


def _salted_join(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    num_salts = min(parallelism(facts.sparkSession), _MAX_SALTS)
    hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    salted = facts.withColumn("_salt", F.pmod(F.hash(*hashable_cols), F.lit(num_salts)))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _can_use_aqe_skew_join(df: DataFrame) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    enabled = all(df.sparkSession.conf.get(name).lower() == "true" for name in settings)
    return enabled and not df.isStreaming
