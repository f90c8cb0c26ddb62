"""Operating modes: k-means clusters of the electrical features."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.learning.features import assemble_features, filter_complete_features
from crankwatch.learning.statistics import Scaling, fit_scaling, number, sum_of_squares
from crankwatch.metrics import FEATURES, POWER
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.workspace import Workspace

Centres = list[list[float]]

_ATTEMPTS = 5
_STEPS = 100
_MAX_REASSIGNED_FRACTION = 0.01
# K-means stops once no centre moves further than this many standard deviations.
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class OperatingModes:
    """Feature scaling and cluster centres used to assign new rows to operating modes."""

    scaling: Scaling
    centres: Centres

    def assign(self, df: DataFrame, mode: Column | None = None) -> DataFrame:
        """Replace the features with ``mode`` (default: nearest) and ``distance`` to its centre."""
        distance = F.sqrt(F.get(_squared_distances(self.centres), "mode"))
        mode = _nearest_centre(self.centres) if mode is None else mode
        assigned = self.scaling.apply(df).withColumn("mode", mode)
        return assigned.withColumn("distance", distance).drop(*FEATURES)


def fit_modes(scaled_df: DataFrame, count: int) -> Column:
    """Cluster the scaled rows and return an expression that assigns each row to a mode.

    With a poor initialisation, k-means wastes clusters on outliers and fits worse than a baseline
    of power quantile bins. In that case, retry with another seed and finally initialise from the
    baseline, which k-means can only improve. Raise RuntimeError if clustering does not converge.
    """
    bin_edges = scaled_df.approxQuantile(
        POWER, [index / count for index in range(1, count)], 1e-4
    )
    if not bin_edges:
        return F.lit(0)
    power_bin = sum((F.col(POWER) > edge).cast("int") for edge in bin_edges)
    centres, baseline_cost = _compute_centres_and_cost(scaled_df, power_bin, count)
    vectors = assemble_features(scaled_df).select("features")
    for seed in range(_ATTEMPTS):
        # The block solver fails if there are fewer distinct rows than clusters.
        model = KMeans(
            k=count, seed=seed, maxIter=_STEPS, tol=_TOLERANCE, solver="row"
        ).fit(vectors)
        if model.summary.trainingCost <= 0.99 * baseline_cost:
            centres = [list(centre) for centre in model.clusterCenters()]
            break
    return _iterate_kmeans(scaled_df, _nearest_centre(centres), count)


def _iterate_kmeans(scaled_df: DataFrame, mode: Column, count: int) -> Column:
    """Iterate k-means until at most ``_MAX_REASSIGNED_FRACTION`` of rows would change cluster."""
    for _ in range(_STEPS):
        next_mode = _nearest_centre(
            _compute_centres_and_cost(scaled_df, mode, count)[0]
        )
        if (
            scaled_df.agg(F.avg((mode != next_mode).cast("int"))).first()[0]
            <= _MAX_REASSIGNED_FRACTION
        ):
            return mode
        mode = next_mode
    raise RuntimeError(f"the operating modes did not settle within {_STEPS} steps")


def _compute_centres_and_cost(
    scaled_df: DataFrame, mode: Column, count: int
) -> tuple[Centres, float]:
    """Return the cluster centres and the total within-cluster sum of squares."""
    centre = F.expr(f"array({', '.join(f'avg({name})' for name in FEATURES)})")
    cost = F.expr(f"count(*) * ({' + '.join(f'var_pop({name})' for name in FEATURES)})")
    clusters = (
        scaled_df.withColumn("mode", mode).groupBy("mode").agg(centre, cost).collect()
    )
    centres_by_mode = {index: mean for index, mean, _ in clusters}
    overall_mean = [0.0] * len(FEATURES)
    return [centres_by_mode.get(index, overall_mean) for index in range(count)], sum(
        c for *_, c in clusters
    )


def _squared_distances(centres: Centres) -> Column:
    distances = [
        sum_of_squares(
            [f"{name} - {number(value)}" for name, value in zip(FEATURES, centre)]
        )
        for centre in centres
    ]
    return F.expr(f"array({', '.join(distances)})")


def _nearest_centre(centres: Centres) -> Column:
    indexed_distances = F.arrays_zip(
        _squared_distances(centres), F.lit(list(range(len(centres))))
    )
    return F.array_min(indexed_distances)["1"]


@job
def operating_modes(
    spark: SparkSession,
    data_dir: str,
    count: int = 4,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Cluster the electrical feature vectors into modes, such as start-up and heavy load.

    ``distance`` is the Euclidean distance from the standardised row to its cluster centre.
    """
    df = filter_complete_features(read_table(spark, data_dir, "ml_readings"))
    scaling = fit_scaling(df, FEATURES)
    mode = fit_modes(scaling.apply(df), count)
    centres, _ = _compute_centres_and_cost(scaling.apply(df), mode, count)
    model = OperatingModes(scaling, centres)
    (workspace or Workspace(spark)).model("operating_modes").save(model)
    return model.assign(df, mode)
