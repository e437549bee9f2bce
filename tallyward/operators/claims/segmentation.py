"""Provider segmentation: k-means on cost, denial and benchmark features, with a business label per cluster."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from tallyward.functions.expressions import (
    named_columns,
    quoted,
    standard_deviation,
    z_score,
)
from tallyward.operators.claims.providers import PROVIDER_KEY
from tallyward.operators.relational import aggregate_as_scalar
from tallyward.session import run_concurrently
from tallyward.sources.scratch import materialize, materialize_with_size

FEATURES = (
    "total_paid",
    "average_cost_per_claim",
    "reimbursement_rate",
    "denial_rate",
    "pmpm_contribution",
    "benchmark_variance_pct",
    "efficiency_score",
)
# Each label is assigned to the cluster that maximizes its expression; earlier labels take precedence.
_SEGMENT_CRITERIA = {
    "High-cost provider segment": "avg(total_paid)",
    "Denial-risk provider segment": "avg(denial_rate)",
    "Efficient provider segment": "-avg(efficiency_score)",
    "Benchmark-variance segment": "abs(avg(benchmark_variance_pct))",
}
_DEFAULT_SEGMENT = "Moderate-risk provider segment"
_PROVIDERS_PER_PARTITION = 100_000
# Features have unit variance, so a centroid that moves less than this has converged.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def with_segments(
    providers: DataFrame, num_clusters: int = 4, seed: int = 42, restarts: int = 10
) -> DataFrame:
    """Add ``provider_cluster`` and ``provider_segment`` to provider KPIs that include an efficiency score.

    Uses the restart with the lowest training cost. Results are deterministic for the same rows and seed,
    regardless of partitioning. Fewer clusters are returned only if there are too few distinct feature vectors.
    """
    if num_clusters < 1 or restarts < 1:
        raise ValueError("There must be at least one cluster and one restart.")
    materialized = materialize_with_size(providers)
    features_df = _standardise_features(
        materialized.frame, partitions=materialized.size // _PROVIDERS_PER_PARTITION + 1
    )
    effective_k = features_df.select("features").distinct().limit(num_clusters).count()
    if effective_k < 2:
        clustered_df = features_df.select("*", *named_columns(provider_cluster="0"))
    else:
        clustered_df = _fit_best_model(
            features_df, effective_k, seed, restarts
        ).transform(features_df)
    return clustered_df.select(
        *providers.columns, *_build_segment_columns(clustered_df)
    )


def _build_segment_columns(clustered_df: DataFrame) -> list[Column]:
    """Build zero-based ID and label columns for non-empty clusters. Collects one row per cluster to the driver."""
    profiles = (
        clustered_df.groupBy("provider_cluster")
        .agg(*named_columns(**_SEGMENT_CRITERIA))
        .collect()
    )
    profiles.sort(key=lambda profile: profile.provider_cluster)
    cluster_ids_sql = ", ".join(str(profile.provider_cluster) for profile in profiles)
    index_expr = f"int(array_position(array({cluster_ids_sql}), provider_cluster)) - 1"
    segment_expr = f"string(get(array({', '.join(map(quoted, _label_clusters(profiles)))}), {index_expr}))"
    return named_columns(provider_cluster=index_expr, provider_segment=segment_expr)


def _standardise_features(providers: DataFrame, partitions: int) -> DataFrame:
    """Add a vector of z-scored features.

    K-means samples per partition, so rows are repartitioned and sorted by key for reproducibility.
    """
    imputed_features = {feature: f"coalesce({feature}, 0D)" for feature in FEATURES}
    moments = {f"mean_{name}": f"avg({sql})" for name, sql in imputed_features.items()}
    moments |= {
        f"deviation_{name}": standard_deviation(sql)
        for name, sql in imputed_features.items()
    }
    z_scores = (
        z_score(sql, f"_moments.mean_{name}", f"_moments.deviation_{name}")
        for name, sql in imputed_features.items()
    )
    feature_vector = array_to_vector(
        expr("array({})".format(", ".join(f"round({score}, 9)" for score in z_scores)))
    )
    features_df = providers.withColumn(
        "_moments", aggregate_as_scalar(providers, **moments)
    ).withColumn("features", feature_vector)
    partitioned_df = (
        features_df.drop("_moments")
        .repartition(partitions, *PROVIDER_KEY)
        .sortWithinPartitions(*PROVIDER_KEY)
    )
    return materialize(partitioned_df)


def _fit_best_model(
    features_df: DataFrame, num_clusters: int, seed: int, restarts: int
) -> KMeansModel:
    """Return the model with the lowest training cost. Costs are rounded so ties go to the earliest restart."""
    vectors_df = features_df.select("features")

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed * restarts + restart,
            initSteps=num_clusters,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
            predictionCol="provider_cluster",
        ).fit(vectors_df)

    models = run_concurrently(
        features_df.sparkSession,
        {str(restart): partial(fit, restart) for restart in range(restarts)},
    )
    return min(
        models.values(), key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )


def _label_clusters(profiles: Sequence[Row]) -> list[str]:
    """Return each cluster's segment label in profile order. Ties go to the earlier cluster."""
    labels_by_index: dict[int, str] = {}
    for label in _SEGMENT_CRITERIA:
        candidates = [
            index
            for index, profile in enumerate(profiles)
            if profile[label] is not None
        ]
        if candidates:
            labels_by_index.setdefault(
                max(candidates, key=lambda index: profiles[index][label]), label
            )
    return [
        labels_by_index.get(index, _DEFAULT_SEGMENT) for index in range(len(profiles))
    ]
