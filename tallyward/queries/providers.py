"""Queries for provider KPIs, scores and segments."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims import providers, segmentation
from tallyward.operators.claims.providers import PROVIDER_KEY
from tallyward.queries.claims import claims_benchmarked, claims_clean
from tallyward.sources.scratch import materialize

WATCHED_REGIONS = ("Coastal", "Highland")


def _select_added_columns(enriched_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Select the provider key and the columns that a transformation appended to ``original_df``."""
    return enriched_df.select(
        *PROVIDER_KEY, *enriched_df.columns[len(original_df.columns) :]
    )


def provider_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, cost, denial, PMPM and benchmark KPIs for each provider."""
    return providers.provider_kpis(claims_benchmarked(spark, data_dir))


def provider_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's relative cost efficiency, rank and financial risk."""
    kpis = provider_kpis(spark, data_dir).drop("unique_members")
    return _select_added_columns(providers.with_efficiency(kpis), kpis)


def provider_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's risk score (0-100), tier, benchmark deviation and high-cost flag."""
    kpis = materialize(provider_kpis(spark, data_dir).drop("unique_members"))
    return providers.with_risk_scores(kpis).select(*providers.RISK_REPORT_COLUMNS)


def provider_rank_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score provider risk using percentile ranks rather than scaled values."""
    return providers.compute_percentile_risk_scores(claims_benchmarked(spark, data_dir))


def provider_leaderboards(
    spark: SparkSession,
    data_dir: str,
    regions: Collection[str] = WATCHED_REGIONS,
    tiers: Collection[str] = (),
) -> DataFrame:
    """Return the top providers by paid amount, variance and risk, plus a watchlist for the given regions and tiers."""
    kpis = materialize(provider_kpis(spark, data_dir).drop("unique_members"))
    return providers.build_leaderboards(
        providers.with_risk_scores(kpis), regions, tiers
    )


def provider_segments(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Return each provider's cluster assignment and the cluster's business label."""
    scored_kpis = providers.with_efficiency(
        provider_kpis(spark, data_dir).drop("unique_members")
    )
    features = scored_kpis.select(*PROVIDER_KEY, *segmentation.FEATURES)
    return _select_added_columns(
        segmentation.with_segments(features, num_clusters, seed), features
    )


def denial_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of provider denial rates."""
    return providers.denial_rate_histogram(claims_clean(spark, data_dir))
