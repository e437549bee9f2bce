"""Queries for anomaly detection, the claim review model and executive KPIs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims import anomalies, providers, summaries
from tallyward.operators.relational import union_all
from tallyward.plans import claim_review
from tallyward.plans.claims_reporting import SharedAggregates
from tallyward.queries.claims import claims_benchmarked, claims_clean
from tallyward.session import run_concurrently
from tallyward.sources.scratch import materialize, new_scratch_path
from tallyward.sources.tables import read_table

# These queries scan the claims multiple times and materialize only the columns they need.
_CLAIM_COLUMNS = ("claim_id", "row_id", "provider_id", "service_month", "billed_amount")
_MONTH_COLUMNS = (
    "member_id",
    "allowed_amount",
    "paid_amount",
    "member_responsibility",
    "denial_flag",
    "member_months",
)
_PROVIDER_COLUMNS = (
    "provider_name",
    "region",
    "payer",
    "service_category",
    "medicare_benchmark_amount",
)


def _materialize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        claims_benchmarked(spark, data_dir).select(
            *_CLAIM_COLUMNS, *_MONTH_COLUMNS, *_PROVIDER_COLUMNS
        )
    )


def anomaly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 150 largest claims whose billed amount is a statistical outlier."""
    return anomalies.find_high_billed_claims(
        materialize(claims_clean(spark, data_dir).select(*_CLAIM_COLUMNS))
    )


def anomaly_review_queue(
    spark: SparkSession, data_dir: str, severities: Collection[str] = ()
) -> DataFrame:
    """Build a review queue of claim, provider and monthly anomalies of the given severities, most severe first."""
    claims = _materialize_claims(spark, data_dir)
    kpis = providers.provider_kpis(claims).drop("unique_members")
    detectors = {
        "claims": lambda: anomalies.detect_claim_anomalies(claims),
        "providers": lambda: anomalies.detect_provider_anomalies(
            providers.with_efficiency(kpis)
        ),
        "months": lambda: anomalies.detect_monthly_anomalies(
            summaries.monthly_trends(claims)
        ),
    }
    return anomalies.build_review_queue(
        list(run_concurrently(spark, detectors).values()), severities
    )


def anomaly_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by service month."""
    claims = materialize(
        claims_clean(spark, data_dir).select(*_CLAIM_COLUMNS, *_MONTH_COLUMNS)
    )
    findings = [
        anomalies.detect_claim_anomalies(claims),
        anomalies.detect_monthly_anomalies(summaries.monthly_trends(claims)),
    ]
    return anomalies.count_findings_by_month(union_all(findings))


def anomaly_threshold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims, providers and months that exceed the fixed anomaly thresholds."""
    return anomalies.find_threshold_candidates(_materialize_claims(spark, data_dir))


def claim_review_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model, save it under ``output`` and predict each claim's probability of a confirmed billing issue."""
    claims = _materialize_claims(spark, data_dir)
    reviews = read_table(spark, data_dir, "claim_reviews")
    return claim_review.train_and_score(
        claims, reviews, output or new_scratch_path(spark, "claim-review")
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute executive KPIs from trends, forecasts, provider risk, cost drivers, anomalies and scenarios."""
    return SharedAggregates(
        _materialize_claims(spark, data_dir), count_members=False
    ).headlines()
