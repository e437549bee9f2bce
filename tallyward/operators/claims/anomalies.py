"""Anomaly detection for claims, providers and monthly trends.

Comparing rows with table-level statistics takes two passes, so claims and providers should be materialized first.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallyward.functions.expressions import (
    multiselect_filter,
    double_literal,
    exceeds,
    case_when,
    named_columns,
    at_least,
    named_struct,
    standard_deviation,
    z_score,
)
from tallyward.operators.claims.measures import summarise
from tallyward.operators.ranking import compute_exact_quantiles
from tallyward.operators.relational import aggregate_as_scalar, union_all, window

_HIGH_BILLED = "'High billed claim'"
_PROVIDER_RISK = "'Provider financial risk'"
_CLAIM_Z_LIMIT = 4
_GROUP_Z_LIMIT = 2
_VARIANCE_LIMIT = 0.25


def with_z_score(df: DataFrame, column: str) -> DataFrame:
    """Add the column's population ``z_score`` over the whole table."""
    stats = aggregate_as_scalar(
        df, mean=f"avg({column})", deviation=standard_deviation(column)
    )
    z_score_expr = z_score(column, "_spread.mean", "_spread.deviation")
    return df.withColumn("_spread", stats).select(
        *df.columns, *named_columns(z_score=z_score_expr)
    )


def with_iqr_outlier_flag(
    df: DataFrame, column: str, multiplier: float = 1.5
) -> DataFrame:
    """Add ``outside_fences``, flagging values more than ``multiplier`` interquartile ranges below Q1 or above Q3."""
    quartiles = compute_exact_quantiles(df, column, interpolate=True, q1=0.25, q3=0.75)
    iqr_margin = f"{double_literal(multiplier)} * (q3 - q1)"
    bounds = quartiles.selectExpr(
        named_struct(
            low=f"round(q1 - {iqr_margin}, 8)", high=f"round(q3 + {iqr_margin}, 8)"
        )
    )
    outlier_flag = named_columns(
        outside_fences=f"{column} < _fences.low OR {column} > _fences.high"
    )
    return df.withColumn("_fences", bounds.scalar()).select(*df.columns, *outlier_flag)


def find_high_billed_claims(claims: DataFrame, limit: int = 150) -> DataFrame:
    """Return the highest-billed claims among the z-score or IQR outliers."""
    scored_claims = with_iqr_outlier_flag(
        with_z_score(claims, "billed_amount"), "billed_amount", multiplier=3
    )
    outliers = scored_claims.filter(
        f"{exceeds('z_score', _CLAIM_Z_LIMIT)} OR outside_fences"
    )
    severity = case_when({"High": exceeds("z_score", 5)}, otherwise="Medium")
    top_outliers = outliers.orderBy(desc("billed_amount"), "row_id", "claim_id").limit(
        limit
    )
    return top_outliers.select(
        "claim_id",
        "provider_id",
        "service_month",
        "billed_amount",
        "z_score",
        *named_columns(severity=severity),
    )


def detect_claim_anomalies(claims: DataFrame) -> DataFrame:
    """Return the results of :func:`find_high_billed_claims` as review queue rows."""
    return find_high_billed_claims(claims).select(
        *named_columns(
            anomaly_type=_HIGH_BILLED,
            entity_type="'claim'",
            entity_id="claim_id",
            service_month="service_month",
            metric="'billed_amount'",
            metric_value="billed_amount",
            severity="severity",
            rationale="format_string('Billed $%,.2f, %.2f standard deviations from the mean.', billed_amount, z_score)",
        )
    )


def detect_provider_anomalies(providers: DataFrame) -> DataFrame:
    """Return review queue rows for risky providers, based on their metrics and efficiency scores."""
    risk_conditions = [
        exceeds("z_score", _GROUP_Z_LIMIT),
        exceeds("abs(benchmark_variance_pct)", _VARIANCE_LIMIT),
        "financial_risk = 'High'",
    ]
    rationale = """concat_ws('; ',
        format_string('%.1f%% of claims denied (z-score %.2f)', 100 * denial_rate, z_score),
        concat('allowed amounts ', format_number(100 * benchmark_variance_pct, 1), '% off benchmark'),
        concat('$', format_number(pmpm_contribution, 2), ' per member per month'))"""
    flagged_providers = with_z_score(providers, "denial_rate").filter(
        " OR ".join(risk_conditions)
    )
    return flagged_providers.select(
        *named_columns(
            anomaly_type=_PROVIDER_RISK,
            entity_type="'provider'",
            entity_id="provider_id",
            service_month="date(NULL)",
            metric="'composite_provider_risk'",
            metric_value="efficiency_score",
            severity="financial_risk",
            rationale=rationale,
        )
    )


def _monthly_z_scores(monthly: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute monthly z-scores per metric. Each window partition is bounded at one row per calendar month."""
    series = monthly.unpivot("service_month", list(metrics), "metric", "value")
    metric_window = window(["metric"])
    z_score_expr = z_score(
        "value",
        f"avg(value) {metric_window}",
        standard_deviation("value", metric_window),
    )
    return series.select("*", *named_columns(z_score=z_score_expr))


def detect_monthly_anomalies(monthly: DataFrame) -> DataFrame:
    """Return review queue rows for months whose paid amount, PMPM or denial rate is a z-score outlier."""
    scored_months = _monthly_z_scores(monthly, ["total_paid", "pmpm", "denial_rate"])
    return scored_months.filter(exceeds("abs(z_score)", _GROUP_Z_LIMIT)).select(
        *named_columns(
            anomaly_type="'Monthly trend break'",
            entity_type="'month'",
            entity_id="string(service_month)",
            service_month="service_month",
            metric="metric",
            metric_value="value",
            severity=case_when(
                {"High": exceeds("abs(z_score)", 2.5)}, otherwise="Medium"
            ),
            rationale="format_string('%s was %,.4f, %.2f standard deviations from the mean.', metric, value, z_score)",
        )
    )


def build_review_queue(
    findings: Sequence[DataFrame], severities: Collection[str] = ()
) -> DataFrame:
    """Union the findings, filter to the selected severities and sort the most severe first."""
    severity_rank = expr("array_position(array('High', 'Medium', 'Low'), severity)")
    queue = union_all(findings).filter(multiselect_filter("severity", severities))
    return queue.orderBy(severity_rank, "anomaly_type", "entity_id", "metric")


def count_findings_by_month(findings: DataFrame) -> DataFrame:
    """Count findings per service month. Provider findings have no month and are excluded."""
    counts = named_columns(
        anomaly_count="count(*)", high_severity_count="count_if(severity = 'High')"
    )
    return findings.dropna(subset="service_month").groupBy("service_month").agg(*counts)


def find_threshold_candidates(claims: DataFrame) -> DataFrame:
    """Return all claims, providers and months that breach the fixed thresholds, with no row limit."""
    high_billed_claims = with_z_score(claims, "billed_amount").filter(
        exceeds("z_score", _CLAIM_Z_LIMIT)
    )
    providers = summarise(
        claims,
        ["provider_id", "provider_name"],
        ["denial_rate", "benchmark_variance_pct"],
    )
    risky_providers = providers.filter(
        f"{at_least('denial_rate', 0.18)} OR {at_least('abs(benchmark_variance_pct)', _VARIANCE_LIMIT)}"
    )
    scored_months = _monthly_z_scores(
        summarise(claims, ["service_month"], ["pmpm"]), ["pmpm"]
    )
    pmpm_spikes = scored_months.filter(exceeds("abs(z_score)", _GROUP_Z_LIMIT))

    def to_candidates(
        df: DataFrame,
        anomaly_type: str,
        id_expr: str,
        value_expr: str,
        z_score_expr: str = "z_score",
    ) -> DataFrame:
        return df.select(
            *named_columns(
                anomaly_type=anomaly_type,
                entity_id=id_expr,
                metric_value=value_expr,
                z_score=z_score_expr,
            )
        )

    return union_all(
        [
            to_candidates(
                high_billed_claims, _HIGH_BILLED, "claim_id", "billed_amount"
            ),
            to_candidates(
                risky_providers,
                _PROVIDER_RISK,
                "provider_id",
                "benchmark_variance_pct",
                z_score_expr="double(NULL)",
            ),
            to_candidates(
                pmpm_spikes, "'Monthly PMPM spike'", "string(service_month)", "value"
            ),
        ]
    )
