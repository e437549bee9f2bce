"""Executive summary KPIs."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, quoted
from tallyward.operators.claims.forecast import forecast
from tallyward.operators.claims.providers import PROVIDER_KEY
from tallyward.operators.claims.reimbursement import ABOVE_BENCHMARK
from tallyward.operators.relational import combine_single_rows, get_top_rows


def _latest_month_kpis(monthly: DataFrame) -> DataFrame:
    def get_latest(column: str, position: int = 1) -> str:
        return f"max({column}) FILTER (WHERE position = {position})"

    prior_paid = get_latest("total_paid", position=2)
    kpi_aggs = named_columns(
        latest_month=get_latest("service_month"),
        **{
            column: get_latest(column)
            for column in ("total_paid", "total_claims", "pmpm", "denial_rate")
        },
        paid_change=f"try_divide({get_latest('total_paid')} - {prior_paid}, {prior_paid})",
    )
    return get_top_rows(monthly, 2, ["-unix_date(service_month)"]).agg(*kpi_aggs)


def _top_by_measure(column: str, measure: str, *tie_breakers: str) -> str:
    return f"min_by({column}, struct(-{measure}, {', '.join(tie_breakers)})) FILTER (WHERE {measure} IS NOT NULL)"


def executive_kpis(
    *,
    monthly: DataFrame,
    scored_providers: DataFrame,
    cost_drivers: DataFrame,
    benchmarking: DataFrame,
    findings: DataFrame,
    scenario_summary: DataFrame,
) -> DataFrame:
    """Combine the main KPIs from each report into one row. The result is empty if there are no claims."""
    forecast_aggs = named_columns(
        next_paid_forecast="max(forecast_value) FILTER (WHERE metric = 'total_paid')",
        next_pmpm_forecast="max(forecast_value) FILTER (WHERE metric = 'pmpm')",
    )
    provider_aggs = named_columns(
        top_paid_provider_id=_top_by_measure(
            "provider_id", "total_paid", *PROVIDER_KEY
        ),
        highest_risk_provider_id=_top_by_measure(
            "provider_id", "provider_risk_score", *PROVIDER_KEY
        ),
        highest_risk_score="max(provider_risk_score)",
        high_risk_provider_count="count_if(provider_risk_tier IN ('Critical', 'High'))",
    )
    scenario_aggs = named_columns(
        top_scenario_name=_top_by_measure(
            "scenario_name", "abs(dollar_impact)", "scenario_name"
        ),
        top_scenario_impact=_top_by_measure(
            "dollar_impact", "abs(dollar_impact)", "scenario_name"
        ),
    )
    kpi_dfs = [
        _latest_month_kpis(monthly),
        forecast(monthly, horizon=1).agg(*forecast_aggs),
        scored_providers.agg(*provider_aggs),
        cost_drivers.agg(*named_columns(top_driver_paid_share="max(paid_share)")),
        benchmarking.agg(
            *named_columns(
                above_benchmark_count=f"count_if(benchmark_flag = {quoted(ABOVE_BENCHMARK)})"
            )
        ),
        findings.agg(*named_columns(high_anomaly_count="count_if(severity = 'High')")),
        scenario_summary.agg(*scenario_aggs),
    ]
    return combine_single_rows(kpi_dfs).dropna(subset="latest_month")
