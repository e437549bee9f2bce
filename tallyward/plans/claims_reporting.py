"""Flat-claims reporting job: clean and benchmark claims, then publish analyses, forecasts and scenarios."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyward.functions.expressions import named_columns
from tallyward.operators.claims import (
    anomalies,
    benchmarks,
    providers,
    reimbursement,
    scenarios,
    summaries,
)
from tallyward.operators.claims.executive import executive_kpis
from tallyward.operators.claims.forecast import forecast
from tallyward.operators.claims.segmentation import with_segments
from tallyward.operators.metrics import compute_control_totals
from tallyward.operators.relational import union_all
from tallyward.plans.inputs import load_benchmarked_claims
from tallyward.session import run_concurrently, memoize
from tallyward.sources.benchmark_files import read_provider_services
from tallyward.sources.scratch import materialize, staging
from tallyward.sources.sinks import TableWriter

_LOG = logging.getLogger(__name__)
_CONTROL_COLUMNS = ("paid_amount", "total_paid", "simulated_paid_amount")
# Compress only the claim-level table, which is several times larger than all the reports combined.
_COMPRESSIONS = {"claims_benchmarked": "gzip"}
_SCENARIOS = {
    "scenario_rate_change": scenarios.rate_change,
    "scenario_utilization_change": scenarios.utilization_change,
    "scenario_contract_change": scenarios.contract_change,
    "scenario_benchmark_alignment": scenarios.benchmark_alignment,
}
# Ascending sort keys per report: month first, then the primary measure, negated to sort it descending.
_SORT_COLUMNS = {
    "monthly_trends": ["service_month"],
    "claims_summary_by_month": ["service_month"],
    "utilization_summary": ["service_month", "-pmpm", "service_category"],
    "forecast_monthly_metrics": ["forecast_month", "metric"],
    "provider_kpis": ["-total_paid", *providers.PROVIDER_KEY],
    "provider_risk_scores": ["-provider_risk_score", *providers.PROVIDER_KEY],
    "reimbursement_benchmarking": ["-benchmark_variance_amount", "provider_id"],
    "cost_drivers": ["-total_paid", "provider_id"],
    **dict.fromkeys(_SCENARIOS, ["risk_rank", *scenarios.EXPOSURE_KEY]),
}


class SharedAggregates:
    """Lazily computed aggregates of materialized, benchmarked claims, shared across reports.

    Counting distinct members per provider requires an extra shuffle, and only the provider report needs it.
    """

    def __init__(self, claims: DataFrame, *, count_members: bool = True) -> None:
        unused_columns = () if count_members else ("unique_members",)
        self.claims = claims
        self.provider_kpis = memoize(
            lambda: materialize(providers.provider_kpis(claims).drop(*unused_columns))
        )
        self.monthly = memoize(lambda: materialize(summaries.monthly_trends(claims)))
        self.benchmarking = memoize(
            lambda: materialize(reimbursement.benchmarking(claims))
        )
        self.cost_drivers = memoize(lambda: reimbursement.cost_drivers(claims))
        self.exposures = memoize(
            lambda: materialize(scenarios.aggregate_exposure(claims))
        )
        self.scored_providers = memoize(self._scored_providers)
        self.findings = memoize(self._findings)
        self.scenario_summary = memoize(self._scenario_summary)

    def reports(self) -> dict[str, Callable[[], DataFrame]]:
        """Return builders for the trend, benchmark, scenario and anomaly reports, keyed by report name."""

        def build_ranked_scenario(
            scenario: Callable[[DataFrame], DataFrame],
        ) -> DataFrame:
            return scenarios.with_risk_rank(scenario(self.exposures()))

        return {
            "reimbursement_benchmarking": self.benchmarking,
            "utilization_summary": lambda: summaries.utilization_summary(self.claims),
            "monthly_trends": self.monthly,
            "forecast_monthly_metrics": lambda: forecast(self.monthly()),
            "cost_drivers": self.cost_drivers,
            **{
                name: partial(build_ranked_scenario, scenario)
                for name, scenario in _SCENARIOS.items()
            },
            "scenario_summary": self.scenario_summary,
            "anomaly_review_queue": lambda: anomalies.build_review_queue(
                [self.findings()]
            ),
        }

    def headlines(self) -> DataFrame:
        """Compute the executive KPIs."""
        input_builders = {
            "findings": self.findings,
            "scored_providers": self.scored_providers,
            "scenario_summary": self.scenario_summary,
            "monthly": self.monthly,
            "cost_drivers": self.cost_drivers,
            "benchmarking": self.benchmarking,
        }
        return executive_kpis(
            **run_concurrently(self.claims.sparkSession, input_builders)
        )

    def _scored_providers(self) -> DataFrame:
        return providers.with_efficiency(
            providers.with_risk_scores(self.provider_kpis())
        )

    def _findings(self) -> DataFrame:
        detectors = {
            "providers": lambda: anomalies.detect_provider_anomalies(
                self.scored_providers()
            ),
            "claims": lambda: materialize(
                anomalies.detect_claim_anomalies(self.claims)
            ),
            "months": lambda: anomalies.detect_monthly_anomalies(self.monthly()),
        }
        return materialize(
            union_all(run_concurrently(self.claims.sparkSession, detectors).values())
        )

    def _scenario_summary(self) -> DataFrame:
        return materialize(
            scenarios.summary(scenarios.build_standard_scenarios(self.exposures()))
        )


def publish_report(
    publisher: TableWriter, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write a report as CSV under ``tables``, sorted if it has sort keys, and return the written data."""
    report = build()
    if name in _SORT_COLUMNS:
        # orderBy samples its input before sorting, so materialize to avoid computing the report twice.
        report = materialize(report).orderBy(
            *(expr(key).asc_nulls_last() for key in _SORT_COLUMNS[name])
        )
    return publisher.csv(f"tables/{name}", report, _COMPRESSIONS.get(name))


def _get_report_builders(
    aggregates: SharedAggregates, services: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each published table, starting with the one with the longest dependency chain."""
    claims = aggregates.claims
    return {
        "provider_kpis": lambda: with_segments(aggregates.scored_providers()),
        "claims_benchmarked": lambda: claims,
        "provider_service_benchmarks": lambda: benchmarks.compute_service_benchmarks(
            services
        ),
        "high_utilization_segments": lambda: summaries.rank_segments_by_utilization(
            claims
        ),
        **{
            f"claims_summary_by_{dimension}": partial(
                summaries.claims_summary, claims, columns
            )
            for dimension, columns in summaries.DIMENSIONS.items()
        },
        **aggregates.reports(),
    }


def _record_benchmark_sources(publisher: TableWriter, claims: DataFrame) -> None:
    """Write and log the claim count for each of the three benchmark sources."""
    counts = claims.groupBy("benchmark_source").agg(
        *named_columns(claims_processed="count(*)")
    )
    counts_by_source = dict(
        publisher.csv("summary/benchmark_sources", counts).collect()
    )
    _LOG.info(
        "Processed %d claims; benchmark sources: %s",
        sum(counts_by_source.values()),
        counts_by_source,
    )


def run(
    spark: SparkSession,
    claims: str,
    output: str,
    fee_schedule: str | None = None,
    provider_services: str | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Publish all reports for a claim feed.

    Writes 22 CSV ``tables`` and a ``summary``, and returns the row count and paid total read back from each table.
    The ``claims_benchmarked`` files are gzipped.
    Both benchmark inputs are optional. Without them, claims fall back to the benchmark in the feed.
    """
    publisher = TableWriter(output)
    services = benchmarks.clean_services(
        read_provider_services(spark, provider_services, multiline=multiline)
    )
    with staging(spark) as stage:
        benchmarked = load_benchmarked_claims(
            spark, claims, fee_schedule, provider_services, multiline=multiline
        )
        aggregates = SharedAggregates(stage(benchmarked))
        report_builders = _get_report_builders(aggregates, services)
        table_tasks = {
            name: partial(publish_report, publisher, name, build)
            for name, build in report_builders.items()
        }
        summary_tasks = {
            "headlines": lambda: publisher.json(
                "summary/executive_kpis", aggregates.headlines()
            ),
            "sources": lambda: _record_benchmark_sources(publisher, aggregates.claims),
        }
        written = run_concurrently(spark, summary_tasks | table_tasks)
    return compute_control_totals(
        {name: written[name] for name in table_tasks}, _CONTROL_COLUMNS
    )
