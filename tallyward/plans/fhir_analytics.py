"""FHIR analytics job: run the flat-claims analytics on FHIR claims."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns
from tallyward.operators.claims import benchmarks, providers
from tallyward.operators.fhir import claims_fact, outcomes
from tallyward.operators.metrics import compute_control_totals
from tallyward.plans.claims_reporting import SharedAggregates, publish_report
from tallyward.plans.inputs import load_benchmark_inputs, load_curated_resources
from tallyward.session import run_concurrently
from tallyward.sources.scratch import staging
from tallyward.sources.sinks import TableWriter
from tallyward.sources.tables import read_optional

_LOG = logging.getLogger(__name__)
_CONTROL_COLUMNS = (
    "paid_amount",
    "total_paid",
    "simulated_paid_amount",
    "metric_value",
    "forecast_value",
)


def _record_outcome_counts(
    publisher: TableWriter, claims: DataFrame, line_prices: DataFrame
) -> None:
    """Write and log claim counts by outcome, including the number repriced from line-level prices."""
    repriced_expr = (
        f"count_if({claims_fact.IS_REPORTABLE_CLAIM} AND line_price IS NOT NULL)"
    )
    by_outcome = claims.join(line_prices, "claim_id", "left").groupBy("outcome")
    written = publisher.csv(
        "summary/outcomes",
        by_outcome.agg(
            *named_columns(claim_count="count(*)", repriced_count=repriced_expr)
        ),
    )
    for outcome, claim_count, repriced_count in sorted(written.collect()):
        _LOG.info("%s: %d claims, %d repriced", outcome, claim_count, repriced_count)


def run(
    spark: SparkSession,
    files: str,
    dictionary: str,
    output: str,
    decisions: str | None = None,
    fee_schedule: str | None = None,
    provider_services: str | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Flatten FHIR files into claims, benchmark them at line level and publish the reports.

    Writes ``fhir_claim_outcomes``, ``claims_fact``, thirteen CSV ``tables`` and a ``summary``, and returns the
    row count and control total read back from each table. Without ``decisions``, every usable claim is
    undecided. Without benchmark inputs, a claim's benchmark defaults to its allowed amount.
    """
    publisher = TableWriter(output)
    claim_decisions = read_optional(
        spark, decisions, outcomes.DECISION_COLUMNS, multiline=multiline
    )
    prices = benchmarks.build_price_list(
        *load_benchmark_inputs(
            spark, fee_schedule, provider_services, multiline=multiline
        )
    )
    with staging(spark) as stage:
        resources = stage(
            load_curated_resources(
                spark, files, dictionary, claims_fact.REQUIRED_PARTS
            ),
            "resource_type",
        )
        classified_claims = stage(outcomes.with_outcomes(resources, claim_decisions))
        line_prices = stage(claims_fact.sum_line_prices(classified_claims, prices))
        repriced = claims_fact.reprice_claims(
            claims_fact.build_flat_claims(classified_claims, resources), line_prices
        )
        aggregates = SharedAggregates(publisher.table("claims_fact", repriced))
        report_builders = {
            **aggregates.reports(),
            "provider_kpis": aggregates.provider_kpis,
            "provider_risk_scores": lambda: aggregates.scored_providers().select(
                *providers.RISK_REPORT_COLUMNS
            ),
        }
        tasks = {
            name: partial(publish_report, publisher, name, build)
            for name, build in report_builders.items()
        }
        tasks["fhir_claim_outcomes"] = lambda: publisher.table(
            "fhir_claim_outcomes", outcomes.build_outcome_report(classified_claims)
        )
        written = run_concurrently(
            spark,
            {
                **tasks,
                "summary": lambda: _record_outcome_counts(
                    publisher, classified_claims, line_prices
                ),
            },
        )
    return compute_control_totals(
        {"claims_fact": aggregates.claims} | {name: written[name] for name in tasks},
        _CONTROL_COLUMNS,
    )
