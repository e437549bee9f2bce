"""Reimbursement reports comparing allowed and paid amounts with billed charges and benchmark prices."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyward.functions.expressions import (
    multiselect_filter,
    exceeds,
    case_when,
    named_columns,
    quoted,
)
from tallyward.functions.money import ratio, sum_or_zero
from tallyward.operators.claims.measures import AMOUNT_MEASURES, summarise
from tallyward.operators.relational import aggregate_as_scalar
from tallyward.sources.scratch import materialize

ABOVE_BENCHMARK = "Above benchmark"
BENCHMARK_TOLERANCE = 0.20

_BILLED_RATIO_MEASURES = ("paid_to_billed_rate", "allowed_to_billed_rate")
_VARIANCE_MEASURES = ("benchmark_variance_amount", "benchmark_variance_pct")
_DRIVER_KEY = ("service_category", "provider_id", "provider_name", "payer")


def benchmarking(claims: DataFrame) -> DataFrame:
    """Compare allowed and benchmark amounts by provider, service, region and payer, flagging large variances."""
    group_cols = ["provider_id", "provider_name", "service_category", "region", "payer"]
    measures = [
        "total_claims",
        *AMOUNT_MEASURES,
        "medicare_benchmark_total",
        *_BILLED_RATIO_MEASURES,
        *_VARIANCE_MEASURES,
    ]
    flag_conditions = {
        ABOVE_BENCHMARK: exceeds("benchmark_variance_pct", BENCHMARK_TOLERANCE),
        "Below benchmark": exceeds("-benchmark_variance_pct", BENCHMARK_TOLERANCE),
    }
    variance_df = summarise(claims.dropna(subset=group_cols), group_cols, measures)
    return variance_df.select(
        "*",
        *named_columns(benchmark_flag=case_when(flag_conditions, otherwise="In range")),
    )


def variance_by_service(
    benchmark_report: DataFrame, categories: Collection[str] = ()
) -> DataFrame:
    """Compute the unweighted mean variance per selected category from the output of :func:`benchmarking`."""
    measures = named_columns(
        group_count="count(*)",
        above_benchmark_count=f"count_if(benchmark_flag = {quoted(ABOVE_BENCHMARK)})",
        avg_benchmark_variance_pct="avg(benchmark_variance_pct)",
    )
    return (
        benchmark_report.filter(multiselect_filter("service_category", categories))
        .groupBy("service_category")
        .agg(*measures)
    )


def monthly_rates(claims: DataFrame) -> DataFrame:
    """Compute monthly paid-to-billed and allowed-to-billed rates for providers with a non-null name."""
    group_cols = ["service_month", "provider_id", "provider_name"]
    return summarise(
        claims.dropna(subset="provider_name"),
        group_cols,
        ["total_claims", *AMOUNT_MEASURES, *_BILLED_RATIO_MEASURES],
    )


def trend(claims: DataFrame) -> DataFrame:
    """Compute reimbursement rates and benchmark variance by month, provider and service category."""
    group_cols = ["service_month", "provider_id", "provider_name", "service_category"]
    return summarise(
        claims,
        group_cols,
        [
            "total_claims",
            *AMOUNT_MEASURES,
            *_BILLED_RATIO_MEASURES,
            "benchmark_variance_pct",
        ],
    )


def cost_drivers(claims: DataFrame, limit: int | None = None) -> DataFrame:
    """Return service, provider and payer combinations by descending paid amount, up to an optional ``limit``.

    Claims with a null grouping key are excluded from the output but count in the ``paid_share`` denominator.
    """
    measures = [
        "total_claims",
        "total_paid",
        "total_allowed",
        "denial_rate",
        ("paid_per_claim", "avg_paid_per_claim"),
        ("medicare_benchmark_total", "benchmark_total"),
        *_VARIANCE_MEASURES,
    ]
    aggregated_df = materialize(summarise(claims, _DRIVER_KEY, measures))
    drivers_df = aggregated_df.dropna(subset=_DRIVER_KEY).withColumn(
        "book", aggregate_as_scalar(aggregated_df, paid=sum_or_zero("total_paid"))
    )
    paid_share_df = drivers_df.select(
        *(
            column
            for column in aggregated_df.columns
            if column not in _VARIANCE_MEASURES
        ),
        *named_columns(paid_share=f"coalesce({ratio('total_paid', 'book.paid')}, 0D)"),
        *_VARIANCE_MEASURES,
    )
    sorted_df = paid_share_df.orderBy(desc("total_paid"), *_DRIVER_KEY)
    return sorted_df if limit is None else sorted_df.limit(limit)
