"""Volume, cost, denial and utilization summaries of cleaned claims."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyward.functions.expressions import (
    multiselect_filter,
    named_columns,
    quoted,
    named_struct,
    rows,
)
from tallyward.operators.claims.measures import VOLUME_AND_AMOUNT_MEASURES, summarise

# Standard reporting dimensions and their grouping columns.
DIMENSIONS = {
    "month": ("service_month",),
    "provider": ("provider_id", "provider_name"),
    "procedure": ("procedure_code",),
    "diagnosis": ("diagnosis_code",),
    "region": ("region",),
    "payer": ("payer",),
    "service_category": ("service_category",),
}
SEGMENT_COLUMNS = ("service_category", "payer", "region")

_VISITS_PER_1000 = ("claims_per_1000_members", "visits_per_1000_members")
_COST_PER_VISIT = ("paid_per_claim", "cost_per_visit")


def claims_summary(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate claim volume, amounts and denials by the given columns."""
    return summarise(
        claims, by, [*VOLUME_AND_AMOUNT_MEASURES, "denial_rate", "paid_to_billed_rate"]
    )


def summarize_by_dimension(claims: DataFrame) -> DataFrame:
    """Summarize all standard dimensions into one table in a single pass over the claims."""
    unpivot_expr = rows(
        named_struct(
            dimension=quoted(dimension),
            dimension_value=f"string({columns[0]})",
            provider_name=(
                "provider_name" if "provider_name" in columns else "string(NULL)"
            ),
        )
        for dimension, columns in DIMENSIONS.items()
    )
    unpivoted_df = claims.selectExpr(unpivot_expr, "* EXCEPT (provider_name)")
    return claims_summary(
        unpivoted_df, ["dimension", "dimension_value", "provider_name"]
    )


def monthly_trends(claims: DataFrame) -> DataFrame:
    """Compute cost, denials and per-member rates by service month."""
    rate_measures = ["denial_rate", "paid_per_claim", "pmpm", "claims_per_1000_members"]
    return summarise(
        claims,
        ["service_month"],
        [*VOLUME_AND_AMOUNT_MEASURES, "member_months", *rate_measures],
    )


def pmpm_by_segment(claims: DataFrame) -> DataFrame:
    """Compute the paid amount per member per month (PMPM) by payer, region and service category."""
    measures = [
        "total_claims",
        "unique_members",
        "member_months",
        "total_paid",
        "pmpm",
        _VISITS_PER_1000,
    ]
    return summarise(
        claims, ["service_month", "payer", "region", "service_category"], measures
    )


def utilization_summary(claims: DataFrame) -> DataFrame:
    """Compute visits, cost per member and cost per visit by month and non-null service category."""
    measures = [
        ("total_claims", "claim_count"),
        ("total_claims", "visits"),
        "unique_members",
        "member_months",
        "total_paid",
        "total_allowed",
        "claims_per_member",
        _VISITS_PER_1000,
        _COST_PER_VISIT,
        "cost_per_member",
        "pmpm",
    ]
    return summarise(
        claims.dropna(subset="service_category"),
        ["service_month", "service_category"],
        measures,
    )


def roll_up_utilization(
    utilization: DataFrame, categories: Collection[str] = ()
) -> DataFrame:
    """Roll up utilization by month for the selected categories. Cost per visit is their unweighted mean."""
    measures = named_columns(
        category_count="count(*)",
        visits_per_1000_members="coalesce(sum(visits_per_1000_members), 0D)",
        cost_per_visit="avg(cost_per_visit)",
        pmpm="coalesce(sum(pmpm), 0D)",
    )
    return (
        utilization.filter(multiselect_filter("service_category", categories))
        .groupBy("service_month")
        .agg(*measures)
    )


def rank_segments_by_utilization(claims: DataFrame) -> DataFrame:
    """Return provider and service category pairs sorted by visits per 1,000 members, descending."""
    group_cols = ["provider_id", "provider_name", "service_category"]
    volume_measures = [
        ("total_claims", "claim_count"),
        "unique_members",
        "total_paid",
        "member_months",
    ]
    segments_df = summarise(
        claims.dropna(subset=group_cols),
        group_cols,
        [*volume_measures, _VISITS_PER_1000, _COST_PER_VISIT],
    )
    return segments_df.orderBy(desc("visits_per_1000_members"), *group_cols)


def summarize_denials(claims: DataFrame, min_claims: int = 10) -> DataFrame:
    """Summarize denials and denied amounts. Groups below ``min_claims`` are dropped, as their rates are unreliable."""
    denial_measures = [
        "denied_claims",
        "denial_rate",
        "denied_billed_amount",
        "denied_allowed_amount",
    ]
    group_cols = ["provider_id", "provider_name", "payer", "service_category"]
    return summarise(
        claims, group_cols, ["total_claims", *denial_measures, "paid_per_claim"]
    ).filter(f"total_claims >= {min_claims:d}")
