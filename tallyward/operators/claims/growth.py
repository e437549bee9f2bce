"""Provider-level decomposition of the change in paid amount per member per month (PMPM)."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, named_struct, rows
from tallyward.operators.claims.measures import summarise
from tallyward.operators.relational import broadcast_if_small, window
from tallyward.sources.scratch import materialize


def pmpm_growth_drivers(claims: DataFrame) -> DataFrame:
    """Decompose the PMPM change since the previous month with claims into two effects, per month and provider.

    The utilization effect is the change in claims per member month, valued at the prior cost per claim. The
    price effect is the remainder: the change in cost per claim at the current volume. A provider with claims in
    just one of the two months has only a utilization effect. Months without enrolment are not compared.
    """
    provider_months = materialize(
        summarise(
            claims,
            ["service_month", "provider_id"],
            ["total_claims", "total_paid", "member_months"],
        )
    )
    # A single-partition window is safe here because there is only one row per calendar month.
    month_window = window(["0"], ["service_month"])
    monthly_members = provider_months.groupBy("service_month").agg(
        *named_columns(members="max(member_months)")
    )
    lag_columns = named_columns(
        prior_month=f"lag(service_month) {month_window}",
        prior_members=f"lag(members) {month_window}",
    )
    month_pairs = monthly_members.select("*", *lag_columns).filter(
        "members > 0 AND prior_members > 0"
    )
    exploded_pairs = month_pairs.selectExpr(
        "*",
        rows(
            [
                named_struct(month="service_month", later="true"),
                named_struct(month="prior_month", later="false"),
            ]
        ),
    )
    provider_periods = provider_months.withColumnRenamed("service_month", "month").join(
        broadcast_if_small(exploded_pairs), "month"
    )
    period_totals = provider_periods.groupBy(*month_pairs.columns, "provider_id").agg(
        *named_columns(
            total_claims="sum(if(later, total_claims, 0))",
            prior_claims="sum(if(later, 0, total_claims))",
            paid="sum(if(later, total_paid, 0))",
            prior_paid="sum(if(later, 0, total_paid))",
        )
    )
    price_change = (
        "try_divide(paid, total_claims) - try_divide(prior_paid, prior_claims)"
    )
    pmpm_columns = named_columns(
        pmpm="paid / members",
        prior_pmpm="prior_paid / prior_members",
        pmpm_change="pmpm - prior_pmpm",
        price_effect=f"coalesce(({price_change}) * total_claims / members, 0D)",
    )
    base_columns = [
        "service_month",
        "provider_id",
        "prior_month",
        "total_claims",
        "prior_claims",
    ]
    return period_totals.select(*base_columns, *pmpm_columns).selectExpr(
        "* EXCEPT (price_effect)",
        "pmpm_change - price_effect AS utilization_effect",
        "price_effect",
    )
