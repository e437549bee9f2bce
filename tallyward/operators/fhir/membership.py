"""Member months, the denominator of every per-member rate."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tallyward.functions.expressions import (
    multiselect_filter,
    named_columns,
    named_struct,
    rows,
)
from tallyward.functions.parsing import month_number, truncate_to_month
from tallyward.operators.fhir import silver
from tallyward.operators.fhir.schemas import COVERAGE
from tallyward.operators.relational import first_per_key, aggregate_as_scalar, window

_MONTH_SEQUENCE = "sequence(first_month, last_month, INTERVAL 1 MONTH)"
_PMPM_NUMERATORS = {
    "pmpm_submitted": "total_submitted_amount",
    "pmpm_allowed": "total_allowed_amount",
    "pmpm_provider_paid": "total_provider_paid_amount",
    "pmpm_covered_paid": "total_covered_paid_amount",
    "pmpm_part_d_plan_paid": "total_part_d_plan_paid",
    "pmpm_part_d_patient_paid": "total_part_d_patient_paid",
    "pmpm_drug_cost": "total_drug_cost",
}
# Resource columns required by the functions below, which scan the resources twice.
MEMBERSHIP_COLUMNS = (
    "resource_type",
    "resource_id",
    "source_dataset",
    "patient_id",
    "service_start",
    "service_end",
    "coverage_status",
    "coverage_type_code",
    "coverage_start",
    "coverage_end",
)


def _build_coverage_spans(
    resources: DataFrame, key_columns: Sequence[str], statuses: Collection[str] = ()
) -> DataFrame:
    """Build non-overlapping spans of covered months per key, clipped to the claims' service month range.

    Overlaps are trimmed before periods are exploded, which avoids shuffling member-month rows. Only the longest
    period per start month enters the window, so partition size is bounded by the number of calendar months.
    """
    bounds = {
        "first": truncate_to_month("min(service_start)"),
        "last": truncate_to_month("max(service_end)"),
    }
    coverages = resources.filter(f"resource_type = '{COVERAGE}'").filter(
        multiselect_filter("coverage_status", statuses)
    )
    coverages_with_bounds = coverages.withColumn(
        "observed", aggregate_as_scalar(silver.claims(resources), **bounds)
    )
    clipped = coverages_with_bounds.filter(
        "coverage_start IS NOT NULL AND observed.first <= observed.last"
    ).select(
        *key_columns,
        "resource_id",
        "source_dataset",
        *named_columns(
            start_month=f"greatest({truncate_to_month('coverage_start')}, observed.first)",
            last_month=f"least({truncate_to_month('coverage_end')}, observed.last)",
        ),
    )
    longest_first = ["last_month DESC", "resource_id", "source_dataset"]
    periods = first_per_key(
        clipped.filter("start_month <= last_month"),
        [*key_columns, "start_month"],
        longest_first,
    )
    preceding_window = window(
        key_columns, ["start_month"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    adjusted_start = named_columns(
        first_month=f"greatest(start_month, add_months(max(last_month) {preceding_window}, 1))"
    )
    return periods.select("*", *adjusted_start).filter("first_month <= last_month")


def member_months(resources: DataFrame, statuses: Collection[str] = ()) -> DataFrame:
    """Return one row per patient, covered month and coverage type, optionally filtered by coverage status."""
    return _build_coverage_spans(
        resources, ["patient_id", "coverage_type_code"], statuses
    ).selectExpr(
        "patient_id",
        f"explode({_MONTH_SEQUENCE}) AS coverage_month",
        "coverage_type_code",
        "true AS coverage_active_flag",
        "resource_id AS source_coverage_id",
        "coalesce(source_dataset, 'unknown') AS source_dataset",
    )


def build_patient_spans(resources: DataFrame) -> DataFrame:
    """Build coverage spans (``first_month`` to ``last_month``) per non-null patient ID, across all coverage types."""
    return _build_coverage_spans(resources, ["patient_id"]).dropna(subset="patient_id")


def active_months(resources: DataFrame) -> DataFrame:
    """Count the months with coverage of any type for each non-null patient ID."""
    span_months = f"{month_number('last_month')} - {month_number('first_month')} + 1"
    return (
        build_patient_spans(resources)
        .groupBy("patient_id")
        .agg(*named_columns(active_months=f"sum({span_months})"))
    )


def compute_monthly_enrolment(resources: DataFrame) -> DataFrame:
    """Count covered patients per month, excluding null patient IDs.

    Each span emits +1 in its first month and -1 in the month after it ends, so cost is independent of span
    length. The running sum has at most one row per calendar month, which bounds the window size.
    """
    boundary_events = rows(
        [
            named_struct(month="first_month", change="1"),
            named_struct(month="add_months(last_month, 1)", change="-1"),
        ]
    )
    monthly_deltas = (
        build_patient_spans(resources)
        .selectExpr(boundary_events)
        .groupBy("month")
        .agg(*named_columns(change="sum(change)"))
    )
    month_window = window(["0"], ["month"])
    enrolment_columns = named_columns(
        first_month="month",
        last_month=f"add_months(lead(month) {month_window}, -1)",
        members=f"sum(change) {month_window}",
    )
    return (
        monthly_deltas.select(*enrolment_columns)
        .filter("members > 0")
        .selectExpr(f"explode({_MONTH_SEQUENCE}) AS service_month", "members")
    )


def pmpm(monthly_totals: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Compute per-member-per-month (PMPM) rates for each payment type. Totals include claims of uncovered patients."""
    return monthly_totals.join(enrolment, "service_month", "left").select(
        "service_month",
        "claim_type_code",
        *named_columns(member_months="coalesce(members, 0)"),
        "claim_count",
        *(column for column in monthly_totals.columns if column.startswith("total_")),
        *named_columns(
            **{
                rate: f"try_divide({amount}, members)"
                for rate, amount in _PMPM_NUMERATORS.items()
            }
        ),
    )


def get_earliest_pmpm_rows(pmpm_rates: DataFrame, limit: int = 12) -> DataFrame:
    """Return the first ``limit`` rows of :func:`pmpm` for the findings, ordered by month and claim type, nulls last."""
    return pmpm_rates.orderBy(
        asc_nulls_last("service_month"), asc_nulls_last("claim_type_code")
    ).limit(limit)
