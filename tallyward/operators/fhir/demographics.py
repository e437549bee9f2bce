"""Per-member-per-month (PMPM) cost by age band, gender and state."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns
from tallyward.functions.money import sum_or_zero
from tallyward.functions.parsing import month_number
from tallyward.operators.fhir import membership, population, silver
from tallyward.operators.fhir.bronze import DELIVERY_ORDER
from tallyward.operators.fhir.schemas import PATIENT
from tallyward.operators.relational import first_per_key, union_all

SEGMENT_COLUMNS = ("age_band", "gender", "state")

_BAND_YEARS = 10
_BAND_MONTHS = 12 * _BAND_YEARS
_MAX_MONTH_SENTINEL = 12 * 10_001
_COST_CLAIM_TYPES = {"carrier": "CARRIER", "outpatient": "OUTPATIENT", "drug": "PDE"}


def demographic_costs(resources: DataFrame) -> DataFrame:
    """Compute member months, patient count, and each claim type's total and PMPM cost per segment.

    A claim is included only if the patient is covered in its service start month, so the numerator and
    denominator describe the same population. Pass materialized resources.
    """
    segment_spans = _build_segment_spans(resources)
    claims = population.with_cost_basis(silver.claims(resources))
    cost_aggs = {
        f"{name}_cost": sum_or_zero("cost_basis_amount", f"claim_type_code = '{code}'")
        for name, code in _COST_CLAIM_TYPES.items()
    }
    monthly_costs = claims.groupBy(
        "patient_id", *named_columns(month=month_number("service_start"))
    ).agg(*named_columns(**cost_aggs))
    covered_costs = (
        monthly_costs.join(segment_spans, "patient_id")
        .filter("month BETWEEN first AND last")
        .select(*SEGMENT_COLUMNS, *cost_aggs)
    )
    covered_months = segment_spans.select(
        *SEGMENT_COLUMNS, "patient_id", *named_columns(months="last - first + 1")
    )
    totals = named_columns(
        member_months="sum(months)",
        patient_count="count(DISTINCT patient_id)",
        **{cost: sum_or_zero(cost) for cost in cost_aggs},
    )
    rates = named_columns(
        **{f"pmpm_{name}": f"{name}_cost / member_months" for name in _COST_CLAIM_TYPES}
    )
    return (
        union_all([covered_months, covered_costs])
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*totals)
        .select("*", *rates)
    )


def _build_segment_spans(resources: DataFrame) -> DataFrame:
    """Split each patient's coverage into month spans (``first`` to ``last``) that each fall in one segment.

    Age is calculated on the first of the month. Spans are split only at age band boundaries, not into months.
    Decade -1 represents months before birth, or all months if the patient has no birth date.
    """
    patients = first_per_key(
        resources.filter(f"resource_type = '{PATIENT}'"), ["patient_id"], DELIVERY_ORDER
    )
    spans = membership.build_patient_spans(resources).select(
        "patient_id", "first_month", "last_month"
    )
    enriched_spans = spans.join(patients, "patient_id", "left").select(
        "patient_id",
        "gender",
        "state",
        *named_columns(
            born=f"coalesce({month_number('birth_date')} + int(day(birth_date) > 1), {_MAX_MONTH_SENTINEL})",
            start=month_number("first_month"),
            stop=month_number("last_month"),
        ),
    )
    decade_bounds = ", ".join(
        f"greatest(floor(({bound} - born) / {_BAND_MONTHS}), -1)"
        for bound in ("start", "stop")
    )
    return enriched_spans.selectExpr(
        "*", f"explode(sequence({decade_bounds})) AS decade"
    ).select(
        "patient_id",
        *named_columns(age_band=f"int(if(decade < 0, NULL, decade * {_BAND_YEARS}))"),
        "gender",
        "state",
        *named_columns(
            first=f"if(decade < 0, start, greatest(start, born + decade * {_BAND_MONTHS}))",
            last=f"least(stop, born + (decade + 1) * {_BAND_MONTHS} - 1)",
        ),
    )
