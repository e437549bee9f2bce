"""Gold utilization and reimbursement reports. Different payment concepts are never merged into one "paid" amount.

Each report is derived from Silver resources, where lines and providers are nested in their claim, so every
line and amount is counted once without a join.
"""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns
from tallyward.functions.money import mean, sum_or_zero
from tallyward.functions.nested import compact_array
from tallyward.functions.parsing import truncate_to_month
from tallyward.operators.fhir import silver
from tallyward.operators.ranking import compute_exact_quantiles
from tallyward.operators.relational import join_null_safe, get_top_rows

SERVICE_KEY = (
    "claim_type_code",
    "service_code_system",
    "service_code",
    "service_display",
)
PROVIDER_KEY = (
    "provider_identifier",
    "provider_reference",
    "provider_role_code",
    "provider_role_display",
    "provider_source",
)

CLAIM_COUNT = "count(DISTINCT eob_id)"
PATIENT_COUNT = "count(DISTINCT patient_id)"
SERVICE_COUNT = "count(DISTINCT service_code)"
# A struct is never null, so lines with a null line number or claim id are still counted.
NUMBERED_LINE_COUNT = (
    "count(DISTINCT if(item_index IS NULL, NULL, struct(eob_id, line_number)))"
)

_MAIN_AMOUNTS = (
    "submitted_amount",
    "allowed_amount",
    "provider_paid_amount",
    "covered_paid_amount",
)
_PAYMENT_AMOUNTS = (*_MAIN_AMOUNTS, "beneficiary_paid_amount")
_SERVICE_DATE_RANGE = {
    "service_date_min": "min(service_date)",
    "service_date_max": "max(service_date)",
}
_PROVIDER_IDS = "transform(providers, it -> coalesce(it.provider_identifier, it.provider_reference))"
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _total_exprs(
    amount_columns: tuple[str, ...], where: str | None = None
) -> dict[str, str]:
    return {f"total_{amount}": sum_or_zero(amount, where) for amount in amount_columns}


def _drug_total_exprs(where: str | None = None) -> dict[str, str]:
    return {
        "total_part_d_plan_paid": sum_or_zero("part_d_plan_paid_amount", where),
        "total_part_d_patient_paid": sum_or_zero("part_d_patient_paid_amount", where),
        "total_drug_cost": sum_or_zero("part_d_total_drug_cost", where),
    }


def _zip_lines_and_providers(resources: DataFrame) -> DataFrame:
    """Zip and explode each claim's lines and providers so that a single aggregation can count both.

    The ``line_*`` columns repeat the claim's ids on rows that have a line and are null otherwise.
    """
    id_columns = ["eob_id", "patient_id", "claim_type_code"]
    zipped = silver.claims(resources).selectExpr(
        *id_columns, "inline(arrays_zip(lines, providers)) AS (line, provider)"
    )
    provider_columns = named_columns(
        has_provider="provider IS NOT NULL",
        provider_id="coalesce(provider.provider_identifier, provider.provider_reference)",
    )
    line_id_columns = named_columns(
        **{
            f"line_{column}": f"if(line IS NULL, NULL, {column})"
            for column in id_columns
        }
    )
    return zipped.select(*id_columns, "line.*", *line_id_columns, *provider_columns)


def claim_type_summary(resources: DataFrame) -> DataFrame:
    """Aggregate volume and amounts per claim type, excluding claim types with no lines."""
    measures = named_columns(
        claim_count="count(DISTINCT line_eob_id)",
        claim_line_count="count(item_index)",
        unique_patient_count="count(DISTINCT line_patient_id)",
        unique_provider_count="count(DISTINCT provider_id)",
        financial_record_count="sum(financial_record_count)",
        **_SERVICE_DATE_RANGE,
        **_total_exprs(silver.LINE_AMOUNTS),
        **{
            f"avg_{amount.removesuffix('_amount')}_per_line": mean(amount)
            for amount in _MAIN_AMOUNTS
        },
        **_drug_total_exprs(),
    )
    return (
        _zip_lines_and_providers(resources)
        .groupBy("claim_type_code")
        .agg(*measures)
        .filter("claim_line_count > 0")
    )


def patient_utilization(resources: DataFrame) -> DataFrame:
    """Aggregate claims, services, providers and amounts per patient, excluding patients with no lines."""
    measures = named_columns(
        claim_count="count(DISTINCT line_eob_id)",
        claim_line_count="count(item_index)",
        claim_type_count="count(DISTINCT line_claim_type_code)",
        unique_service_count=SERVICE_COUNT,
        service_month_count=f"count(DISTINCT {truncate_to_month('service_date')})",
        unique_provider_count="if(any(has_provider), count(DISTINCT provider_id), NULL)",
        **_SERVICE_DATE_RANGE,
        **_total_exprs(_PAYMENT_AMOUNTS),
    )
    return (
        _zip_lines_and_providers(resources)
        .groupBy("patient_id")
        .agg(*measures)
        .filter("claim_line_count > 0")
    )


def summarize_financial_components(financials: DataFrame) -> DataFrame:
    """Summarize amounts per claim type and adjudication code. The exact median requires a second pass."""
    group_keys = [
        "claim_type_code",
        "analytical_category",
        "adjudication_code",
        "adjudication_display",
    ]
    measures = {
        "record_count": "count(*)",
        "claim_count": CLAIM_COUNT,
        "claim_line_count": "count(DISTINCT struct(eob_id, line_number))",
        "total_amount": sum_or_zero("amount"),
        "avg_amount": mean("amount"),
    }
    summary = financials.groupBy(*group_keys).agg(
        *named_columns(**measures, min_amount="min(amount)", max_amount="max(amount)")
    )
    medians = compute_exact_quantiles(
        financials, "amount", group_keys, median_amount=0.5
    )
    return join_null_safe(summary, medians, group_keys, "left").select(
        *group_keys, *measures, "median_amount", "min_amount", "max_amount"
    )


def estimate_cost_percentiles(financials: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p95 amounts per claim type and category, in one pass with bounded memory."""
    percentiles = (
        f"percentile_approx(amount, array(0.5D, 0.9D, 0.95D), {_PERCENTILE_ACCURACY})"
    )
    measures = named_columns(
        value_count="count(*)",
        min_amount="min(amount)",
        p50_amount=f"{percentiles}[0]",
        p90_amount=f"{percentiles}[1]",
        p95_amount=f"{percentiles}[2]",
        max_amount="max(amount)",
    )
    return (
        financials.dropna(subset="amount")
        .groupBy("claim_type_code", "analytical_category")
        .agg(*measures)
    )


def service_cost(resources: DataFrame) -> DataFrame:
    """Aggregate utilization and cost per service or drug code, keeping code systems separate.

    Each line fans out to one row per provider on its claim, so its amounts are counted only on the first row.
    """
    claims = silver.claims(resources).selectExpr(
        "eob_id",
        "patient_id",
        "claim_type_code",
        "lines",
        f"array_distinct({compact_array(_PROVIDER_IDS)}) AS provider_ids",
    )
    lines = claims.selectExpr("* EXCEPT (lines)", "inline(lines)")
    line_providers = lines.selectExpr(
        "* EXCEPT (provider_ids)",
        "posexplode_outer(provider_ids) AS (link, provider_id)",
    )
    is_first_row = "coalesce(link, 0) = 0"
    measures = named_columns(
        service_count=f"count_if({is_first_row})",
        claim_count=CLAIM_COUNT,
        patient_count=PATIENT_COUNT,
        provider_claim_links="count(provider_id)",
        provider_count="count(DISTINCT provider_id)",
        **_total_exprs(_PAYMENT_AMOUNTS, is_first_row),
        **{f"avg_{amount}": mean(amount, is_first_row) for amount in _MAIN_AMOUNTS},
        **_drug_total_exprs(is_first_row),
    )
    return line_providers.groupBy(*SERVICE_KEY).agg(*measures)


def get_top_services(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top services and drugs by line count."""
    counts = lines.groupBy(*SERVICE_KEY).agg(*named_columns(service_count="count(*)"))
    return get_top_rows(counts, limit, ["-service_count", *SERVICE_KEY])


def explode_provider_lines(claims: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode claims to one row per provider and line. Claims without lines get null line columns.

    ``sole_provider`` flags claims whose amounts are attributable to a single provider, and ``line_place`` is
    the zero-based line index.
    """
    flagged_claims = claims.selectExpr(
        "eob_id",
        "patient_id",
        *extra_columns,
        "lines",
        "size(providers) = 1 AS sole_provider",
        "providers",
    )
    providers = flagged_claims.selectExpr(
        "* EXCEPT (providers)", "inline(array_distinct(providers))"
    )
    provider_lines = providers.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_place, line)"
    )
    return provider_lines.selectExpr("* EXCEPT (line)", "line.*")


def provider_reimbursement(resources: DataFrame) -> DataFrame:
    """Aggregate activity per provider and claim type. Amounts include only single-provider claims."""
    measures = named_columns(
        claim_count=CLAIM_COUNT,
        claim_line_count=NUMBERED_LINE_COUNT,
        patient_count=PATIENT_COUNT,
        service_count=SERVICE_COUNT,
        **_total_exprs(_MAIN_AMOUNTS, "sole_provider"),
        avg_provider_paid_amount=mean("provider_paid_amount", "sole_provider"),
        avg_covered_paid_amount=mean("covered_paid_amount", "sole_provider"),
    )
    provider_lines = explode_provider_lines(silver.claims(resources), "claim_type_code")
    return provider_lines.groupBy(*PROVIDER_KEY, "claim_type_code").agg(*measures)


def monthly_reimbursement(resources: DataFrame) -> DataFrame:
    """Aggregate volume and each payment type by line service month and claim type."""
    measures = named_columns(
        claim_count=CLAIM_COUNT,
        claim_line_count="count(*)",
        unique_service_count=SERVICE_COUNT,
        **_total_exprs(_PAYMENT_AMOUNTS),
        **_drug_total_exprs(),
    )
    lines = silver.explode_claim_part(resources, "lines")
    return lines.groupBy(
        *named_columns(service_month=truncate_to_month("service_date")),
        "claim_type_code",
    ).agg(*measures)


def sum_monthly_claim_counts(monthly_summary: DataFrame) -> DataFrame:
    """Sum the claim counts from :func:`monthly_reimbursement` across claim types."""
    return monthly_summary.groupBy("service_month").agg(
        *named_columns(claim_count="sum(claim_count)")
    )
