"""Convert FHIR claims to the flat claim schema so the flat-claims analytics can run on them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyward.functions.expressions import is_in, named_columns
from tallyward.functions.money import array_sum, high_precision_sum
from tallyward.functions.nested import first, extract_reference_id
from tallyward.functions.parsing import truncate_to_month
from tallyward.operators.claims.benchmarks import LISTED_PRICE
from tallyward.operators.claims.cleaning import normalize_claims
from tallyward.operators.fhir.bronze import DELIVERY_ORDER
from tallyward.operators.fhir.membership import compute_monthly_enrolment
from tallyward.operators.fhir.outcomes import APPROVED, DENIED, UNDECIDED
from tallyward.operators.fhir.schemas import COVERAGE, PATIENT
from tallyward.operators.relational import broadcast_if_small, first_per_key

# The parts of a claim that the conversion reads.
REQUIRED_PARTS = ("lines", "diagnoses", "providers")
IS_REPORTABLE_CLAIM = is_in("outcome", (APPROVED, DENIED, UNDECIDED))

_BENCHMARK_COLUMN = "medicare_benchmark_amount"
# Each claim type uses its own payment field. The fields are alternatives and must not be added together.
_LINE_PAID = """CASE claim_type_code
    WHEN 'OUTPATIENT' THEN line.covered_paid_amount
    WHEN 'PDE' THEN line.part_d_plan_paid_amount
    ELSE coalesce(line.provider_paid_amount, line.covered_paid_amount) END"""
_LINE_COST_SHARE = """coalesce(line.beneficiary_paid_amount, line.part_d_patient_paid_amount,
    coalesce(line.deductible_amount, 0D) + coalesce(line.coinsurance_amount, 0D))"""
_LINE_ALLOWED = f"""coalesce(line.allowed_amount, line.part_d_total_drug_cost,
    coalesce({_LINE_PAID}, 0D) + {_LINE_COST_SHARE})"""


def _sum_over_lines(amount_expr: str) -> str:
    return array_sum(f"transform(lines, line -> round({amount_expr}, 4))", "it")


def _flatten_claims(claims: DataFrame) -> DataFrame:
    """Select the flat columns that can be derived from the claim without joins."""
    return claims.select(
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "paid_date",
        *named_columns(
            service_month=truncate_to_month("service_date"),
            diagnosis_code=first("array_compact(diagnoses.diagnosis_code)"),
            procedure_code=first("array_compact(lines.service_code)"),
            service_category="claim_type_code",
            coverage_id=extract_reference_id("coverage_reference"),
            billed_amount=_sum_over_lines(
                f"coalesce(line.submitted_amount, {_LINE_ALLOWED})"
            ),
            allowed_amount=_sum_over_lines(_LINE_ALLOWED),
            paid_amount=_sum_over_lines(_LINE_PAID),
            member_responsibility=_sum_over_lines(_LINE_COST_SHARE),
            denial_flag=f"int(outcome = '{DENIED}')",
        ),
    )


def _build_attribute_lookup(
    resources: DataFrame, resource_type: str, join_key: str, **attribute: str
) -> DataFrame:
    """Build an attribute lookup from the earliest ingested record for each resource ID across all sources."""
    resources_with_id = resources.filter(
        f"resource_type = '{resource_type}' AND resource_id IS NOT NULL"
    )
    return broadcast_if_small(
        first_per_key(resources_with_id, ["resource_id"], DELIVERY_ORDER).select(
            *named_columns(**{join_key: "resource_id"}, **attribute)
        )
    )


def build_flat_claims(claims: DataFrame, resources: DataFrame) -> DataFrame:
    """Build one normalized row per approved, denied or undecided claim from ``outcomes.with_outcomes``.

    Other claims, including cancelled ones, are accounted for by their outcome. Pass materialized resources.

    * Region is the patient's state and payer comes from the coverage. The provider ID is also used as its name.
    * A line's allowed amount defaults to plan paid plus member paid, and its billed amount defaults to allowed.
    * A claim is flagged as denied only on the payer's decision, in which case its paid amount is zero.
    * ``member_months`` is the enrolment in the month of service.
    * Until a claim is repriced, its benchmark equals its allowed amount, so its variance is zero.
    * There is no source feed row, so ``row_id`` is null and ties are broken by the smallest ``claim_id``.
    """
    enriched = (
        _flatten_claims(claims.filter(IS_REPORTABLE_CLAIM))
        .join(
            _build_attribute_lookup(resources, PATIENT, "member_id", region="state"),
            "member_id",
            "left",
        )
        .join(
            _build_attribute_lookup(
                resources, COVERAGE, "coverage_id", payer="payor_reference"
            ),
            "coverage_id",
            "left",
        )
        .join(
            broadcast_if_small(compute_monthly_enrolment(resources)),
            "service_month",
            "left",
        )
    )
    remaining_columns = named_columns(
        row_id="bigint(NULL)",
        provider_name="provider_id",
        member_months="members",
        medicare_benchmark_amount="0D",
    )
    return normalize_claims(enriched.select("*", *remaining_columns)).withColumn(
        _BENCHMARK_COLUMN, col("allowed_amount")
    )


def sum_line_prices(claims: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum listed prices into ``line_price`` per ``claim_id``, ignoring quantity. Claims with unpriced lines are dropped."""
    lines = claims.filter(IS_REPORTABLE_CLAIM).selectExpr(
        "claim_id", "explode(lines.service_code) AS procedure_code"
    )
    price_lookup = broadcast_if_small(
        prices.select("procedure_code", *named_columns(price=LISTED_PRICE))
    )
    price_aggs = named_columns(
        line_price=high_precision_sum("price"), complete="count(price) = count(*)"
    )
    per_claim = (
        lines.join(price_lookup, "procedure_code", "left")
        .groupBy("claim_id")
        .agg(*price_aggs)
    )
    return per_claim.filter("complete").drop("complete")


def reprice_claims(flat_claims: DataFrame, prices_by_claim: DataFrame) -> DataFrame:
    """Replace each flat claim's benchmark with its price from :func:`sum_line_prices`, where available."""
    priced = flat_claims.join(prices_by_claim, "claim_id", "left")
    return priced.withColumn(
        _BENCHMARK_COLUMN, coalesce("line_price", _BENCHMARK_COLUMN)
    ).select(*flat_claims.columns)
