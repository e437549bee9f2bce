"""Dataset-level and patient-level manifests of the curated data. Pass materialized resources."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns
from tallyward.operators.fhir import silver
from tallyward.operators.fhir.bronze import ROW_KEY
from tallyward.operators.fhir.schemas import CLAIM, COVERAGE, PATIENT
from tallyward.operators.metrics import unpivot_metrics, aggregate_section
from tallyward.operators.relational import (
    broadcast_if_small,
    aggregate_as_scalar,
    combine_single_rows,
    union_all,
)

SECTIONS = (
    "counts",
    "provenance",
    "claim_types",
    "service_code_systems",
    "provider_sources",
    "provider_roles",
    "mapping_status",
)


def count_silver_rows(resources: DataFrame) -> DataFrame:
    """Return a single row with the row count of each Silver table."""
    return resources.agg(
        *named_columns(
            patient_resource_count=f"count_if(resource_type = '{PATIENT}')",
            coverage_resource_count=f"count_if(resource_type = '{COVERAGE}')",
            eob_resource_count=f"count_if(resource_type = '{CLAIM}')",
            claim_line_count="coalesce(sum(size(lines)), 0)",
            diagnosis_count="coalesce(sum(size(diagnoses)), 0)",
            provider_count="coalesce(sum(size(providers)), 0)",
            financial_record_count="coalesce(sum(size(financials)), 0)",
        )
    )


def dataset_manifest(bronze: DataFrame, resources: DataFrame) -> DataFrame:
    """Summarize counts, provenance, claim mix, code systems and provider mix as ``section``, ``name`` and ``value``."""
    claims = silver.claims(resources)
    lines = silver.extract_claim_lines(resources)
    providers = silver.extract_claim_providers(resources)
    beneficiaries = silver.extract_patients(resources).agg(
        *named_columns(beneficiary_count="count(DISTINCT struct(patient_id))")
    )
    sections = [
        unpivot_metrics(
            combine_single_rows([beneficiaries, count_silver_rows(resources)]), "counts"
        ),
        aggregate_section(
            bronze, "provenance", "coalesce(provenance_classification, 'unclassified')"
        ),
        aggregate_section(
            claims, "claim_types", "coalesce(claim_type_code, 'missing')"
        ),
        aggregate_section(
            lines, "service_code_systems", "coalesce(service_code_system, 'missing')"
        ),
        aggregate_section(
            providers, "provider_sources", "coalesce(provider_source, 'unlabeled')"
        ),
        aggregate_section(
            providers, "provider_roles", "coalesce(provider_role_code, 'unlabeled')"
        ),
        aggregate_section(
            silver.extract_claim_line_financials(resources),
            "mapping_status",
            "mapping_status",
        ),
    ]
    service_date_range = aggregate_as_scalar(
        claims,
        service_date_min="min(service_start)",
        service_date_max="max(service_end)",
    )
    return (
        union_all(sections)
        .withColumn("span", service_date_range)
        .select("section", "name", "value", "span.*")
    )


def build_beneficiary_manifest(resources: DataFrame) -> DataFrame:
    """Summarize coverage and claims for each Patient resource, matching on patient ID across all sources."""
    coverages_and_claims = resources.filter(
        f"resource_type != '{PATIENT}' AND patient_id IS NOT NULL"
    )
    per_patient = coverages_and_claims.groupBy("patient_id").agg(
        *named_columns(
            coverages=f"count_if(resource_type = '{COVERAGE}')",
            claims=f"count_if(resource_type = '{CLAIM}')",
            claim_lines="sum(size(lines))",
            types="concat_ws('|', array_sort(collect_set(claim_type_code)))",
            service_date_min="min(service_start)",
            service_date_max="max(service_end)",
            source_dataset=f"min(source_dataset) FILTER (WHERE resource_type = '{COVERAGE}')",
            source_type=f"min(provenance_classification) FILTER (WHERE resource_type = '{COVERAGE}')",
        )
    )
    patients = resources.filter(f"resource_type = '{PATIENT}'").select(
        *ROW_KEY, "patient_id"
    )
    return patients.join(
        broadcast_if_small(per_patient), "patient_id", "left"
    ).selectExpr(
        *ROW_KEY,
        "patient_id AS beneficiary_alias",
        "1L AS patient_resource_count",
        "coalesce(coverages, 0) AS coverage_count",
        "coalesce(claims, 0) AS eob_count",
        "coalesce(claim_lines, 0) AS claim_line_count",
        "if(claims > 0, types, NULL) AS claim_types",
        "service_date_min",
        "service_date_max",
        "source_dataset",
        "source_type",
        "'completed' AS extraction_status",
    )
