"""Structure, completeness, mapping and linkage checks on Silver resources."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyward.functions.expressions import (
    is_in,
    named_columns,
    quoted,
    named_struct,
    rows,
)
from tallyward.functions.nested import count_where, extract_reference_id
from tallyward.operators.fhir import silver
from tallyward.operators.fhir.schemas import CLAIM, COVERAGE, PATIENT
from tallyward.operators.relational import union_all, window

_STRUCTURAL_ERROR = "structural_error"
_COMPLETENESS_WARNING = "completeness_warning"
_UNSUPPORTED_MAPPING = "unsupported_mapping"

# Source of each Silver table: either a resource type or an array column nested in the claims.
_RESOURCE_TABLES = {"patient": PATIENT, "coverage": COVERAGE, "claim_header": CLAIM}
_NESTED_TABLES = {
    "claim_line": "lines",
    "claim_line_financial": "financials",
    "claim_diagnosis": "diagnoses",
}


def _count_matches_expr(table: str, condition: str = "true") -> str:
    """Build a SQL aggregate counting the table's rows that match ``condition``; nested rows are bound to ``it``."""
    if table in _RESOURCE_TABLES:
        return (
            f"count_if(resource_type = '{_RESOURCE_TABLES[table]}' AND ({condition}))"
        )
    return f"sum({count_where(_NESTED_TABLES[table], condition)})"


class _Check(NamedTuple):
    table: str
    failures: str
    details: str
    severity: str = _STRUCTURAL_ERROR


def _unique_ids_check(table: str) -> _Check:
    duplicate_flag = f"int({_count_matches_expr(table, 'resource_id IS NOT NULL')} > 1)"
    return _Check(
        table,
        duplicate_flag,
        f"Ids that more than one {_RESOURCE_TABLES[table]} resource carries.",
    )


def _invalid_rows_check(
    table: str, condition: str, details: str, severity: str = _STRUCTURAL_ERROR
) -> _Check:
    return _Check(table, _count_matches_expr(table, condition), details, severity)


def _orphan_rows_check(table: str, details: str) -> _Check:
    has_header = f"{_count_matches_expr('claim_header', 'resource_id IS NOT NULL')} > 0"
    return _Check(table, f"if({has_header}, 0, {_count_matches_expr(table)})", details)


_CHECKS = {
    "duplicate_patient_ids": _unique_ids_check("patient"),
    "duplicate_coverage_ids": _unique_ids_check("coverage"),
    "duplicate_eob_ids": _unique_ids_check("claim_header"),
    "missing_patient_references": _invalid_rows_check(
        "claim_header", "coalesce(patient_id, '') = ''", "Claims that name no patient."
    ),
    "missing_claim_types": _invalid_rows_check(
        "claim_header", "claim_type_code IS NULL", "Claims without a type code."
    ),
    "invalid_service_periods": _invalid_rows_check(
        "claim_header",
        "service_end < service_start",
        "Claims that end before they start.",
    ),
    "missing_provider_attribution": _invalid_rows_check(
        "claim_header",
        "size(providers) = 0",
        "Claims with neither a care team nor a provider.",
        _COMPLETENESS_WARNING,
    ),
    "unsupported_claim_types": _invalid_rows_check(
        "claim_header",
        f"NOT {is_in('claim_type_code', silver.SUPPORTED_CLAIM_TYPES)}",
        "Claims of a type that has no cost basis.",
        _UNSUPPORTED_MAPPING,
    ),
    "missing_service_codes": _invalid_rows_check(
        "claim_line",
        "it.service_code IS NULL",
        "Lines without a service or drug code.",
        _COMPLETENESS_WARNING,
    ),
    "claim_lines_without_any_financial_data": _invalid_rows_check(
        "claim_line",
        "it.financial_record_count = 0",
        "Lines that were not adjudicated.",
        _COMPLETENESS_WARNING,
    ),
    "claim_line_without_matching_eob": _orphan_rows_check(
        "claim_line", "Lines whose eob_id leads to no claim header."
    ),
    "diagnosis_without_matching_eob": _orphan_rows_check(
        "claim_diagnosis", "Diagnoses whose eob_id leads to no header."
    ),
    "negative_financial_values": _invalid_rows_check(
        "claim_line_financial", "it.amount < 0", "Amounts below zero."
    ),
    "unknown_adjudication_codes": _invalid_rows_check(
        "claim_line_financial",
        f"it.mapping_status = '{silver.UNSUPPORTED}'",
        "Records whose code has no category in the dictionary.",
        _UNSUPPORTED_MAPPING,
    ),
}


def run_silver_checks(resources: DataFrame) -> DataFrame:
    """Return one row per check in a single pass, pre-aggregating by resource id to detect duplicates and orphans."""
    count_exprs = {
        table: _count_matches_expr(table)
        for table in (*_RESOURCE_TABLES, *_NESTED_TABLES)
    }
    count_exprs |= {name: check.failures for name, check in _CHECKS.items()}
    counts_by_id = resources.groupBy("resource_id").agg(*named_columns(**count_exprs))
    totals = counts_by_id.agg(
        *named_columns(**{name: f"coalesce(sum({name}), 0)" for name in count_exprs})
    )
    return totals.selectExpr(
        rows(
            named_struct(
                check_name=quoted(name),
                table_name=quoted(check.table),
                record_count=check.table,
                failure_count=name,
                failure_percentage=f"coalesce(try_divide({name}, {check.table}), 0D)",
                severity=quoted(check.severity),
                details=quoted(check.details),
            )
            for name, check in _CHECKS.items()
        )
    )


LINES_WITH_SERVICE_CODES = "claim lines with service codes"
LINES_WITH_FINANCIAL_DATA = "claim lines with any financial data"

_FHIR_PATHS = {
    "claim_header": CLAIM,
    "claim_line": f"{CLAIM}.item",
    "claim_line_financial": f"{CLAIM}.item.adjudication",
}
_COMPLETENESS_RATES = {
    "EOBs with patient reference": ("claim_header", "patient_id IS NOT NULL"),
    "EOBs with diagnoses": ("claim_header", "diagnosis_count > 0"),
    "valid service period rate": ("claim_header", "service_end >= service_start"),
    "EOBs with provider attribution": ("claim_header", "size(providers) > 0"),
    LINES_WITH_FINANCIAL_DATA: ("claim_line", "it.financial_record_count > 0"),
    LINES_WITH_SERVICE_CODES: ("claim_line", "it.service_code IS NOT NULL"),
    "claim lines with submitted amount": (
        "claim_line",
        "it.submitted_amount IS NOT NULL",
    ),
    "claim lines with allowed amount": ("claim_line", "it.allowed_amount IS NOT NULL"),
    "claim lines with provider paid amount": (
        "claim_line",
        "it.provider_paid_amount IS NOT NULL",
    ),
    "claim lines with covered paid amount": (
        "claim_line",
        "it.covered_paid_amount IS NOT NULL",
    ),
    "unsupported financial code rate": (
        "claim_line_financial",
        f"it.mapping_status = '{silver.UNSUPPORTED}'",
    ),
}


def completeness(resources: DataFrame) -> DataFrame:
    """Compute completeness rates per claim type and the duplicate resource id rate. Scans the input twice."""
    rates_expr = rows(
        named_struct(
            resource_type=quoted(_FHIR_PATHS[table]),
            metric_name=quoted(metric),
            numerator=f"qualifying_{index}",
            denominator=table,
        )
        for index, (metric, (table, _)) in enumerate(_COMPLETENESS_RATES.items())
    )
    count_exprs = {table: _count_matches_expr(table) for table in _FHIR_PATHS}
    count_exprs |= {
        f"qualifying_{index}": _count_matches_expr(*rate)
        for index, rate in enumerate(_COMPLETENESS_RATES.values())
    }
    rates_by_type = (
        resources.groupBy("claim_type_code")
        .agg(*named_columns(**count_exprs))
        .selectExpr("claim_type_code", rates_expr)
    )
    counts_by_id = resources.groupBy("resource_type", "resource_id").agg(
        *named_columns(copies="count(*)")
    )
    duplicate_rate = counts_by_id.agg(
        *named_columns(
            resource_type="'FHIR resources'",
            claim_type_code="'ALL'",
            metric_name="'duplicate resource rate'",
            numerator="count_if(resource_id IS NOT NULL AND copies > 1)",
            denominator="coalesce(sum(copies), 0)",
        )
    )
    percentage = named_columns(
        percentage="coalesce(try_divide(numerator, denominator), 0D)"
    )
    return union_all([duplicate_rate, rates_by_type.filter("denominator > 0")]).select(
        "*", *percentage
    )


def _count_unmatched_claims(
    claims: DataFrame,
    join_key: str,
    lookup: DataFrame,
    lookup_key: str,
    count_column: str,
) -> DataFrame:
    """Count claims with no match in ``lookup``, pre-aggregating by join key so hot keys do not skew the join."""
    counts_by_key = claims.groupBy("claim_type_code", *named_columns(key=join_key)).agg(
        *named_columns(**{count_column: "count(*)"})
    )
    return counts_by_key.join(
        lookup.select(*named_columns(key=lookup_key)).distinct(), "key", "left_anti"
    ).drop("key")


def _count_claims_outside_coverage(
    claims: DataFrame, coverages: DataFrame
) -> DataFrame:
    """Count claims that start outside all of their patient's coverage periods.

    Claims and periods are unioned into one timeline per patient, and a running maximum gives the latest end
    date of the periods started so far. Each window partition has one row per day and claim type, regardless
    of the patient's claim volume.
    """
    claim_events = claims.selectExpr(
        "patient_id", "service_start AS day", "claim_type_code", "1 AS claims"
    )
    coverage_events = coverages.dropna(subset="patient_id").selectExpr(
        "patient_id",
        "coverage_start AS day",
        "coalesce(coverage_end, DATE '9999-12-31') AS last_day",
    )
    events = union_all([claim_events, coverage_events]).dropna(subset="day")
    timeline = events.groupBy("patient_id", "day", "claim_type_code").agg(
        *named_columns(uncovered_claim_count="sum(claims)", last_day="max(last_day)")
    )
    flagged = timeline.select(
        "*",
        *named_columns(
            covered=f"max(last_day) {window(['patient_id'], ['day'])} >= day"
        ),
    )
    uncovered = flagged.filter("covered IS NOT TRUE AND uncovered_claim_count > 0")
    return uncovered.select("claim_type_code", "uncovered_claim_count")


def linkage(resources: DataFrame) -> DataFrame:
    """Count claims with an unknown patient, unknown coverage or uncovered service date, per claim type.

    ``resources`` is scanned several times, so pass a materialized DataFrame.
    """
    claims = silver.claims(resources)
    patients, coverages = (
        resources.filter(f"resource_type = '{resource_type}'")
        for resource_type in (PATIENT, COVERAGE)
    )
    counts = union_all(
        [
            claims.select("claim_type_code", *named_columns(claim_count="1L")),
            _count_unmatched_claims(
                claims, "patient_id", patients, "resource_id", "unknown_patient_count"
            ),
            _count_unmatched_claims(
                claims,
                extract_reference_id("coverage_reference"),
                coverages,
                "resource_id",
                "unknown_coverage_count",
            ),
            _count_claims_outside_coverage(claims, coverages),
        ]
    )
    sum_exprs = {
        column: f"coalesce(sum({column}), 0)"
        for column in counts.columns
        if column != "claim_type_code"
    }
    return counts.groupBy("claim_type_code").agg(*named_columns(**sum_exprs))
