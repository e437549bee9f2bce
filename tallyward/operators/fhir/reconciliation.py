"""Reconcile row counts and monetary totals across Bronze, Silver and Gold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, quoted, named_struct, rows
from tallyward.functions.money import difference, exact_sum
from tallyward.operators.fhir.bronze import ROW_KEY
from tallyward.operators.fhir.reimbursement import PROVIDER_KEY
from tallyward.operators.fhir.schemas import CLAIM, PATIENT
from tallyward.operators.relational import combine_single_rows

_TOLERANCE = "0.01D"
# Aggregate metrics computed for each table.
_METRICS_BY_TABLE = {
    "bronze": {
        "bronze_patients": f"count_if(valid_resource AND resource_type = '{PATIENT}')",
        "bronze_claims": f"count_if(valid_resource AND resource_type = '{CLAIM}')",
    },
    "silver_patient": {"patients": "count(*)"},
    "silver_claim_header": {
        "headers": "count(*)",
        "announced_lines": "sum(line_item_count)",
    },
    "silver_claim_line": {"lines": "count(*)"},
    "silver_claim_line_financial": {"financials": "count(*)"},
    "silver_claim_provider": {
        "provider_groups": f"count(DISTINCT struct({', '.join(PROVIDER_KEY)}, claim_type_code))"
    },
    "gold_claim_type_summary": {
        "summed_claims": "sum(claim_count)",
        "summed_lines": "sum(claim_line_count)",
    },
    "gold_service_cost": {"summed_services": "sum(service_count)"},
    "gold_financial_components": {"summed_records": "sum(record_count)"},
    "gold_provider_reimbursement": {"provider_rows": "count(*)"},
    "gold_member_months": {
        "member_months": "count(*)",
        "member_month_keys": "count(DISTINCT struct(patient_id, coverage_month, coverage_type_code))",
    },
    "gold_spending_concentration": {"patient_cost": exact_sum("total_cost_basis")},
    "gold_high_cost_claims": {"claim_cost": exact_sum("cost_basis_amount")},
}
GOLD_TABLES = tuple(table for table in _METRICS_BY_TABLE if table.startswith("gold_"))
# The pair of metrics that each check compares.
_CHECKS = {
    "bronze_patients": ("bronze_patients", "patients"),
    "bronze_eobs": ("bronze_claims", "headers"),
    "claim_counts": ("headers", "summed_claims"),
    "header_lines": ("announced_lines", "lines"),
    "line_counts": ("lines", "summed_lines"),
    "service_counts": ("lines", "summed_services"),
    "financial_records": ("financials", "summed_records"),
    "provider_groups": ("provider_groups", "provider_rows"),
    "member_month_uniqueness": ("member_months", "member_month_keys"),
    "patient_concentration": ("patient_cost", "claim_cost"),
}


def reconcile_line_counts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row with the service date range and whether the line count matches the total in the headers."""
    header_aggs = named_columns(
        service_date_min="min(service_start)",
        service_date_max="max(service_end)",
        announced_line_count="coalesce(sum(line_item_count), 0)",
    )
    metrics = combine_single_rows(
        [headers.agg(*header_aggs), lines.agg(*named_columns(line_count="count(*)"))]
    )
    return metrics.select(
        "*", *named_columns(lines_reconcile="announced_line_count = line_count")
    )


def reconcile(bronze: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ten checks, computing each side from its own table; ``tables`` holds the Silver and Gold tables by name.

    Failed checks are reported rather than raised: duplicate ids, claims without lines and null items in
    the input all surface as mismatches.
    """
    claim_types = tables["silver_claim_header"].select(*ROW_KEY, "claim_type_code")
    providers_with_claim_type = tables["silver_claim_provider"].join(
        claim_types, list(ROW_KEY)
    )
    sources = {
        **tables,
        "bronze": bronze,
        "silver_claim_provider": providers_with_claim_type,
    }
    metrics = combine_single_rows(
        sources[table].agg(
            *named_columns(
                **{
                    name: f"coalesce(double({sql}), 0D)"
                    for name, sql in metric_exprs.items()
                }
            )
        )
        for table, metric_exprs in _METRICS_BY_TABLE.items()
    )
    match_conditions = {
        name: f"abs({difference(*metric_pair)}) < {_TOLERANCE}"
        for name, metric_pair in _CHECKS.items()
    }
    results_expr = rows(
        named_struct(
            check_name=quoted(name),
            left_value=left,
            right_value=right,
            reconciles=match_conditions[name],
        )
        for name, (left, right) in _CHECKS.items()
    )
    return metrics.selectExpr(
        results_expr, f"{' AND '.join(match_conditions.values())} AS all_reconcile"
    )
