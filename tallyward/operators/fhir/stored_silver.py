"""Rebuild nested resources from the seven flat Silver tables, so Gold and the quality checks need no raw JSON."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyward.functions.expressions import named_columns, quoted
from tallyward.functions.money import exact_sum
from tallyward.operators.fhir.bronze import ROW_KEY
from tallyward.operators.fhir.schemas import CLAIM, COVERAGE, PATIENT
from tallyward.operators.fhir.silver import DRUG_AMOUNTS
from tallyward.operators.relational import union_all

SILVER_TABLES = (
    "silver_patient",
    "silver_coverage",
    "silver_claim_header",
    "silver_claim_line",
    "silver_claim_line_financial",
    "silver_claim_diagnosis",
    "silver_claim_provider",
)
_CLAIM_LEVEL_COLUMNS = (*ROW_KEY, "eob_id", "patient_id", "claim_type_code")


def nest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild the nested resources, matching child records to claim headers by source file and position.

    Orphaned child records are kept under their ``eob_id``, in a row with a null ``resource_type``.
    """

    def to_resources(table_name: str, resource_type: str, id_column: str) -> DataFrame:
        return tables[table_name].select(
            "*",
            *named_columns(resource_type=quoted(resource_type), resource_id=id_column),
        )

    patients = to_resources("silver_patient", PATIENT, "patient_id")
    coverages = to_resources("silver_coverage", COVERAGE, "coverage_id").drop(
        "coverage_id"
    )
    return union_all([patients, coverages, _build_nested_claims(tables)])


def drop_headers(resources: DataFrame, where: str) -> DataFrame:
    """Null out ``resource_type`` on matching claims so checks treat their headers as missing. Child records are kept."""
    drop_condition = f"resource_type = '{CLAIM}' AND ({where})"
    return resources.withColumn(
        "resource_type", expr(f"if({drop_condition}, NULL, resource_type)")
    )


def _build_nested_claims(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union headers and child records and group them by claim, which takes one shuffle instead of four joins."""
    parts = {
        "lines": _with_line_financials(
            tables["silver_claim_line"], tables["silver_claim_line_financial"]
        ),
        "financials": tables["silver_claim_line_financial"],
        "diagnoses": tables["silver_claim_diagnosis"],
        "providers": tables["silver_claim_provider"],
    }
    packed_tables = [
        _pack_into_struct(
            tables["silver_claim_header"], "headers", (*ROW_KEY, "eob_id")
        )
    ]
    packed_tables += [
        _pack_into_struct(table, part, _CLAIM_LEVEL_COLUMNS)
        for part, table in parts.items()
    ]
    array_exprs = {
        name: f"sort_array(collect_list({name}))" for name in ("headers", *parts)
    }
    grouped = (
        union_all(packed_tables)
        .groupBy(*ROW_KEY, "eob_id")
        .agg(*named_columns(**array_exprs))
    )
    # Keep duplicate headers so the checks can detect them, but attach child records only to the first copy.
    return grouped.selectExpr(
        "*", "posexplode_outer(headers) AS (copy, header)"
    ).select(
        *ROW_KEY,
        *named_columns(
            resource_type=f"if(header IS NULL, NULL, '{CLAIM}')", resource_id="eob_id"
        ),
        "header.*",
        *named_columns(**{part: f"if(copy > 0, array(), {part})" for part in parts}),
    )


def _pack_into_struct(
    table: DataFrame, name: str, excluded_columns: tuple[str, ...]
) -> DataFrame:
    struct_fields = ", ".join(
        column for column in table.columns if column not in excluded_columns
    )
    return table.select(
        *ROW_KEY, "eob_id", *named_columns(**{name: f"struct({struct_fields})"})
    )


def _with_line_financials(lines: DataFrame, financials: DataFrame) -> DataFrame:
    """Add the financial record count, drug cost flag and drug amounts, which the flat line table omits."""
    line_totals = financials.groupBy(*ROW_KEY, "item_index").agg(
        *named_columns(
            records="count(*)",
            drug_costs="count_if(analytical_category = 'part_d_total_drug_cost')",
        ),
        *named_columns(
            **{
                name: exact_sum("amount", where=f"analytical_category = '{name}'")
                for name in DRUG_AMOUNTS
            }
        ),
    )
    derived_columns = named_columns(
        financial_record_count="int(coalesce(records, 0))",
        reports_drug_cost="coalesce(drug_costs, 0) > 0",
    )
    return lines.join(line_totals, [*ROW_KEY, "item_index"], "left").select(
        *lines.columns, *derived_columns, *DRUG_AMOUNTS
    )
