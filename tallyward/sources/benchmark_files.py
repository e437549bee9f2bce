"""Readers for the optional benchmark inputs: the fee schedule and the public provider and service statistics."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns, quoted
from tallyward.operators.claims.benchmarks import (
    FEE_SCHEDULE_COLUMNS,
    REQUIRED_SERVICE_COLUMNS,
    SERVICE_COLUMNS,
    VALID_SERVICE_CONDITION,
    normalize_services,
)
from tallyward.operators.relational import broadcast_if_small
from tallyward.operators.validation import require_columns
from tallyward.sources.tables import read_optional, with_row_numbers

# Normalized header aliases for the public statistics, most preferred first.
HEADER_ALIASES = {
    "provider_npi": (
        "provider_npi",
        "npi",
        "rndrng_npi",
        "rendering_npi",
        "national_provider_identifier",
    ),
    "provider_name": (
        "provider_name",
        "rndrng_prvdr_last_org_name",
        "rendering_provider_name",
        "provider_last_name_organization_name",
    ),
    "provider_first_name": (
        "provider_first_name",
        "rndrng_prvdr_first_name",
        "rendering_provider_first_name",
    ),
    "provider_state": (
        "provider_state",
        "state",
        "rndrng_prvdr_state_abrvtn",
        "rendering_provider_state",
    ),
    "procedure_code": ("procedure_code", "hcpcs_code", "hcpcs_cd", "hcpcs"),
    "service_description": (
        "service_description",
        "hcpcs_description",
        "hcpcs_desc",
        "description",
    ),
    "number_of_services": (
        "number_of_services",
        "tot_srvcs",
        "total_services",
        "services",
        "line_srvc_cnt",
    ),
    "submitted_charge_amount": (
        "submitted_charge_amount",
        "avg_sbmtd_chrg",
        "average_submitted_charge_amount",
        "average_submitted_charge",
    ),
    "medicare_allowed_amount": (
        "medicare_allowed_amount",
        "avg_mdcr_alowd_amt",
        "average_medicare_allowed_amount",
        "average_medicare_allowed",
    ),
    "medicare_payment_amount": (
        "medicare_payment_amount",
        "avg_mdcr_pymt_amt",
        "average_medicare_payment_amount",
        "average_medicare_payment",
    ),
}
_HEADER_SEPARATORS = r"[-_ /.()$]+"
# Matches a comma and the following cell. Possessive quantifiers avoid a regex stack overflow on very long cells.
_CSV_CELL = r',((?:"[^"]*+")*+[^,]*+)'


def read_fee_schedule(
    spark: SparkSession, location: str | None, *, multiline: bool = True
) -> DataFrame:
    """Read the fee schedule from CSV or Parquet, or return an empty DataFrame if it is missing."""
    return read_optional(spark, location, FEE_SCHEDULE_COLUMNS, multiline=multiline)


def read_provider_services(
    spark: SparkSession, location: str | None, *, multiline: bool = True
) -> DataFrame:
    """Read one publisher's CSV or Parquet statistics with standard column names. Missing input yields no rows."""
    return with_standard_names(
        read_optional(spark, location, SERVICE_COLUMNS, multiline=multiline)
    )


def with_standard_names(
    services_df: DataFrame, aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES
) -> DataFrame:
    """Select each standard column by its most preferred header alias, raising if a required column is missing."""
    headers = [
        re.sub(_HEADER_SEPARATORS, "_", column.lower()).strip("_")
        for column in services_df.columns
    ]
    column_mapping = {}
    for name, candidates in aliases.items():
        if indices := [
            headers.index(alias) for alias in candidates if alias in headers
        ]:
            column_mapping[name] = f"cell_{indices[0]}"
    require_columns(
        column_mapping, REQUIRED_SERVICE_COLUMNS, "provider and service input"
    )
    positional_df = services_df.toDF(
        *(f"cell_{index}" for index in range(len(headers)))
    )
    return positional_df.select(
        *named_columns(
            **{
                name: f"string({column_mapping.get(name, 'NULL')})"
                for name in SERVICE_COLUMNS
            }
        )
    )


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` and ``line_text`` for :func:`services_from_csv_lines`."""
    numbered_df = with_row_numbers(spark.read.text(location, recursiveFileLookup=True))
    return numbered_df.selectExpr(
        "_file AS file_name", "_row_in_file AS line_no", "value AS line_text"
    )


def _split_csv_line(line_expr: str) -> str:
    """Build SQL that splits a CSV record into cells, with empty ones as null. ``from_csv`` needs a known column count."""
    unquote_expr = r"""if(startswith(cell, '"'), replace(regexp_replace(cell, r'^"|"\z', ''), '""', '"'), cell)"""
    cells_expr = f"regexp_extract_all(concat(',', {line_expr}), r'{_CSV_CELL}')"
    return f"""transform({cells_expr}, cell -> if(cell IN ('', '""'), NULL, {unquote_expr}))"""


def _detect_header_layouts(lines_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return each file's header line number, standard column indices and missing required columns."""
    headers_df = lines_df.groupBy("file_name").agg(
        *named_columns(header_line="min(line_no)", header="min_by(line_text, line_no)")
    )
    cells_df = headers_df.selectExpr(
        "file_name",
        "header_line",
        f"posexplode_outer({_split_csv_line('header')}) AS (place, cell)",
    )
    alias_expr = (
        f"trim(BOTH '_' FROM regexp_replace(lower(cell), r'{_HEADER_SEPARATORS}', '_'))"
    )
    mapped_df = cells_df.select("*", *named_columns(header_alias=alias_expr)).join(
        aliases_df, "header_alias", "left"
    )
    index_exprs = {
        name: f"min_by(place, struct(preference, place)) FILTER (WHERE standard_name = {quoted(name)})"
        for name in SERVICE_COLUMNS
    }
    missing_sql = ", ".join(
        f"if({name} IS NULL, {quoted(name)}, NULL)"
        for name in sorted(REQUIRED_SERVICE_COLUMNS)
    )
    layouts_df = mapped_df.groupBy("file_name", "header_line").agg(
        *named_columns(**index_exprs)
    )
    return layouts_df.select(
        "*",
        *named_columns(missing_columns=f"nullif(concat_ws('|', {missing_sql}), '')"),
    )


def services_from_csv_lines(lines_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Parse valid statistics from CSV files whose headers vary by source, which a single CSV scan cannot handle.

    ``aliases_df`` has ``header_alias``, ``standard_name`` and ``preference``. A file missing required
    columns yields a single row listing them in ``missing_columns``; the other files are still processed.
    """
    joined_df = lines_df.join(
        broadcast_if_small(_detect_header_layouts(lines_df, aliases_df)), "file_name"
    )
    filtered_df = joined_df.filter(
        "(line_no = header_line) = (missing_columns IS NOT NULL)"
    )
    split_df = filtered_df.select(
        "*",
        *named_columns(
            cells=f"if(missing_columns IS NULL, {_split_csv_line('line_text')}, NULL)"
        ),
    )
    # Inlining a single-element array stops Spark from re-splitting the line for every column in the filter.
    fields_sql = ", ".join(f"get(cells, {name}) AS {name}" for name in SERVICE_COLUMNS)
    services_df = split_df.selectExpr(
        "file_name",
        "line_no",
        "missing_columns",
        f"inline(array(struct({fields_sql})))",
    )
    return normalize_services(services_df).filter(
        f"missing_columns IS NOT NULL OR {VALID_SERVICE_CONDITION}"
    )
