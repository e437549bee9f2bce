"""Builders for small test inputs. All people, providers, codes and addresses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims.cleaning import CLAIM_COLUMNS, clean_claims
from tallyward.operators.fhir import bronze, silver
from tallyward.sources.benchmark_files import HEADER_ALIASES
from tallyward.sources.scratch import materialize

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")


def _schema(*string_columns: str, **typed_columns: pa.DataType) -> pa.Schema:
    return pa.schema({**dict.fromkeys(string_columns, pa.string()), **typed_columns})


SCHEMAS = {
    "claim_extract": _schema(
        *CLAIM_COLUMNS,
        denial_flag=pa.int32(),
        row_id=pa.int64(),
        received_at=_TIMESTAMP_TYPE,
    ),
    "claim_reviews": _schema(
        "claim_id", "outcome", review_id=pa.int64(), reviewed_at=_TIMESTAMP_TYPE
    ),
    "fee_schedule": _schema("procedure_code", "benchmark_amount", "year"),
    "provider_services": _schema(
        "rndrng_npi",
        "rndrng_prvdr_last_org_name",
        "rndrng_prvdr_first_name",
        "rndrng_prvdr_state_abrvtn",
        "hcpcs_cd",
        "hcpcs_desc",
        "tot_srvcs",
        "avg_sbmtd_chrg",
        "avg_mdcr_alowd_amt",
        "avg_mdcr_pymt_amt",
    ),
    "benchmark_csv_lines": _schema("file_name", "line_text", line_no=pa.int64()),
    "header_aliases": _schema("header_alias", "standard_name", preference=pa.int32()),
    "fhir_files": _schema(
        "source_file", "source_system", "file_text", ingested_at=_TIMESTAMP_TYPE
    ),
    "adjudication_codes": _schema(
        "adjudication_code",
        "description",
        "analytical_category",
        "mapping_status",
        "profile_meaning",
    ),
    "eob_decisions": _schema(
        "eob_id",
        "outcome",
        "payment_date",
        decision_id=pa.int64(),
        decided_at=_TIMESTAMP_TYPE,
    ),
    "extraction_targets": _schema("beneficiary_id"),
    "extraction_log": _schema(
        "beneficiary_alias",
        "source_dataset",
        "source_type",
        "extraction_status",
        "error_text",
        entry_id=pa.int64(),
        patient_resource_count=pa.int32(),
        coverage_count=pa.int32(),
        eob_count=pa.int32(),
        updated_at=_TIMESTAMP_TYPE,
    ),
}
ADJUDICATION_CODES = [
    dict(zip(SCHEMAS["adjudication_codes"].names, row))
    for row in [
        ("ASKED", "Submitted", "submitted_amount", "confirmed", "submitted amount"),
        ("ALLOWED", "Allowed", "allowed_amount", "confirmed", "allowed amount"),
        (
            "PAID",
            "Paid to provider",
            "provider_paid_amount",
            "confirmed",
            "provider paid amount",
        ),
        (
            "COVERED",
            "Covered",
            "covered_paid_amount",
            "confirmed",
            "covered paid amount",
        ),
        (
            "MEMBER",
            "Member's part",
            "beneficiary_paid_amount",
            "confirmed",
            "beneficiary paid amount",
        ),
        ("PLAN", "Drug plan paid", "part_d_plan_paid_amount", "confirmed", None),
        ("DRUG", "Drug cost", "part_d_total_drug_cost", "candidate", None),
        ("OTHER", "Described but not mapped", None, None, "coinsurance"),
    ]
]
ALIASES = [
    {"header_alias": alias, "standard_name": name, "preference": preference}
    for name, aliases in HEADER_ALIASES.items()
    for preference, alias in enumerate(aliases)
]


def timestamp_at(hours: int) -> datetime:
    """Return the timestamp the given number of hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named raw table; omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables and the two lookup tables, write the rest empty, and return the directory path."""
    tables = {
        "adjudication_codes": ADJUDICATION_CODES,
        "header_aliases": ALIASES,
    } | tables
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def feed_rows(*overrides: dict) -> list[dict]:
    """Build one claim feed row per dict of overrides, applied on top of a default claim."""
    defaults = {
        "member_id": "M1",
        "provider_id": "P1",
        "provider_name": "Elm Clinic",
        "service_date": "2025-01-10",
        "paid_date": "2025-02-01",
        "procedure_code": "00100",
        "service_category": "Office",
        "billed_amount": "200",
        "allowed_amount": "100",
        "paid_amount": "80",
        "member_responsibility": "20",
        "denial_flag": 0,
        "region": "North",
        "payer": "Group",
        "member_months": "1000",
        "medicare_benchmark_amount": "100",
    }
    return [
        {
            "row_id": row_id,
            "received_at": timestamp_at(row_id),
            "claim_id": f"C{row_id}",
        }
        | defaults
        | override
        for row_id, override in enumerate(overrides)
    ]


def claims(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Return cleaned claims built from :func:`feed_rows`."""
    return materialize(
        clean_claims(table(spark, "claim_extract", feed_rows(*overrides)))
    )


def concept(*codes: str | None, system: str | None = None) -> dict:
    return {
        "coding": [
            {"system": system, "code": code, "display": f"About {code}"}
            for code in codes
        ]
    }


def item(
    code: str = "S1",
    sequence: int = 1,
    day: str = "2025-01-10",
    **amounts: float | None,
) -> dict:
    """Build a claim item with one adjudication per entry in ``amounts``, keyed by adjudication code."""
    adjudications = [
        {"category": concept(category), "amount": {"value": value, "currency": "USD"}}
        for category, value in amounts.items()
    ]
    return {
        "sequence": sequence,
        "service": concept(code),
        "servicedDate": day,
        "adjudication": adjudications,
    }


def eob(
    claim_id: str | None,
    claim_type: str,
    *items: dict | None,
    team: Iterable[str] = ("N1",),
    **fields: object,
) -> dict:
    return {
        "resourceType": "ExplanationOfBenefit",
        "id": claim_id,
        "type": concept(claim_type),
        "patient": {"reference": "Patient/B1"},
        "billablePeriod": {"start": "2025-01-10", "end": "2025-01-10"},
        "careTeam": [
            {"provider": {"identifier": {"value": provider_id}}} for provider_id in team
        ],
        "item": list(items),
    } | fields


def patient(patient_id: str | None, **fields: object) -> dict:
    return {"resourceType": "Patient", "id": patient_id} | fields


def coverage(
    coverage_id: str,
    start: str | None,
    end: str | None,
    patient_id: str = "B1",
    **fields: object,
) -> dict:
    return {
        "resourceType": "Coverage",
        "id": coverage_id,
        "status": "active",
        "type": concept("A"),
        "beneficiary": {"reference": f"Patient/{patient_id}"},
        "period": {"start": start, "end": end},
    } | fields


def bundle(*resources: dict, **links: str | None) -> dict:
    return {
        "resourceType": "Bundle",
        "id": "bundle",
        "link": [{"relation": relation, "url": url} for relation, url in links.items()],
        "entry": [{"resource": resource} for resource in resources],
    }


def file_rows(*contents: dict | str | None) -> list[dict]:
    """Build one ``fhir_files`` row per resource or raw text, with ingestion timestamps one hour apart."""
    return [
        {
            "source_file": f"f{i:03d}.json",
            "source_system": "portal",
            "ingested_at": timestamp_at(i),
            "file_text": json.dumps(content) if isinstance(content, dict) else content,
        }
        for i, content in enumerate(contents)
    ]


def fhir_files_df(spark: SparkSession, *contents: dict | str | None) -> DataFrame:
    return table(spark, "fhir_files", file_rows(*contents))


def resources(spark: SparkSession, *contents: dict) -> DataFrame:
    """Return Silver resources built from :func:`fhir_files_df`, without deduplication."""
    adjudication_codes_df = table(spark, "adjudication_codes", ADJUDICATION_CODES)
    return materialize(
        silver.normalise(
            bronze.explode_bundles(fhir_files_df(spark, *contents)),
            adjudication_codes_df,
        )
    )
