"""Bronze layer: one validated, auditable row per ingested resource. Invalid input is retained with its error."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyward.functions.expressions import (
    case_when,
    is_in,
    named_columns,
    quoted,
    named_struct,
)
from tallyward.functions.json_text import (
    is_valid_parse,
    is_single_object,
    parse_json_fields,
    parse_wrapped,
    stringify_nested,
    unwrap_object,
)
from tallyward.functions.nested import first_where
from tallyward.operators.fhir.schemas import (
    CLAIM,
    COVERAGE,
    PATIENT,
    RESOURCE_HEADER,
    RESOURCE_TYPES,
    array,
    struct,
)
from tallyward.operators.relational import first_per_key
from tallyward.operators.validation import require_columns

FILE_COLUMNS = ("source_file", "source_system", "ingested_at")
ROW_KEY = ("source_file", "entry_position")
RESOURCE_KEY = ("source_system", "source_dataset", "resource_type", "resource_id")
DELIVERY_ORDER = ("ingested_at", *ROW_KEY)
# Valid rows deduplicate on the resource key. Invalid rows also use the row key, so none are dropped.
DEDUPLICATION_KEY = (
    *RESOURCE_KEY,
    *(f"if(valid_resource, NULL, {column})" for column in ROW_KEY),
)

# Maps each provenance column to the system suffix of the meta tag that populates it.
PROVENANCE_TAGS = {
    "source_dataset": "/source-dataset",
    "provenance_classification": "/provenance-classification",
    "beneficiary_alias": "/beneficiary-alias",
}
# Maps each alias used by auditors of the persisted table to its source column.
PROVENANCE_ALIASES = {
    "source_type": "provenance_classification",
    "acquisition_batch": "ingestion_run_id",
    "original_resource_id": "resource_id",
}
# Nesting depth of an entry's resource: Bundle object, entry array, entry object.
_ENTRY_DEPTH = 3


def new_run_id() -> str:
    """Generate a unique ingestion run ID."""
    return uuid.uuid4().hex


def with_document(
    files: DataFrame, fields: Mapping[str, str], text_depth: int | None = None
) -> DataFrame:
    """Parse the given fields into a ``document`` column, which is null unless the file is exactly one JSON object.

    Most files are parsed only once. Failed parses are rechecked, since the cause may just be a type mismatch
    or a value nested too deeply to read as a string. ``text_depth`` is the nesting depth, counting arrays and
    objects, of the values that ``fields`` reads as strings.
    """
    require_columns(files.columns, (*FILE_COLUMNS, "file_text"), "table of FHIR files")
    fallback_parse = (
        "_wrapper"
        if text_depth is None
        else parse_wrapped(stringify_nested("file_text", text_depth), **fields)
    )
    document = (
        f"CASE WHEN {is_valid_parse('_wrapper')} THEN {unwrap_object('_wrapper')}"
        f" WHEN {is_single_object('file_text')} THEN {unwrap_object(fallback_parse)} END"
    )
    parsed = files.select(
        "*", *named_columns(_wrapper=parse_wrapped("file_text", **fields))
    )
    return parsed.select(*files.columns, *named_columns(document=document))


def explode_bundles(files: DataFrame, run_id: str | None = None) -> DataFrame:
    """Explode top-level Bundles into one row per entry, without a shuffle. Other files yield one row each."""
    fields = {
        "resourceType": "STRING",
        "id": "STRING",
        "entry": array(struct(resource="STRING")),
    }
    documents = with_document(files, fields, _ENTRY_DEPTH)
    is_bundle = "document.resourceType = 'Bundle'"
    single_entry_array = f"array({named_struct(resource='file_text')})"
    files_with_entries = documents.select(
        *FILE_COLUMNS,
        *named_columns(
            malformed="document IS NULL",
            malformed_text="if(document IS NULL, file_text, NULL)",
            bundle_id=f"if({is_bundle}, document.id, NULL)",
            entries=f"CASE WHEN {is_bundle} THEN document.entry WHEN document IS NOT NULL THEN {single_entry_array} END",
        ),
    )
    # Parse the header inside the generator so a downstream filter on resource type cannot make Spark reparse it.
    entry = named_struct(
        present="it IS NOT NULL",
        json="it.resource",
        head=parse_json_fields("it.resource", RESOURCE_HEADER),
    )
    entries = files_with_entries.selectExpr(
        "* EXCEPT (entries)",
        f"posexplode_outer(transform(entries, it -> {entry})) AS (position, entry)",
    )
    is_supported = is_in("entry.head.resourceType", RESOURCE_TYPES)
    error_conditions = {
        "malformed_json": "malformed",
        "empty_bundle_entry": "entry.present IS NOT TRUE",
        "missing_bundle_entry_resource": "entry.json IS NULL",
        "missing_resourceType": "entry.head.resourceType IS NULL",
        "unsupported_resourceType": f"NOT {is_supported}",
    }
    provenance = {
        column: first_where("entry.head.meta.tag", f"endswith(it.system, '{suffix}')")
        + ".code"
        for column, suffix in PROVENANCE_TAGS.items()
    }
    validated = entries.select(
        "source_file",
        *named_columns(entry_position="coalesce(position, 0)"),
        "source_system",
        "ingested_at",
        "bundle_id",
        *named_columns(
            resource_type="entry.head.resourceType",
            resource_id="entry.head.id",
            patient_reference="coalesce(entry.head.patient.reference, entry.head.beneficiary.reference)",
            raw_json="coalesce(entry.json, malformed_text)",
            valid_resource=f"({is_supported}) IS TRUE",
            validation_error=case_when(error_conditions),
            ingestion_run_id=quoted(run_id or new_run_id()),
            **provenance,
        ),
    )
    return validated.select("*", *named_columns(**PROVENANCE_ALIASES))


def deduplicate(bronze: DataFrame) -> DataFrame:
    """Keep the earliest ingested row for each valid resource, plus all invalid rows."""
    return first_per_key(bronze, DEDUPLICATION_KEY, DELIVERY_ORDER)


def get_invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return each invalid file or Bundle entry with its position and validation error."""
    return bronze.filter("NOT valid_resource").select(
        *ROW_KEY, "resource_type", "resource_id", "validation_error"
    )


def count_by_type(bronze: DataFrame) -> DataFrame:
    """Count rows by source system, dataset, resource type and validation error."""
    group_columns = [
        "source_system",
        "source_dataset",
        "resource_type",
        "validation_error",
    ]
    return bronze.groupBy(*group_columns).agg(*named_columns(resource_count="count(*)"))


def build_ingestion_audit(bronze: DataFrame, run_id: str) -> DataFrame:
    """Build a run's audit row, with counts of resources read, invalid, inserted and skipped as duplicates.

    Counts are rolled up from resource key to resource ID to run, which takes one pass and no distinct aggregate.
    """
    count_conditions = {
        "source_file_count": "entry_position = 0",
        "resource_count": "true",
        "valid_resource_count": "valid_resource",
        "invalid_resource_count": "NOT valid_resource",
        "missing_id_count": "resource_id IS NULL",
        "missing_resource_type_count": "resource_type IS NULL",
        "patient_count": f"resource_type = '{PATIENT}'",
        "coverage_count": f"resource_type = '{COVERAGE}'",
        "eob_count": f"resource_type = '{CLAIM}'",
    }
    provenance_conditions = {
        "official_cms_resource_count": "provenance_classification = 'official_cms_synthetic'",
        "documentation_fixture_resource_count": "provenance_classification = 'documentation_based_fixture'",
    }
    per_resource_key = bronze.groupBy(*RESOURCE_KEY, "valid_resource").agg(
        *named_columns(
            **{
                name: f"count_if({condition})"
                for name, condition in (
                    count_conditions | provenance_conditions
                ).items()
            }
        ),
        *named_columns(
            kept="if(valid_resource, 1, count(*))",
            started_at="min(ingested_at)",
            completed_at="max(ingested_at)",
        ),
    )
    rollup_aggs = {
        name: f"coalesce(sum({name}), 0)"
        for name in (*count_conditions, *provenance_conditions, "kept")
    }
    rollup_aggs |= {
        "started_at": "min(started_at)",
        "completed_at": "max(completed_at)",
    }
    per_id = per_resource_key.groupBy("resource_type", "resource_id").agg(
        *named_columns(**rollup_aggs)
    )
    run_totals = per_id.agg(
        *named_columns(
            repeated="count_if(resource_id IS NOT NULL AND valid_resource_count > 1)",
            **rollup_aggs,
        )
    )
    return run_totals.selectExpr(
        f"{quoted(run_id)} AS ingestion_run_id",
        *count_conditions,
        "repeated AS duplicate_resource_count",
        "kept AS resources_inserted",
        "resource_count - kept AS resources_skipped_as_duplicates",
        *provenance_conditions,
        "started_at",
        "completed_at",
    )
