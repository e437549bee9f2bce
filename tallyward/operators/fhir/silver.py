"""Silver layer: typed patients, coverages and claims.

:func:`normalise` returns one row per resource, with each claim's lines, financial records, diagnoses and
providers nested as arrays. The seven flat Silver tables and all Gold tables derive from these *resources*.
Nesting keeps child records with their claim even when ids are duplicated or missing, and avoids later joins.

The expressions below reference the intermediate columns built by :func:`normalise`: the parsed ``patient``,
``coverage`` or ``claim``, the dictionary as ``mappings``, and the claim's ``claim_type`` and coded ``adjudications``.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tallyward.functions.expressions import is_in, named_columns, named_struct
from tallyward.functions.json_text import parse_json_fields
from tallyward.functions.money import array_sum
from tallyward.functions.nested import (
    flatten_non_null,
    transform_non_null,
    first,
    first_where,
    length,
    compact_array,
    extract_reference_id,
)
from tallyward.functions.parsing import partial_date
from tallyward.operators.fhir import schemas
from tallyward.operators.fhir.bronze import DELIVERY_ORDER, RESOURCE_KEY, ROW_KEY
from tallyward.operators.fhir.dictionary import with_dictionary
from tallyward.operators.fhir.schemas import CLAIM, COVERAGE, PATIENT
from tallyward.operators.relational import first_per_key, first_per_key_in_place

SUPPORTED_CLAIM_TYPES = ("PDE", "CARRIER", "OUTPATIENT")
UNSUPPORTED = "unsupported"

# Analytical categories that are pivoted into line-level amount columns.
LINE_AMOUNTS = (
    "submitted_amount",
    "allowed_amount",
    "provider_paid_amount",
    "covered_paid_amount",
    "beneficiary_paid_amount",
    "deductible_amount",
    "coinsurance_amount",
    "noncovered_amount",
)
DRUG_AMOUNTS = (
    "part_d_plan_paid_amount",
    "part_d_patient_paid_amount",
    "part_d_total_drug_cost",
)

_LINEAGE_COLUMNS = (*ROW_KEY, "ingested_at", *RESOURCE_KEY, "provenance_classification")

_ADDRESS = "coalesce({}, {})".format(
    first_where("patient.address", "it.use = 'home'"), first("patient.address")
)
_PATIENT_COLUMNS = {
    "gender": "patient.gender",
    "birth_date": partial_date("patient.birthDate"),
    "deceased_flag": "patient.deceasedBoolean IS TRUE OR patient.deceasedDateTime IS NOT NULL",
    "state": f"{_ADDRESS}.state",
    "postal_code": f"{_ADDRESS}.postalCode",
}
_COVERAGE_COLUMNS = {
    "coverage_status": "coverage.status",
    "coverage_type_code": first("coverage.type.coding") + ".code",
    "coverage_type_display": first("coverage.type.coding") + ".display",
    "subscriber_reference": "coverage.subscriber.reference",
    "payor_reference": first("coverage.payor") + ".reference",
    "coverage_start": partial_date("coverage.period.start"),
    "coverage_end": partial_date("coverage.period.end"),
}


def _preferred_code_expr(codings: str, *predicates: str) -> str:
    """Select a code by trying each predicate in priority order, falling back to the first coding."""
    candidates = [
        *(first_where(codings, predicate) for predicate in predicates),
        first(codings),
    ]
    return "coalesce({})".format(", ".join(f"{coding}.code" for coding in candidates))


_CLAIM_TYPE = _preferred_code_expr(
    "claim.type.coding",
    f"endswith(it.system, '{schemas.CLAIM_TYPE_SYSTEM}')",
    is_in("it.code", SUPPORTED_CLAIM_TYPES),
)
_SERVICE_START = partial_date("claim.billablePeriod.start")
_SERVICE_END = partial_date("claim.billablePeriod.end")
_HEADER_COLUMNS = {
    "claim_status": "claim.status",
    "claim_type_code": "claim_type",
    "claim_type_display": "coalesce({}.display, {}.display)".format(
        first_where("claim.type.coding", "it.code = claim_type"),
        first("claim.type.coding"),
    ),
    "service_start": _SERVICE_START,
    "service_end": _SERVICE_END,
    "service_duration_days": f"datediff({_SERVICE_END}, {_SERVICE_START}) + 1",
    "provider_reference": "coalesce(claim.provider.reference, claim.provider.identifier.value)",
    "coverage_reference": first("claim.insurance") + ".coverage.reference",
    "diagnosis_count": length("claim.diagnosis"),
    "line_item_count": length("claim.item"),
    "claim_payment_amount": "claim.payment.amount.value",
}


def _adjudications_expr() -> str:
    """Build each item's array of adjudications (index, code, amount and category). Unknown codes are kept."""
    predicates = (
        schemas.is_adjudication_system("it.system"),
        "mappings[it.code] IS NOT NULL",
    )
    coded = named_struct(
        index="entry_index",
        code=_preferred_code_expr("entry.category.coding", *predicates),
        amount="entry.amount.value",
    )
    category = "mappings[it.code].analytical_category"
    mapped = named_struct(
        index="it.index", code="it.code", amount="it.amount", category=category
    )
    return f"transform(claim.item, item -> transform({transform_non_null('item.adjudication', 'entry', coded)}, it -> {mapped}))"


def _lines_expr() -> str:
    """Build the lines array with each item's amounts and preferred service coding (HCPCS, then CPT, then the first)."""
    codings = "coalesce(item.service.coding, item.productOrService.coding)"
    preferred_codings = [
        first_where(codings, f"contains(it.system, '{system}')")
        for system in ("hcpcs", "cpt")
    ]
    service = f"coalesce({', '.join(preferred_codings)}, {first(codings)})"
    adjudications = "adjudications[item_index]"
    line = named_struct(
        item_index="item_index",
        line_number="item.sequence",
        service_date=f"coalesce({partial_date('item.servicedDate')}, {partial_date('item.servicedPeriod.start')})",
        service_code=f"{service}.code",
        service_display=f"{service}.display",
        service_code_system=f"{service}.system",
        quantity="item.quantity.value",
        financial_record_count=f"size({adjudications})",
        reports_drug_cost=f"exists({adjudications}, it -> it.category <=> 'part_d_total_drug_cost')",
        **{
            name: array_sum(adjudications, "it.amount", f"it.category = '{name}'")
            for name in (*LINE_AMOUNTS, *DRUG_AMOUNTS)
        },
    )
    return transform_non_null("claim.item", "item", line)


def _financials_expr() -> str:
    """Build a flat array of item adjudications, taking display and system from the first coding with a matching code."""
    adjudication = "item.adjudication[entry.index]"
    coding = first_where(f"{adjudication}.category.coding", "it.code = entry.code")
    financial = named_struct(
        item_index="item_index",
        adjudication_index="entry.index",
        line_number="item.sequence",
        adjudication_code="entry.code",
        adjudication_display=f"{coding}.display",
        code_system=f"{coding}.system",
        amount="entry.amount",
        currency=f"{adjudication}.amount.currency",
        mapping_status=f"if(entry.category IS NULL, '{UNSUPPORTED}', mappings[entry.code].mapping_status)",
        analytical_category="coalesce(entry.category, 'unknown')",
    )
    item_financials = transform_non_null(
        "claim.item",
        "item",
        f"transform(adjudications[item_index], entry -> {financial})",
    )
    return f"flatten({item_financials})"


def _diagnoses_expr() -> str:
    """Build the diagnoses array with the first coding and all type codes of each diagnosis."""
    coding = first("entry.diagnosisCodeableConcept.coding")
    diagnosis = named_struct(
        diagnosis_index="entry_index",
        diagnosis_sequence="entry.sequence",
        diagnosis_code=f"{coding}.code",
        diagnosis_display=f"{coding}.display",
        diagnosis_code_system=f"{coding}.system",
        diagnosis_type=f"concat_ws('|', {flatten_non_null('entry.type.coding')}.code)",
    )
    return transform_non_null("claim.diagnosis", "entry", diagnosis)


def _providers_expr() -> str:
    """Build the providers array from the care team, falling back to the claim-level provider.

    The fallback is used only if that provider has an identifier or reference.
    """

    def build_provider_struct(
        party: str, role_code: str, role_display: str, source: str
    ) -> str:
        return named_struct(
            provider_identifier=f"{party}.identifier.value",
            provider_reference=f"{party}.reference",
            provider_role_code=role_code,
            provider_role_display=role_display,
            provider_source=source,
        )

    care_team = compact_array("claim.careTeam")
    role = first("member.role.coding")
    member = build_provider_struct(
        "member.provider", f"{role}.code", f"{role}.display", "'careTeam.provider'"
    )
    fallback_source = f"concat('{CLAIM}.provider.', if(claim.provider.identifier.value IS NULL, 'reference', 'identifier'))"
    claim_provider = build_provider_struct(
        "claim.provider", "string(NULL)", "string(NULL)", fallback_source
    )
    fallback = f"filter(array({claim_provider}), it -> coalesce(it.provider_identifier, it.provider_reference) IS NOT NULL)"
    return f"if(size({care_team}) > 0, transform({care_team}, member -> {member}), {fallback})"


# Maps each nested claim part to its source FHIR field and SQL expression.
_PARTS = {
    "lines": ("item", _lines_expr()),
    "financials": ("item", _financials_expr()),
    "diagnoses": ("diagnosis", _diagnoses_expr()),
    "providers": ("careTeam", _providers_expr()),
}
CLAIM_PARTS = tuple(_PARTS)


def _parse_resource_expr(resource_type: str, fields: Mapping[str, str]) -> str:
    return parse_json_fields(
        f"if(resource_type = '{resource_type}', raw_json, NULL)",
        schemas.struct(**fields),
    )


def normalise(
    bronze: DataFrame,
    dictionary: DataFrame | None = None,
    parts: Collection[str] = CLAIM_PARTS,
) -> DataFrame:
    """Convert each valid Bronze row to a typed row. Each resource is parsed once, with no shuffle.

    Only the requested claim ``parts`` are parsed. Without a dictionary, every adjudication code is marked
    unsupported, which is sufficient for tables that have no amounts.
    """
    skipped_fields = {field for field, _ in _PARTS.values()} - {
        _PARTS[part][0] for part in parts
    }
    mapped_codes = (
        None
        if dictionary is None
        else dictionary.filter("analytical_category IS NOT NULL")
    )
    parsed = with_dictionary(
        bronze.filter("valid_resource"),
        mapped_codes,
        "analytical_category",
        "mapping_status",
    ).select(
        *_LINEAGE_COLUMNS,
        *named_columns(
            mappings="dictionary",
            patient=_parse_resource_expr(PATIENT, schemas.PATIENT_FIELDS),
            coverage=_parse_resource_expr(COVERAGE, schemas.COVERAGE_FIELDS),
            claim=_parse_resource_expr(
                CLAIM,
                schemas.CLAIM_FIELDS
                | dict.fromkeys(skipped_fields, schemas.ID_ONLY_ARRAY),
            ),
        ),
    )
    shared_columns = named_columns(
        claim_type=_CLAIM_TYPE,
        adjudications="NULL" if "item" in skipped_fields else _adjudications_expr(),
    )
    referenced_patient_id = extract_reference_id(
        "coalesce(claim.patient.reference, coverage.beneficiary.reference)"
    )
    return parsed.select("*", *shared_columns).select(
        *_LINEAGE_COLUMNS,
        *named_columns(
            patient_id=f"if(resource_type = '{PATIENT}', resource_id, {referenced_patient_id})"
        ),
        *named_columns(**_PATIENT_COLUMNS, **_COVERAGE_COLUMNS, **_HEADER_COLUMNS),
        *named_columns(**{part: _PARTS[part][1] for part in parts}),
    )


def deduplicate(resources: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Deduplicate resources, keeping the first record of each in delivery order.

    This is equivalent to deduplicating Bronze first, but shuffles only the typed columns used downstream
    instead of the raw JSON. For materialized resources, ``in_place`` limits the shuffle to little more than
    the duplicated rows.
    """
    return (first_per_key_in_place if in_place else first_per_key)(
        resources, RESOURCE_KEY, DELIVERY_ORDER
    )


def _filter_by_type(resources: DataFrame, resource_type: str) -> DataFrame:
    return resources.filter(f"resource_type = '{resource_type}'")


def claims(resources: DataFrame) -> DataFrame:
    """Return the claim resources with their nested parts, renaming ``resource_id`` to ``eob_id``."""
    return _filter_by_type(resources, CLAIM).withColumnRenamed("resource_id", "eob_id")


def explode_claim_part(resources: DataFrame, part: str) -> DataFrame:
    """Explode a claim's ``lines``, ``financials``, ``diagnoses`` or ``providers`` to one row per element."""
    return claims(resources).selectExpr(
        *ROW_KEY, "eob_id", "patient_id", "claim_type_code", f"inline({part})"
    )


def extract_patients(resources: DataFrame) -> DataFrame:
    """Return patient demographics with the home address, falling back to the first address."""
    return _filter_by_type(resources, PATIENT).select(
        *ROW_KEY, "patient_id", *_PATIENT_COLUMNS
    )


def extract_coverages(resources: DataFrame) -> DataFrame:
    """Return coverage periods. Open-ended periods have a null end date."""
    provenance_columns = ["source_dataset", "provenance_classification"]
    return _filter_by_type(resources, COVERAGE).selectExpr(
        *ROW_KEY,
        "resource_id AS coverage_id",
        "patient_id",
        *_COVERAGE_COLUMNS,
        *provenance_columns,
    )


def extract_claim_headers(resources: DataFrame) -> DataFrame:
    """Return one header row per claim."""
    return claims(resources).select(*ROW_KEY, "eob_id", "patient_id", *_HEADER_COLUMNS)


def extract_claim_lines(resources: DataFrame) -> DataFrame:
    """Return one row per claim item, with its service code and line-level amounts."""
    service_columns = [
        "service_date",
        "service_code",
        "service_display",
        "service_code_system",
        "quantity",
    ]
    return explode_claim_part(resources, "lines").select(
        *ROW_KEY,
        "item_index",
        "eob_id",
        "line_number",
        "patient_id",
        "claim_type_code",
        *service_columns,
        *LINE_AMOUNTS,
    )


def extract_claim_line_financials(resources: DataFrame) -> DataFrame:
    """Return one row per item adjudication, with its analytical category."""
    id_columns = [
        "item_index",
        "adjudication_index",
        "eob_id",
        "line_number",
        "claim_type_code",
    ]
    code_columns = ["adjudication_code", "adjudication_display", "code_system"]
    return explode_claim_part(resources, "financials").select(
        *ROW_KEY,
        *id_columns,
        *code_columns,
        "amount",
        "currency",
        "mapping_status",
        "analytical_category",
    )


def extract_claim_diagnoses(resources: DataFrame) -> DataFrame:
    """Return one row per claim diagnosis."""
    code_columns = [
        "diagnosis_code",
        "diagnosis_display",
        "diagnosis_code_system",
        "diagnosis_type",
    ]
    return explode_claim_part(resources, "diagnoses").select(
        *ROW_KEY,
        "diagnosis_index",
        "eob_id",
        "patient_id",
        "diagnosis_sequence",
        *code_columns,
    )


def extract_claim_providers(resources: DataFrame) -> DataFrame:
    """Return one row per attributed provider on each claim."""
    return explode_claim_part(resources, "providers").drop("claim_type_code")


def tables(resources: DataFrame) -> dict[str, DataFrame]:
    """Return the seven flat Silver tables, keyed by table name."""
    return {
        "silver_patient": extract_patients(resources),
        "silver_coverage": extract_coverages(resources),
        "silver_claim_header": extract_claim_headers(resources),
        "silver_claim_line": extract_claim_lines(resources),
        "silver_claim_line_financial": extract_claim_line_financials(resources),
        "silver_claim_diagnosis": extract_claim_diagnoses(resources),
        "silver_claim_provider": extract_claim_providers(resources),
    }
