"""Profile the fields, codes and provider references of raw claims before any mapping.

Profiles read Bronze without deduplication and include every coding, not just the one selected for Silver.
"""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import (
    case_when,
    is_in,
    named_columns,
    quoted,
    named_struct,
)
from tallyward.functions.json_text import parse_json_fields
from tallyward.functions.nested import (
    flatten_non_null,
    count_where,
    first_where,
    compact_array,
)
from tallyward.functions.parsing import full_date
from tallyward.operators.fhir import schemas
from tallyward.operators.fhir.dictionary import with_dictionary
from tallyward.operators.fhir.schemas import (
    ADJUDICATIONS,
    CLAIM,
    CLAIM_FIELDS,
    COVERAGE,
    PATIENT,
    array,
    struct,
)

# The claim types of the Medicare claims API.
KNOWN_CLAIM_TYPES = (
    "CARRIER",
    "DME",
    "HHA",
    "HOSPICE",
    "INPATIENT",
    "OUTPATIENT",
    "SNF",
    "PDE",
)
MISSING_CODE = "<missing>"

_AMOUNT_CONCEPTS = (
    "submitted amount",
    "allowed amount",
    "provider paid amount",
    "covered paid amount",
    "beneficiary paid amount",
)
_CARE_TEAM_LINK_FIELDS = {"careTeamSequence": "STRING", "careTeamLinkId": "STRING"}
_ITEM_ADJUDICATIONS = flatten_non_null("claim.item.adjudication")


def _preferred_code_expr(codings: str, is_preferred: str, fallback: str) -> str:
    """Build SQL for the first preferred non-empty code, defaulting to the first non-empty code, then ``fallback``."""
    candidates = [
        first_where(codings, condition)
        for condition in (f"it.code != '' AND {is_preferred}", "it.code != ''")
    ]
    return f"coalesce({candidates[0]}.code, {candidates[1]}.code, {quoted(fallback)})"


_EOB_TYPE = _preferred_code_expr(
    "claim.type.coding", is_in("it.code", KNOWN_CLAIM_TYPES), "<unknown>"
)
_ADJUDICATION_CODE = _preferred_code_expr(
    "adjudication.category.coding",
    f"(dictionary[it.code] IS NOT NULL OR {schemas.is_adjudication_system('it.system')})",
    MISSING_CODE,
)
_ADJUDICATION_CODES = (
    f"transform({_ITEM_ADJUDICATIONS}, adjudication -> {_ADJUDICATION_CODE})"
)


def parse_raw_claims(
    bronze: DataFrame, *standard_fields: str, **custom_fields: str
) -> DataFrame:
    """Filter Bronze to claims, parse the requested fields into a ``claim`` struct and add ``eob_type``."""
    schema = struct(
        **{field: CLAIM_FIELDS[field] for field in ("type", *standard_fields)}
        | custom_fields
    )
    parsed = bronze.filter(f"resource_type = '{CLAIM}'").select(
        "*", *named_columns(claim=parse_json_fields("raw_json", schema))
    )
    return parsed.select("*", *named_columns(eob_type=_EOB_TYPE))


def _explode_observations(claims: DataFrame, array_expr: str) -> DataFrame:
    """Explode each claim's array of observations into one row per struct, keeping ``eob_type``."""
    return claims.selectExpr("eob_type", f"inline({array_expr})")


def count_claims_by_type(bronze: DataFrame) -> DataFrame:
    """Count raw claims by claim type."""
    return (
        parse_raw_claims(bronze)
        .groupBy("eob_type")
        .agg(*named_columns(resource_count="count(*)"))
    )


def compute_field_availability(bronze: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the fill rate of fourteen analytical fields per claim type.

    Objects are parsed as maps or strings, so they count as populated even if Silver ignores all their fields.
    """
    string_map_type = "MAP<STRING, STRING>"
    claims = parse_raw_claims(
        with_dictionary(bronze, dictionary, "profile_meaning"),
        "patient",
        "billablePeriod",
        "careTeam",
        "diagnosis",
        "insurance",
        provider=string_map_type,
        payment=string_map_type,
        item=array(
            struct(
                service=string_map_type,
                productOrService=string_map_type,
                adjudication=ADJUDICATIONS,
            )
        ),
    )
    meanings_expr = (
        f"transform({_ADJUDICATION_CODES}, code -> dictionary[code].profile_meaning)"
    )
    conditions = {
        "patient reference": "claim.patient.reference != ''",
        "billable period start": "claim.billablePeriod.start != ''",
        "billable period end": "claim.billablePeriod.end != ''",
        "provider": "size(claim.provider) > 0 OR size(claim.careTeam) > 0",
        "diagnosis": "size(claim.diagnosis) > 0",
        "items": "size(claim.item) > 0",
        "HCPCS/service": "exists(claim.item, it -> size(it.service) > 0 OR size(it.productOrService) > 0)",
        "payment": "size(claim.payment) > 0",
        "insurance/coverage": "size(claim.insurance) > 0",
        **{
            concept: f"array_contains(meanings, '{concept}')"
            for concept in _AMOUNT_CONCEPTS
        },
    }
    counts = named_columns(
        resource_count="count(*)",
        **{field: f"count_if({condition})" for field, condition in conditions.items()},
    )
    wide_counts = (
        claims.select("*", *named_columns(meanings=meanings_expr))
        .groupBy("eob_type")
        .agg(*counts)
    )
    unpivoted = wide_counts.unpivot(
        ["eob_type", "resource_count"], None, "field", "populated_count"
    )
    fill_rate = named_columns(populated_percentage="populated_count / resource_count")
    return unpivoted.select(
        "eob_type", "field", "resource_count", "populated_count", *fill_rate
    )


def summarize_financial_codes(bronze: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Summarize the usage, amount fill rate and mapping status of each adjudication code on claim items."""
    code_lookup = dictionary.select(
        "adjudication_code", "description", "profile_meaning"
    )
    is_carin_coding = (
        f"it.code != '' AND endswith(it.system, '{schemas.CARIN_ADJUDICATION_SYSTEM}')"
    )
    observation = named_struct(
        adjudication_code=_ADJUDICATION_CODE,
        has_amount="adjudication.amount.value IS NOT NULL",
        carin_codes=f"filter(adjudication.category.coding, it -> {is_carin_coding}).code",
    )
    item_schema = array(struct(adjudication=ADJUDICATIONS))
    claims = parse_raw_claims(
        with_dictionary(bronze, code_lookup, "description", "profile_meaning"),
        item=item_schema,
    )
    observations = _explode_observations(
        claims, f"transform({_ITEM_ADJUDICATIONS}, adjudication -> {observation})"
    )
    is_first_row = "coalesce(place, 0) = 0"
    aggregations = named_columns(
        claim_types_observed="concat_ws('|', array_sort(collect_set(eob_type)))",
        occurrence_count=f"count_if({is_first_row})",
        amount_populated_count=f"count_if({is_first_row} AND has_amount)",
        amount_coverage=f"count_if({is_first_row} AND has_amount) / count_if({is_first_row})",
        carin_codes_observed="concat_ws('|', array_sort(collect_set(carin_code)))",
    )
    exploded = observations.selectExpr(
        "* EXCEPT (carin_codes)", "posexplode_outer(carin_codes) AS (place, carin_code)"
    )
    code_stats = exploded.groupBy("adjudication_code").agg(*aggregations)
    status = case_when(
        {"unsupported": "description IS NULL", "candidate": "profile_meaning IS NULL"},
        "confirmed",
    )
    return code_stats.join(code_lookup.distinct(), "adjudication_code", "left").select(
        "adjudication_code",
        "description",
        *code_stats.columns[1:],
        *named_columns(
            proposed_analytical_meaning="profile_meaning", mapping_status=status
        ),
    )


def build_code_inventory(bronze: DataFrame) -> DataFrame:
    """Count claim type, service, diagnosis and adjudication codings, treating concept text as an extra coding."""
    concepts = {
        "type": "array(claim.type)",
        "item[].service": "claim.item.service",
        "item[].productOrService": "claim.item.productOrService",
        "diagnosis[].diagnosisCodeableConcept": "claim.diagnosis.diagnosisCodeableConcept",
        "diagnosis[].type[]": flatten_non_null("claim.diagnosis.type"),
        "item[].adjudication[].category": f"{_ITEM_ADJUDICATIONS}.category",
        "addItem[].adjudication[].category": f"{flatten_non_null('claim.addItem.adjudication')}.category",
        "total[].category": "claim.total.category",
    }

    def codings_expr(path: str, concepts_expr: str) -> str:
        coding = named_struct(
            path=quoted(path),
            code_system="it.system",
            code="it.code",
            code_version="it.version",
        )
        text_coding = named_struct(
            path=quoted(path),
            code_system="'<text>'",
            code="it",
            code_version="string(NULL)",
        )
        coding_array = (
            f"transform({flatten_non_null(f'{concepts_expr}.coding')}, it -> {coding})"
        )
        return f"{coding_array}, transform({compact_array(f'{concepts_expr}.text')}, it -> {text_coding})"

    concept_schema = struct(
        coding=array(schemas.string_struct("system", "code", "version")), text="STRING"
    )
    adjudication_schema = array(struct(category=concept_schema))
    claims = parse_raw_claims(
        bronze,
        type=concept_schema,
        item=array(
            struct(
                service=concept_schema,
                productOrService=concept_schema,
                adjudication=adjudication_schema,
            )
        ),
        diagnosis=array(
            struct(diagnosisCodeableConcept=concept_schema, type=array(concept_schema))
        ),
        addItem=array(struct(adjudication=adjudication_schema)),
        total=adjudication_schema,
    )
    claim_codings = claims.select(
        "eob_type",
        *named_columns(
            found=f"concat({', '.join(codings_expr(*c) for c in concepts.items())})"
        ),
    )
    # Emit both the full and the deduplicated codings of each claim, so counting claims needs no distinct aggregate.
    exploded = claim_codings.selectExpr(
        "eob_type",
        "posexplode(array(found, array_distinct(found))) AS (is_distinct, codings)",
    )
    counts = named_columns(
        occurrence_count="count_if(is_distinct = 0)",
        resource_count="count_if(is_distinct = 1)",
    )
    group_keys = ["eob_type", "path", "code_system", "code", "code_version"]
    return (
        exploded.selectExpr("eob_type", "is_distinct", "inline(codings)")
        .groupBy(*group_keys)
        .agg(*counts)
    )


def summarize_provider_references(bronze: DataFrame) -> DataFrame:
    """Count provider references and identifiers by claim type, FHIR path, identifier system and role."""

    def observations_expr(
        path: str,
        array_expr: str,
        field: str,
        *,
        is_party: bool,
        role: str = "string(NULL)",
    ) -> str:
        party = f"it.{field}" if is_party else f"CAST(NULL AS {schemas.PARTY})"
        observation = named_struct(path=quoted(path), role_code=role, party=party)
        return f"transform(filter({compact_array(array_expr)}, it -> it.{field} IS NOT NULL), it -> {observation})"

    role_codes = (
        "nullif(concat_ws('|', filter(it.role.coding.code, code -> code != '')), '')"
    )
    path_exprs = [
        observations_expr("provider", "array(claim)", "provider", is_party=True),
        observations_expr(
            "careTeam[].provider",
            "claim.careTeam",
            "provider",
            is_party=True,
            role=role_codes,
        ),
        observations_expr(
            "item[].careTeamSequence", "claim.item", "careTeamSequence", is_party=False
        ),
        observations_expr(
            "item[].careTeamLinkId", "claim.item", "careTeamLinkId", is_party=False
        ),
    ]
    item_schema = array(struct(**_CARE_TEAM_LINK_FIELDS))
    observations = _explode_observations(
        parse_raw_claims(bronze, "provider", "careTeam", item=item_schema),
        f"concat({', '.join(path_exprs)})",
    )
    counts = named_columns(
        observation_count="count(*)",
        reference_count="count(party.reference)",
        identifier_count="count(party.identifier.value)",
        distinct_identifier_count="count(DISTINCT party.identifier.value)",
    )
    group_keys = [
        "eob_type",
        "path",
        *named_columns(identifier_system="party.identifier.system"),
        "role_code",
    ]
    return observations.groupBy(*group_keys).agg(*counts)


def _claim_summary_exprs() -> dict[str, str]:
    """Return the per-claim SQL expressions aggregated by :func:`summary`."""

    def service_codings_expr(item: str) -> str:
        return flatten_non_null(
            f"array({item}.service.coding, {item}.productOrService.coding)"
        )

    def has_reference_or_identifier(party: str) -> str:
        return f"{party}.reference != '' OR {party}.identifier.value != ''"

    periods = f"array_append({compact_array('claim.item.servicedPeriod')}, claim.billablePeriod)"
    date_strings = flatten_non_null(
        f"array({periods}.start, {periods}.end, claim.item.servicedDate)"
    )
    is_hcpcs = "coding.code != '' AND lower(coding.system) RLIKE 'hcpcs|cpt'"
    service_codes = flatten_non_null(
        f"transform(claim.item, item -> {service_codings_expr('item')}.code)"
    )
    is_unknown = (
        f"code != {quoted(MISSING_CODE)} AND dictionary[code].description IS NULL"
    )
    return {
        "lines": f"size({compact_array('claim.item')})",
        "diagnoses": f"size({flatten_non_null('claim.diagnosis.diagnosisCodeableConcept.coding')})",
        "dates": f"transform({date_strings}, text -> {full_date('left(text, 10)')})",
        "adjudicated": f"size({_ITEM_ADJUDICATIONS}) > 0",
        "hcpcs_lines": count_where(
            "claim.item", f"exists({service_codings_expr('it')}, coding -> {is_hcpcs})"
        ),
        "has_provider": f"{has_reference_or_identifier('claim.provider')}"
        f" OR exists(claim.careTeam, it -> {has_reference_or_identifier('it.provider')})"
        " OR exists(claim.item, it -> coalesce(it.careTeamSequence, it.careTeamLinkId) IS NOT NULL)",
        "service_codes": f"array_distinct(array_remove({service_codes}, ''))",
        "unknown_codes": f"array_distinct(filter({_ADJUDICATION_CODES}, code -> {is_unknown}))",
    }


def summary(bronze: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return a one-row profile of the valid resources, computed in a single pass over Bronze."""
    schema = struct(
        **CLAIM_FIELDS
        | {"item": array(struct(**schemas.ITEM_FIELDS, **_CARE_TEAM_LINK_FIELDS))}
    )
    parsed = with_dictionary(
        bronze.filter("valid_resource"), dictionary, "description"
    ).select(
        "resource_type",
        "dictionary",
        *named_columns(
            claim=parse_json_fields(
                f"if(resource_type = '{CLAIM}', raw_json, NULL)", schema
            )
        ),
    )
    # Zip and explode the distinct code arrays. Sums use only each resource's first row to avoid double counting.
    exploded = parsed.select(
        "resource_type", *named_columns(**_claim_summary_exprs())
    ).selectExpr(
        "* EXCEPT (service_codes, unknown_codes)",
        "posexplode_outer(arrays_zip(service_codes, unknown_codes)) AS (place, codes)",
    )

    def sum_expr(value: str) -> str:
        return f"coalesce(sum(int({value})) FILTER (WHERE coalesce(place, 0) = 0), 0)"

    def ratio_expr(numerator: str, denominator: str) -> str:
        return (
            f"coalesce(try_divide({sum_expr(numerator)}, {sum_expr(denominator)}), 0D)"
        )

    is_claim = f"resource_type = '{CLAIM}'"
    return exploded.agg(
        *named_columns(
            patient_resource_count=sum_expr(f"resource_type = '{PATIENT}'"),
            coverage_resource_count=sum_expr(f"resource_type = '{COVERAGE}'"),
            eob_resource_count=sum_expr(is_claim),
            claim_line_count=sum_expr("lines"),
            diagnosis_count=sum_expr("diagnoses"),
            unique_service_code_count="count(DISTINCT codes.service_codes)",
            service_date_min="min(array_min(dates))",
            service_date_max="max(array_max(dates))",
            percentage_eobs_with_financial_data=ratio_expr("adjudicated", is_claim),
            percentage_items_with_hcpcs=ratio_expr("hcpcs_lines", "lines"),
            percentage_eobs_with_provider_reference=ratio_expr(
                "has_provider", is_claim
            ),
            unknown_adjudication_code_count="count(DISTINCT codes.unknown_codes)",
        )
    )
