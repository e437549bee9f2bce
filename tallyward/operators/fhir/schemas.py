"""Explicit Spark schemas for the FHIR fields that are read. Other fields are skipped, and no schema is inferred."""

PATIENT = "Patient"
COVERAGE = "Coverage"
CLAIM = "ExplanationOfBenefit"
RESOURCE_TYPES = (PATIENT, COVERAGE, CLAIM)

# Senders host their own code systems, so systems are matched by URL suffix.
CLAIM_TYPE_SYSTEM = "/codesystem/eob-type"
ADJUDICATION_SYSTEMS = (
    "/fhir/CodeSystem/Adjudication",
    "/resources/codesystem/adjudication",
)
CARIN_ADJUDICATION_SYSTEM = "/C4BBAdjudication"


def struct(**fields: str) -> str:
    """Return the DDL string for a struct with the given fields."""
    return "STRUCT<{}>".format(
        ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
    )


def array(element_type: str) -> str:
    """Return the DDL string for an array of the given element type."""
    return f"ARRAY<{element_type}>"


def string_struct(*field_names: str) -> str:
    """Return the DDL string for a struct whose fields are all strings."""
    return struct(**dict.fromkeys(field_names, "STRING"))


CONCEPT = struct(coding=array(string_struct("system", "code", "display")))
REFERENCE = string_struct("reference")
PARTY = struct(reference="STRING", identifier=string_struct("system", "value"))
PERIOD = string_struct("start", "end")
MONEY = struct(value="DOUBLE", currency="STRING")
ADJUDICATIONS = array(struct(category=CONCEPT, amount=MONEY))
# Minimal schema for arrays whose element contents do not need to be parsed.
ID_ONLY_ARRAY = array(string_struct("id"))

RESOURCE_HEADER = struct(
    resourceType="STRING",
    id="STRING",
    meta=struct(tag=array(string_struct("system", "code"))),
    patient=REFERENCE,
    beneficiary=REFERENCE,
)
PATIENT_FIELDS = {
    "gender": "STRING",
    "birthDate": "STRING",
    "deceasedBoolean": "BOOLEAN",
    "deceasedDateTime": "STRING",
    "address": array(string_struct("use", "state", "postalCode")),
}
COVERAGE_FIELDS = {
    "status": "STRING",
    "type": CONCEPT,
    "beneficiary": REFERENCE,
    "subscriber": REFERENCE,
    "payor": array(REFERENCE),
    "period": PERIOD,
}
ITEM_FIELDS = {
    "sequence": "INT",
    "service": CONCEPT,
    "productOrService": CONCEPT,
    "servicedDate": "STRING",
    "servicedPeriod": PERIOD,
    "quantity": struct(value="DOUBLE"),
    "adjudication": ADJUDICATIONS,
}
CLAIM_FIELDS = {
    "status": "STRING",
    "type": CONCEPT,
    "patient": REFERENCE,
    "provider": PARTY,
    "billablePeriod": PERIOD,
    "insurance": array(struct(coverage=REFERENCE)),
    "payment": struct(amount=MONEY),
    "careTeam": array(struct(provider=PARTY, role=CONCEPT)),
    "diagnosis": array(
        struct(sequence="INT", diagnosisCodeableConcept=CONCEPT, type=array(CONCEPT))
    ),
    "item": array(struct(**ITEM_FIELDS)),
}


def is_adjudication_system(system: str) -> str:
    """Return a SQL predicate that checks whether ``system`` is the payer's own adjudication code system."""
    return "({})".format(
        " OR ".join(
            f"endswith({system}, '{suffix}')" for suffix in ADJUDICATION_SYSTEMS
        )
    )
