"""Extract one row per coding from raw claims, to trace a profiled code back to the claims that use it."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import quoted, named_struct, rows
from tallyward.functions.nested import (
    flatten_non_null,
    transform_non_null,
    compact_array,
)
from tallyward.operators.fhir.bronze import ROW_KEY
from tallyward.operators.fhir.profiling import parse_raw_claims
from tallyward.operators.fhir.schemas import MONEY, array, struct, string_struct

_CONCEPT = struct(coding=array(string_struct("system", "code", "display", "version")))


def _explode_elements(claims: DataFrame, array_expr: str) -> DataFrame:
    return claims.selectExpr(
        *ROW_KEY, "resource_id AS eob_id", "eob_type", f"inline({array_expr})"
    )


def _explode_codings(elements: DataFrame, generator: str = "inline") -> DataFrame:
    codings = f"{generator}({compact_array('codings')}) AS (code_system, code, code_display, code_version)"
    return elements.selectExpr("* EXCEPT (codings)", codings)


def extract_service_codings(bronze: DataFrame) -> DataFrame:
    """Return one row per coding in each item's ``service`` and ``productOrService``."""
    fields = ("service", "productOrService")
    claims = parse_raw_claims(
        bronze, item=array(struct(sequence="INT", **dict.fromkeys(fields, _CONCEPT)))
    )
    item = named_struct(
        item_index="item_index", line_number="item.sequence", item="item"
    )
    concepts = rows(
        named_struct(field=quoted(field), codings=f"item.{field}.coding")
        for field in fields
    )
    return _explode_codings(
        _explode_elements(
            claims, transform_non_null("claim.item", "item", item)
        ).selectExpr("* EXCEPT (item)", concepts)
    )


def extract_diagnosis_codings(bronze: DataFrame) -> DataFrame:
    """Return one row per diagnosis coding, with the diagnosis's sorted type codes."""
    diagnosis_schema = struct(
        sequence="INT", diagnosisCodeableConcept=_CONCEPT, type=array(_CONCEPT)
    )
    type_codes = f"array_sort(filter({flatten_non_null('entry.type.coding')}.code, code -> code != ''))"
    diagnosis = named_struct(
        diagnosis_index="entry_index",
        diagnosis_sequence="entry.sequence",
        diagnosis_type=f"nullif(concat_ws('|', {type_codes}), '')",
        codings="entry.diagnosisCodeableConcept.coding",
    )
    claims = parse_raw_claims(bronze, diagnosis=array(diagnosis_schema))
    return _explode_codings(
        _explode_elements(
            claims, transform_non_null("claim.diagnosis", "entry", diagnosis)
        )
    )


def extract_adjudication_codings(bronze: DataFrame) -> DataFrame:
    """Return one row per category coding of each item adjudication, or one row with null codes if it has none.

    The amount is repeated on each coding of its adjudication, so it must not be summed here.
    """
    item_schema = struct(
        sequence="INT", adjudication=array(struct(category=_CONCEPT, amount=MONEY))
    )
    adjudication = named_struct(
        item_index="item_index",
        line_number="item.sequence",
        adjudication_index="entry_index",
        amount="entry.amount.value",
        currency="entry.amount.currency",
        codings="entry.category.coding",
    )
    per_item = transform_non_null(
        "claim.item",
        "item",
        transform_non_null("item.adjudication", "entry", adjudication),
    )
    return _explode_codings(
        _explode_elements(
            parse_raw_claims(bronze, item=array(item_schema)), f"flatten({per_item})"
        ),
        "inline_outer",
    )
