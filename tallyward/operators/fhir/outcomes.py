"""Classify each FHIR claim as approved, denied, cancelled or undecided, or assign its rejection reason."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import case_when, is_in, named_columns
from tallyward.functions.parsing import full_date, utc_date
from tallyward.operators.fhir import silver
from tallyward.operators.fhir.bronze import DELIVERY_ORDER, ROW_KEY
from tallyward.operators.relational import first_per_key, window
from tallyward.operators.validation import require_columns

DECISION_COLUMNS = ("decision_id", "eob_id", "decided_at", "outcome", "payment_date")
APPROVED = "approved"
DENIED = "denied"
UNDECIDED = "undecided"

# Rejection reasons in priority order; the first matching rule is reported.
_REJECTION_RULES = {
    "missing_claim_id": "coalesce(claim_id, '') = ''",
    "missing_member_id": "coalesce(member_id, '') = ''",
    "missing_provider_id": "coalesce(provider_id, '') = ''",
    "bad_service_date": "service_date IS NULL",
    "unsupported_type": f"({is_in('claim_type_code', silver.SUPPORTED_CLAIM_TYPES)}) IS NOT TRUE",
}
_TREATING_PROVIDERS = (
    "filter(providers, it -> it.provider_role_code IN ('performing', 'prescribing'))"
)


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest approval or denial per ``eob_id``; ``paid_date`` falls back to the decision date."""
    require_columns(decisions.columns, DECISION_COLUMNS, "table of decisions")
    typed_decisions = decisions.filter(is_in("outcome", (APPROVED, DENIED))).select(
        "eob_id",
        "payment_date",
        *named_columns(
            decision="outcome",
            number="try_cast(decision_id AS BIGINT)",
            at="try_cast(decided_at AS TIMESTAMP)",
        ),
    )
    latest = first_per_key(
        typed_decisions.dropna(subset="eob_id"), ["eob_id"], ["at DESC", "number DESC"]
    )
    paid_date = f"coalesce({full_date('payment_date')}, {utc_date('at')})"
    return latest.select("eob_id", "decision", *named_columns(paid_date=paid_date))


def with_outcomes(resources: DataFrame, decisions: DataFrame) -> DataFrame:
    """Select claims from deduplicated resources and add the flat-claim ids, dates and ``outcome``.

    Claim ids can collide across senders, so the first valid delivery of an id is used and later ones are marked
    as duplicates. An id occurs at most once per sender and dataset, which bounds the window partition size.
    """
    claims = silver.claims(resources).select(
        "*",
        *named_columns(
            claim_id="eob_id",
            member_id="patient_id",
            provider_id=f"coalesce(array_min({_TREATING_PROVIDERS}.provider_identifier), provider_reference)",
            service_date="coalesce(service_start, array_min(lines.service_date))",
        ),
    )
    preceding_window = window(
        ["eob_id"], DELIVERY_ORDER, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    outcome_rules = {
        **_REJECTION_RULES,
        "duplicate": f"count_if(NOT ({' OR '.join(_REJECTION_RULES.values())})) {preceding_window} > 0",
        "cancelled": "claim_status = 'cancelled'",
        **{decision: f"decision = '{decision}'" for decision in (APPROVED, DENIED)},
    }
    joined = claims.join(get_latest_decisions(decisions), "eob_id", "left")
    return joined.select(
        "*", *named_columns(outcome=case_when(outcome_rules, otherwise=UNDECIDED))
    ).drop("decision")


def build_outcome_report(claims: DataFrame) -> DataFrame:
    """Select the identifiers, dates and outcome of each claim returned by :func:`with_outcomes`."""
    id_columns = ["claim_id", "member_id", "provider_id", "claim_type_code"]
    return claims.select(*ROW_KEY, *id_columns, "service_date", "paid_date", "outcome")
