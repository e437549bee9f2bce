"""Validate, deduplicate and normalize the raw claim feed into one row per claim."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import case_when, named_columns
from tallyward.functions.money import sum_or_zero
from tallyward.functions.parsing import full_date, truncate_to_month, number, utc_date
from tallyward.operators.relational import (
    broadcast_if_small,
    first_per_key,
    first_per_key_in_place,
)
from tallyward.operators.validation import require_columns

CLAIM_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "provider_name",
    "service_date",
    "paid_date",
    "diagnosis_code",
    "procedure_code",
    "service_category",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "member_responsibility",
    "denial_flag",
    "region",
    "payer",
    "member_months",
    "medicare_benchmark_amount",
)
_NUMERIC_COLUMNS = (
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "member_responsibility",
    "member_months",
    "medicare_benchmark_amount",
)
# Rejection reasons in priority order; the first match is reported.
_REJECTION_RULES = {
    "missing_claim_id": "claim_id IS NULL",
    "missing_member_id": "member_id IS NULL",
    "missing_provider_id": "provider_id IS NULL",
    "bad_service_date": f"{full_date('service_date')} IS NULL",
}
_VALID_CLAIM_CONDITION = f"NOT ({' OR '.join(_REJECTION_RULES.values())})"


def _non_negative(column: str) -> str:
    return f"greatest(0D, {number(column)})"


def _apply_column_expressions(claims: DataFrame, **expressions: str) -> DataFrame:
    columns = ("claim_id", "row_id", *CLAIM_COLUMNS[1:])
    return claims.selectExpr(
        *(f"{expressions.get(column, column)} AS {column}" for column in columns)
    )


def clean_claims(feed: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Keep the first valid row per claim, ordered by ``row_id``, and apply :func:`normalize_claims`.

    ``in_place`` scans the feed three times but shuffles little more than the duplicated claims, which is
    worthwhile when most columns are selected.
    """
    require_columns(feed.columns, ("row_id", *CLAIM_COLUMNS), "claim feed")
    deduplicate = first_per_key_in_place if in_place else first_per_key
    return normalize_claims(
        deduplicate(feed.filter(_VALID_CLAIM_CONDITION), ["claim_id"], ["row_id"])
    )


def normalize_claims(feed: DataFrame) -> DataFrame:
    """Cast the claim columns and enforce consistent amounts.

    Unparseable and negative numbers become 0, denied claims have a paid amount of 0, and paid <= allowed <= billed.
    """
    parsed_claims = _apply_column_expressions(
        feed,
        service_date=full_date("service_date"),
        paid_date=full_date("paid_date"),
        denial_flag="if(denial_flag > 0, 1, 0)",
        **{column: _non_negative(column) for column in _NUMERIC_COLUMNS},
    )
    capped_claims = _apply_column_expressions(
        parsed_claims,
        allowed_amount="least(allowed_amount, billed_amount)",
        paid_amount="if(denial_flag = 1, 0D, least(paid_amount, allowed_amount, billed_amount))",
    )
    derived_columns = named_columns(
        service_month=truncate_to_month("service_date"),
        paid_month=truncate_to_month("paid_date"),
        claim_count="1",
        is_paid_claim="1 - denial_flag",
    )
    return capped_claims.select("*", *derived_columns)


def with_outcome(feed: DataFrame) -> DataFrame:
    """Add ``outcome`` to every feed row: its rejection reason, ``duplicate`` or ``kept``.

    Only duplicated claim ids are joined back. The feed is scanned twice.
    """
    require_columns(feed.columns, ("row_id", *CLAIM_COLUMNS), "claim feed")
    claim_counts = (
        feed.filter(_VALID_CLAIM_CONDITION)
        .groupBy("claim_id")
        .agg(*named_columns(_first_row="min(row_id)", _copies="count(*)"))
    )
    duplicate_ids = broadcast_if_small(
        claim_counts.filter("_copies > 1").drop("_copies")
    )
    outcome = case_when(
        {**_REJECTION_RULES, "duplicate": "row_id > _first_row"}, otherwise="kept"
    )
    return feed.join(duplicate_ids, "claim_id", "left").select(
        *feed.columns, *named_columns(outcome=outcome)
    )


def summarise_outcomes(feed_with_outcomes: DataFrame) -> DataFrame:
    """Aggregate row counts and billed amounts by received month and outcome, counting each feed row exactly once."""
    outcomes = feed_with_outcomes.select(
        *named_columns(
            received_month=truncate_to_month(utc_date("received_at")),
            billed=_non_negative("billed_amount"),
        ),
        "outcome",
    )
    return outcomes.groupBy("received_month", "outcome").agg(
        *named_columns(row_count="count(*)", total_billed=sum_or_zero("billed"))
    )
