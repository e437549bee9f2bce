"""Benchmark prices from the fee schedule and from the public provider and service statistics."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import case_when, named_columns, named_struct, rows
from tallyward.functions.money import difference, from_units, ratio, to_units
from tallyward.functions.parsing import number
from tallyward.operators.relational import broadcast_if_small, aggregate_as_scalar
from tallyward.operators.validation import require_columns

FEE_SCHEDULE_COLUMNS = ("procedure_code", "benchmark_amount", "year")

# Standard column names for the provider and service statistics.
SERVICE_COLUMNS = (
    "provider_npi",
    "provider_name",
    "provider_first_name",
    "provider_state",
    "procedure_code",
    "service_description",
    "number_of_services",
    "submitted_charge_amount",
    "medicare_allowed_amount",
    "medicare_payment_amount",
)
REQUIRED_SERVICE_COLUMNS = tuple(
    column for column in SERVICE_COLUMNS if column != "provider_first_name"
)
VALID_SERVICE_CONDITION = "procedure_code IS NOT NULL AND number_of_services > 0"

# Values of benchmark_source, in priority order.
PUBLIC_STATISTICS_SOURCE = "CMS Medicare Physician & Other Practitioners public data"
FEE_SCHEDULE_SOURCE = "local_cms_file"
SIMULATED_SOURCE = "simulated"
# Highest-priority price available in a price list row.
LISTED_PRICE = "coalesce(cms_avg_medicare_allowed, fee)"

_PRICE_COLUMNS = (
    "avg_submitted_charge",
    "avg_medicare_allowed",
    "avg_medicare_payment",
)
_CHARGE_RATIOS = {
    "medicare_payment_to_charge_ratio": ratio(
        "avg_medicare_payment", "avg_submitted_charge"
    ),
    "allowed_to_charge_ratio": ratio("avg_medicare_allowed", "avg_submitted_charge"),
}
# A null price adds nothing to the weighted sum, but its service count is still included in the total weight.
_WEIGHTED_SUMS = {
    "weight": f"sum({to_units('number_of_services')})",
    **{
        price: f"coalesce(sum({to_units(price)} * {to_units('number_of_services')}), 0D)"
        for price in _PRICE_COLUMNS
    },
}
_WEIGHTED_MEANS = {price: from_units(f"{price} / weight") for price in _PRICE_COLUMNS}


def get_current_rates(fee_schedule: DataFrame) -> DataFrame:
    """Return each procedure code's highest rate across localities, for the latest year with any valid rate."""
    require_columns(fee_schedule.columns, FEE_SCHEDULE_COLUMNS, "fee schedule")
    parsed_rates = fee_schedule.select(
        "procedure_code",
        *named_columns(amount=number("benchmark_amount"), year=number("year")),
    )
    valid_rates = parsed_rates.filter(
        "procedure_code IS NOT NULL AND amount >= 0 AND year = rint(year)"
    )
    current_rates = valid_rates.withColumn(
        "latest", aggregate_as_scalar(valid_rates, year="max(year)")
    ).filter("year = latest.year")
    rate_aggs = named_columns(
        benchmark_year="try_cast(max(year) AS INT)", benchmark_amount="max(amount)"
    )
    return current_rates.groupBy("procedure_code").agg(*rate_aggs)


def normalize_services(statistics: DataFrame) -> DataFrame:
    """Cast and normalize service statistics that use the standard column names. Other columns pass through."""
    require_columns(statistics.columns, SERVICE_COLUMNS, "provider and service input")
    first_name_suffix = (
        "if(provider_first_name != '', concat(', ', provider_first_name), '')"
    )
    normalized = statistics.select(
        *(column for column in statistics.columns if column not in SERVICE_COLUMNS),
        "provider_npi",
        *named_columns(
            provider_name=f"trim(concat(provider_name, {first_name_suffix}))",
            provider_state="upper(trim(provider_state))",
            procedure_code="trim(procedure_code)",
            service_description="trim(service_description)",
            number_of_services=number("number_of_services"),
            avg_submitted_charge=number("submitted_charge_amount"),
            avg_medicare_allowed=number("medicare_allowed_amount"),
            avg_medicare_payment=number("medicare_payment_amount"),
        ),
    )
    return normalized.select("*", *named_columns(**_CHARGE_RATIOS))


def clean_services(statistics: DataFrame) -> DataFrame:
    """Return the normalized rows valid for benchmarking: those with a procedure code and a positive service count."""
    return normalize_services(statistics).filter(VALID_SERVICE_CONDITION)


def compute_service_benchmarks(services: DataFrame) -> DataFrame:
    """Compute service-weighted average prices per procedure, per state and overall, stacked by ``benchmark_level``.

    Each procedure gets its most frequent description. Pre-aggregating the description counts avoids
    holding all of a code's descriptions in one aggregation buffer.
    """
    null_defaults = dict.fromkeys(
        ("procedure_code", "provider_state", "service_category", "description"),
        "string(NULL)",
    )
    keys_by_level = {
        "procedure_code": {
            "procedure_code": "procedure_code",
            "description": "service_description",
        },
        "provider_state": {"provider_state": "provider_state"},
        "service_category": {"service_category": "'CMS Provider Services'"},
    }
    stacked = services.selectExpr(
        rows(
            named_struct(benchmark_level=f"'{level}'", **(null_defaults | keys))
            for level, keys in keys_by_level.items()
        ),
        "number_of_services",
        *_PRICE_COLUMNS,
    )
    group_keys = [
        "benchmark_level",
        "procedure_code",
        "provider_state",
        "service_category",
    ]
    description_totals = stacked.groupBy(*group_keys, "description").agg(
        *named_columns(mentions="count(*)", **_WEIGHTED_SUMS)
    )
    description_mode = "min_by(description, struct(-mentions, description)) FILTER (WHERE description IS NOT NULL)"
    totals = description_totals.groupBy(*group_keys).agg(
        *named_columns(
            service_description=description_mode,
            **{name: f"sum({name})" for name in _WEIGHTED_SUMS},
        )
    )
    mean_columns = named_columns(
        number_of_services=from_units("weight"), **_WEIGHTED_MEANS
    )
    return totals.select(*group_keys, "service_description", *mean_columns).select(
        "*", *named_columns(**_CHARGE_RATIOS)
    )


def build_price_list(rates: DataFrame, services: DataFrame) -> DataFrame:
    """Return one row per procedure code, with public averages as ``cms_avg_*`` and the fee schedule rate as ``fee``."""
    weighted_sums = services.groupBy("procedure_code").agg(
        *named_columns(**_WEIGHTED_SUMS)
    )
    cms_prices = weighted_sums.select(
        "procedure_code",
        *named_columns(**{f"cms_{name}": sql for name, sql in _WEIGHTED_MEANS.items()}),
    )
    return cms_prices.join(
        rates.selectExpr("procedure_code", "benchmark_amount AS fee"),
        "procedure_code",
        "full",
    )


def with_benchmarks(
    claims: DataFrame, rates: DataFrame, services: DataFrame
) -> DataFrame:
    """Set each claim's benchmark from the public statistics, falling back to the fee schedule, then its existing value.

    Both sources are first reduced to a price list with one row per procedure code, so claims go through a
    single left join that cannot duplicate or drop rows.
    """
    cms_case = {PUBLIC_STATISTICS_SOURCE: "cms_avg_medicare_allowed IS NOT NULL"}
    benchmark_expr = f"coalesce({LISTED_PRICE}, medicare_benchmark_amount) AS medicare_benchmark_amount"
    return claims.join(
        broadcast_if_small(build_price_list(rates, services)), "procedure_code", "left"
    ).selectExpr(
        *(
            benchmark_expr if column == "medicare_benchmark_amount" else column
            for column in claims.columns
        ),
        f"{case_when(cms_case | {FEE_SCHEDULE_SOURCE: 'fee IS NOT NULL'}, SIMULATED_SOURCE)} AS benchmark_source",
        *(f"cms_{price}" for price in _PRICE_COLUMNS),
        f"{difference('allowed_amount', 'cms_avg_medicare_allowed')} AS cms_allowed_variance",
        f"{difference('paid_amount', 'cms_avg_medicare_payment')} AS cms_payment_variance",
        f"{case_when(cms_case, SIMULATED_SOURCE)} AS cms_benchmark_source",
    )
