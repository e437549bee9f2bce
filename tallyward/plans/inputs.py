"""Input loading and cleaning steps shared by multiple jobs."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims import benchmarks
from tallyward.operators.claims.cleaning import clean_claims
from tallyward.operators.fhir import bronze, silver
from tallyward.sources.benchmark_files import read_fee_schedule, read_provider_services
from tallyward.sources.claim_feed import read_claim_feed
from tallyward.sources.fhir_files import read_fhir_files
from tallyward.sources.scratch import Stage, staging
from tallyward.sources.tables import has_enough_partitions, read_csv_or_parquet


def load_benchmark_inputs(
    spark: SparkSession,
    fee_schedule: str | None,
    provider_services: str | None,
    *,
    multiline: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Load current rates and cleaned public provider statistics. Each is empty if its path is not given."""
    rates = benchmarks.get_current_rates(
        read_fee_schedule(spark, fee_schedule, multiline=multiline)
    )
    return rates, benchmarks.clean_services(
        read_provider_services(spark, provider_services, multiline=multiline)
    )


def load_benchmarked_claims(
    spark: SparkSession,
    claims: str,
    fee_schedule: str | None = None,
    provider_services: str | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Load cleaned claims with the best available benchmark, keeping the feed's if no benchmark inputs are given.

    Disable ``multiline`` if no CSV field contains a newline, so Spark can split large files across tasks.
    """
    raw_claims = read_claim_feed(spark, claims, multiline=multiline)
    # A feed with few input partitions needs a full shuffle to distribute the work across all cores.
    cleaned_claims = clean_claims(
        raw_claims, in_place=has_enough_partitions(raw_claims)
    )
    rates, services = load_benchmark_inputs(
        spark, fee_schedule, provider_services, multiline=multiline
    )
    return benchmarks.with_benchmarks(cleaned_claims, rates, services)


def load_curated_resources(
    spark: SparkSession,
    files: str,
    dictionary: str | None = None,
    parts: Collection[str] = silver.CLAIM_PARTS,
    stage: Stage | None = None,
) -> DataFrame:
    """Load valid FHIR resources as typed rows, deduplicated to the first delivery of each.

    Without a ``dictionary``, amounts are uncategorized. With a ``stage``, all deliveries are materialized
    first so that few rows are shuffled, which is worthwhile when most columns are retained.
    """
    adjudication_codes = read_csv_or_parquet(spark, dictionary) if dictionary else None
    resources = silver.normalise(
        bronze.explode_bundles(read_fhir_files(spark, files)), adjudication_codes, parts
    )
    return (
        silver.deduplicate(stage(resources), in_place=True)
        if stage
        else silver.deduplicate(resources)
    )


@contextmanager
def staged_layers(
    spark: SparkSession, files: str, dictionary: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield deduplicated Bronze and typed resources, staged from one file scan and valid until the context exits."""
    with staging(spark) as stage:
        bronze_df = stage(
            bronze.deduplicate(bronze.explode_bundles(read_fhir_files(spark, files)))
        )
        yield bronze_df, stage(
            silver.normalise(bronze_df, read_csv_or_parquet(spark, dictionary)),
            "resource_type",
        )
