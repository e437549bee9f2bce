"""Expose cleaned claims, Silver and Gold as SQL views with stable names, and run the standard reports."""

from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.fhir import quality, silver
from tallyward.operators.fhir.gold import GoldTableBuilder
from tallyward.operators.metrics import compute_control_totals
from tallyward.plans.inputs import load_benchmarked_claims, load_curated_resources
from tallyward.session import run_concurrently
from tallyward.sources.scratch import staging
from tallyward.sources.sinks import TableWriter


def report_texts() -> dict[str, str]:
    """Return the Spark SQL query for each standard report, keyed by report name."""
    sql_files = sorted(
        files(__package__).joinpath("reports").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def register_views(claims: DataFrame, resources: DataFrame) -> None:
    """Register temp views over stored claims (``claims_clean``) and resources (``silver_*`` and ``gold_*``)."""
    views = {
        "claims_clean": claims,
        "silver_quality_checks": quality.run_silver_checks(resources),
        **silver.tables(resources),
        **GoldTableBuilder(resources).tables(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run(
    spark: SparkSession,
    claims: str,
    files: str,
    dictionary: str,
    output: str,
    fee_schedule: str | None = None,
    provider_services: str | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Register the SQL views for this session and write the standard reports.

    The views read the tables written under ``base``. Returns the row count of each table under ``reports``.
    """
    writer = TableWriter(output)
    benchmarked_claims = load_benchmarked_claims(
        spark, claims, fee_schedule, provider_services, multiline=multiline
    )

    def write_claims() -> DataFrame:
        return writer.table("base/claims", benchmarked_claims)

    def write_resources() -> DataFrame:
        with staging(spark) as stage:
            return writer.table(
                "base/resources",
                load_curated_resources(spark, files, dictionary, stage=stage),
            )

    register_views(
        **run_concurrently(
            spark, {"claims": write_claims, "resources": write_resources}
        )
    )

    def write_report(name: str, query: str) -> DataFrame:
        return writer.table(f"reports/{name}", spark.sql(query))

    reports = run_concurrently(
        spark,
        {
            name: partial(write_report, name, query)
            for name, query in report_texts().items()
        },
    )
    return compute_control_totals(reports).selectExpr(
        "table_name AS report_name", "row_count"
    )
