"""Claim feed ingestion: write the cleaned claims and an audit trail of dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims import cleaning
from tallyward.session import run_concurrently
from tallyward.sources.claim_feed import read_claim_feed
from tallyward.sources.scratch import staging
from tallyward.sources.sinks import TableWriter

SAMPLE_ROWS = 500


def run(
    spark: SparkSession,
    claims: str,
    output: str,
    table_format: str = "parquet",
    *,
    multiline: bool = True
) -> DataFrame:
    """Clean a claim feed and record the reason for every dropped row.

    Writes ``claims_clean``, ``dropped_rows``, a feed ``sample`` and an ``outcomes`` summary. Returns the summary.
    """
    publisher = TableWriter(output, table_format)
    with staging(spark) as stage:
        classified_claims = stage(
            cleaning.with_outcome(read_claim_feed(spark, claims, multiline=multiline))
        )
        clean_claims = cleaning.normalize_claims(
            classified_claims.filter("outcome = 'kept'")
        )
        tasks = {
            "kept": lambda: publisher.table("claims_clean", clean_claims),
            "dropped": lambda: publisher.table(
                "dropped_rows", classified_claims.filter("outcome != 'kept'")
            ),
            "sample": lambda: publisher.csv(
                "sample",
                classified_claims.drop("outcome").orderBy("row_id").limit(SAMPLE_ROWS),
            ),
            "outcomes": lambda: publisher.table(
                "outcomes", cleaning.summarise_outcomes(classified_claims)
            ),
        }
        return run_concurrently(spark, tasks)["outcomes"]
