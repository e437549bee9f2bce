"""Command-line interface with one subcommand per job. Run ``python -m tallyward --help`` for usage."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyward.plans import (
    bronze_store,
    catalog,
    claim_review,
    claims_ingest,
    claims_reporting,
    extraction_manifest,
    fhir_analytics,
    fhir_ingest,
    fhir_population,
    fhir_profile,
    fhir_reimbursement,
    gold_rebuild,
    sql_reports,
)
from tallyward.session import build_session
from tallyward.sources.sinks import TABLE_FORMATS
from tallyward.streaming import bronze_ingest, monthly_trends

_MAX_DISPLAY_ROWS = 100
_OPTIONS = {
    "claims": {"help": "the claim feed, as CSV or Parquet"},
    "fee_schedule": {"help": "the fee schedule, as CSV or Parquet"},
    "provider_services": {
        "help": "the public provider and service statistics, as CSV or Parquet"
    },
    "reviews": {"help": "the auditors' verdicts, as Parquet"},
    "files": {
        "help": "a FHIR JSON file, a folder of JSON or NDJSON files, or a Parquet table of files"
    },
    "dictionary": {"help": "the dictionary of adjudication codes, as CSV or Parquet"},
    "decisions": {"help": "the payer's decisions on FHIR claims, as CSV or Parquet"},
    "silver": {"help": "the folder of Silver tables that a FHIR job wrote"},
    "reports": {"help": "status reports of an extraction, as Parquet"},
    "targets": {"help": "the roster of beneficiaries to fetch, as CSV or Parquet"},
    "landing": {"help": "the folder in which Parquet files arrive"},
    "output": {"help": "the folder under which the job writes"},
    "run_id": {"help": "the name of this load; give it again to repeat a stopped one"},
    "source_system": {"help": "the sender of JSON files"},
    "table_format": {"choices": TABLE_FORMATS, "help": "the format of stored tables"},
    "schema_prefix": {"help": "what the names of the catalog's schemas start with"},
    "high_cost_threshold": {
        "type": float,
        "help": "the percentile from which a claim is high-cost",
    },
    "files_per_batch": {"type": int, "help": "the most files in one batch"},
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether CSV cells may hold line breaks; without them, a large file is read by many tasks",
    },
}
_BENCHMARK_OPTIONS = ("fee_schedule", "provider_services", "multiline")
_FHIR_OPTIONS = ("files", "dictionary", "output")
_LAYER_OPTIONS = ("table_format", "source_system")
_BATCH_OPTIONS = ("files_per_batch", "interval")
# Maps each subcommand to (job function, required options, optional options).
_JOBS: dict[
    str, tuple[Callable[..., DataFrame | StreamingQuery], Sequence[str], Sequence[str]]
] = {
    "claims-ingest": (
        claims_ingest.run,
        ("claims", "output"),
        ("table_format", "multiline"),
    ),
    "claims-report": (claims_reporting.run, ("claims", "output"), _BENCHMARK_OPTIONS),
    "claims-review": (
        claim_review.run,
        ("claims", "reviews", "output"),
        _BENCHMARK_OPTIONS,
    ),
    "fhir-profile": (fhir_profile.run, _FHIR_OPTIONS, ()),
    "fhir-ingest": (fhir_ingest.run, _FHIR_OPTIONS, _LAYER_OPTIONS),
    "fhir-gold": (
        fhir_reimbursement.run,
        _FHIR_OPTIONS,
        (*_LAYER_OPTIONS, "high_cost_threshold"),
    ),
    "fhir-population": (
        fhir_population.run,
        _FHIR_OPTIONS,
        (*_LAYER_OPTIONS, "high_cost_threshold"),
    ),
    "fhir-analytics": (
        fhir_analytics.run,
        _FHIR_OPTIONS,
        ("decisions", *_BENCHMARK_OPTIONS),
    ),
    "silver-check": (gold_rebuild.check, ("silver",), ("table_format",)),
    "gold-rebuild": (
        gold_rebuild.run,
        ("silver", "output"),
        ("table_format", "high_cost_threshold"),
    ),
    "bronze-merge": (
        bronze_store.run,
        ("files", "output"),
        ("run_id", "source_system"),
    ),
    "extraction-resume": (
        extraction_manifest.run,
        ("reports", "targets", "output"),
        (),
    ),
    "sql-reports": (sql_reports.run, ("claims", *_FHIR_OPTIONS), _BENCHMARK_OPTIONS),
    "catalog-publish": (
        catalog.run,
        ("claims", *_FHIR_OPTIONS),
        (*_BENCHMARK_OPTIONS, *_LAYER_OPTIONS, "schema_prefix"),
    ),
    "stream-bronze": (bronze_ingest.start, ("landing", "output"), _BATCH_OPTIONS),
    "stream-trends": (monthly_trends.start, ("landing", "output"), _BATCH_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyward", description="Claim and reimbursement analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, required, optional) in _JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=option in required,
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then show its first result rows or await termination of its streaming query."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    result = args.pop("job")(build_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
