"""Incrementally update monthly cost, denials and PMPM from the claim feed.

Claims are deduplicated to their earliest feed row, which may arrive out of order and have a different service
month. Streaming aggregations cannot retract rows, so each batch records the new earliest rows along with reversals
of the rows they supersede, and applies the net change to running totals. Late data is never dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.expressions import named_columns
from tallyward.functions.money import ratio
from tallyward.operators.claims.cleaning import clean_claims
from tallyward.operators.relational import first_per_key, union_all
from tallyward.session import run_concurrently
from tallyward.sources.claim_feed import CLAIM_FEED_SCHEMA
from tallyward.sources.key_index import KeyIndex
from tallyward.sources.scratch import materialize
from tallyward.sources.snapshots import SnapshotStore
from tallyward.streaming.landing import for_each_batch, read_landing

_COUNTS = {"total_claims": "1L", "denied_claims": "bigint(denial_flag)"}
_AMOUNTS = {
    "total_billed": "billed_amount",
    "total_allowed": "allowed_amount",
    "total_paid": "paid_amount",
}
_SUMS = {name: f"sum({name})" for name in (*_COUNTS, *_AMOUNTS)}
# Floating-point subtraction is inexact: a very large amount would cause permanent precision loss, even if reversed.
# Store each amount as a decimal times a power of this base, and only sum amounts with the same exponent.
_AMOUNT_BASE = "1e12"
# A maximum cannot be retracted either, so totals are grouped by member_months within each month.
_GRAIN = ("service_month", "member_months", *(f"{name}_power" for name in _AMOUNTS))


@dataclass(frozen=True)
class MonthlyTrendStore:
    """Stores the claim ``ledger``, ``totals`` and ``monthly`` tables under ``root``, with one version per batch."""

    spark: SparkSession
    root: str

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of feed rows. Only earlier batches are read, so retries are idempotent."""
        ledger = KeyIndex(self._snapshots("ledger"), "claim_id")
        totals_store = self._snapshots("totals")
        entries_df = _build_ledger_entries(clean_claims(batch_df))
        if (existing_df := ledger.lookup(batch_df, before=batch_id)) is not None:
            entries_df = _reconcile_with_ledger(entries_df, existing_df)
        entries_df = materialize(entries_df)
        prior_versions = [
            version for version in totals_store.versions() if version < batch_id
        ]
        dfs = [
            entries_df,
            *(totals_store.read(version) for version in prior_versions[-1:]),
        ]
        totals_df = (
            union_all(dfs)
            .groupBy(*_GRAIN)
            .agg(*named_columns(**_SUMS))
            .filter("total_claims > 0")
        )
        writes = {
            "ledger": lambda: ledger.add(
                batch_id, entries_df.filter("total_claims > 0")
            ),
            "totals": lambda: totals_store.write(batch_id, totals_df),
        }
        self._snapshots("monthly").write(
            batch_id,
            _aggregate_by_month(run_concurrently(self.spark, writes)["totals"]),
        )

    def current(self) -> DataFrame:
        """Return the monthly table as of the last completed batch."""
        monthly_store = self._snapshots("monthly")
        if not (versions := monthly_store.versions()):
            raise FileNotFoundError(f"No batch has been applied under {self.root}.")
        return monthly_store.read(versions[-1])

    def _snapshots(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/{name}")


def _build_ledger_entries(claims_df: DataFrame) -> DataFrame:
    """Compute each claim's contribution to the running totals."""
    exponent_exprs = {
        f"{name}_power": f"int(log({_AMOUNT_BASE}, greatest({column}, 1D)))"
        for name, column in _AMOUNTS.items()
    }
    scaled_exprs = {
        name: f"CAST({column} / pow({_AMOUNT_BASE}, {name}_power) AS DECIMAL(28, 15))"
        for name, column in _AMOUNTS.items()
    }
    return claims_df.select("*", *named_columns(**exponent_exprs)).select(
        "claim_id", "row_id", *_GRAIN, *named_columns(**_COUNTS, **scaled_exprs)
    )


def _reconcile_with_ledger(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming entries that are new or precede the claim's current entry, plus reversals of superseded entries."""
    current_df = first_per_key(existing_df, ["claim_id"], ["row_id"]).selectExpr(
        "claim_id", "struct(*) AS held"
    )
    upserts_df = incoming_df.join(current_df, "claim_id", "left").filter(
        "held IS NULL OR row_id < held.row_id"
    )
    entry_sql = ", ".join(incoming_df.columns)
    reversal_sql = ", ".join(
        f"{'-' if name in _SUMS else ''}held.{name} AS {name}"
        for name in incoming_df.columns
    )
    return upserts_df.selectExpr(
        f"inline(array(struct({entry_sql}), struct({reversal_sql})))"
    ).dropna(subset="claim_id")


def _aggregate_by_month(totals_df: DataFrame) -> DataFrame:
    def build_amount_sum(name: str) -> str:
        is_unscaled = f"{name}_power = 0"
        rescaled_amount = f"double({name}) * pow({_AMOUNT_BASE}, {name}_power)"
        return f"double(sum(if({is_unscaled}, {name}, 0))) + sum(if({is_unscaled}, 0D, {rescaled_amount}))"

    sum_exprs = _SUMS | {name: build_amount_sum(name) for name in _AMOUNTS}
    monthly_df = totals_df.groupBy("service_month").agg(
        *named_columns(**sum_exprs, member_months="max(member_months)")
    )
    return monthly_df.select(
        "service_month",
        *_COUNTS,
        *named_columns(denial_rate="denied_claims / total_claims"),
        *_AMOUNTS,
        "member_months",
        *named_columns(pmpm=ratio("total_paid", "member_months")),
    )


def start(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the monthly trends as claim feed files arrive.

    Read the results through the :class:`MonthlyTrendStore` at ``output``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        MonthlyTrendStore(batch_df.sparkSession, output).apply(batch_df, batch_id)

    return for_each_batch(
        read_landing(spark, landing, CLAIM_FEED_SCHEMA, files_per_batch),
        process_batch,
        output,
        interval,
    )
