"""An incremental index of narrow rows that lets small batches look up keys without a full scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns
from tallyward.operators.relational import broadcast_if_small
from tallyward.sources.snapshots import SnapshotStore

_NUM_BUCKETS = 2**14
# Lookups skip data at row group granularity, so keep row groups small.
_ROW_GROUP_BYTES = 1024 * 1024


@dataclass(frozen=True)
class KeyIndex:
    """An index with one version per batch, sorted by a hash bucket of the non-null ``key``.

    Compaction follows a binary counter: every second version also includes the previous batch, every
    fourth covers the last four, and so on. After n batches, a lookup reads at most log2(n) + 1 versions, and
    the same bound applies to rewrites per row. Only earlier versions are read, so batch retries are idempotent.
    """

    snapshots: SnapshotStore
    key: str

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame | None:
        """Return rows matching the keys from versions earlier than ``before``, or ``None`` if no such version exists."""
        if not (live_versions := self._live(before)):
            return None
        distinct_keys_df = broadcast_if_small(keys_df.select(self.key).distinct())
        buckets = [
            str(bucket)
            for (bucket,) in distinct_keys_df.selectExpr(self._bucket)
            .distinct()
            .collect()
        ]
        index_df = self.snapshots.read(*live_versions.values())
        if 2 * len(buckets) < _NUM_BUCKETS:
            index_df = index_df.filter(
                f"key_bucket IN ({', '.join(buckets) or 'NULL'})"
            )
        return index_df.drop("key_bucket").join(distinct_keys_df, self.key, "left_semi")

    def add(self, version: int, batch_df: DataFrame) -> None:
        """Write a batch to the index, overwriting any previous attempt. ``batch_df`` must be materialized."""
        live_versions = self._live(version)
        batch_count = 1
        merged_df = batch_df.select("*", *named_columns(key_bucket=self._bucket))
        while batch_count in live_versions:
            merged_df = merged_df.unionByName(
                self.snapshots.read(live_versions[batch_count])
            )
            batch_count *= 2
        self.snapshots.write(
            version,
            merged_df.orderBy("key_bucket"),
            {"parquet.block.size": _ROW_GROUP_BYTES},
        )

    @property
    def _bucket(self) -> str:
        return f"int(pmod(xxhash64({self.key}), {_NUM_BUCKETS}))"

    def _live(self, before: int) -> dict[int, int]:
        """Return the versions that together cover each earlier batch exactly once, keyed by batch count."""
        prior_versions = [
            version for version in self.snapshots.versions() if version < before
        ]
        live_versions = {}
        while count := len(prior_versions):
            batch_count = count & -count
            live_versions[batch_count] = prior_versions[-1]
            del prior_versions[-batch_count:]
        return live_versions
