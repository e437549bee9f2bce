"""A versioned Parquet table that stores each update in its own numbered directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.filesystem import glob_paths


@dataclass(frozen=True)
class SnapshotStore:
    """Stores versions that become visible only after Spark commits them, so partial writes are never read.

    Concurrent writers are not supported. Cleanup of old versions is left to the owner's retention policy.
    """

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = glob_paths(self.spark, f"{self.root}/version-*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version-")) for marker in markers
        )

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions into a single DataFrame."""
        return self.spark.read.parquet(*map(self._location, versions))

    def write(
        self, version: int, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Write a version, overwriting any previous attempt, and read it back."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**(options or {})).mode("overwrite").parquet(
            self._location(version)
        )
        return self.spark.read.schema(df.schema).parquet(self._location(version))

    def _location(self, version: int) -> str:
        return f"{self.root}/version-{version:09d}"
