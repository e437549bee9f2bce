"""Write results under an output location. Writing to an existing name overwrites its data."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, quoted
from tallyward.sources.filesystem import first_data_file, resolve_path
from tallyward.sources.tables import CSV_DIALECT

TABLE_FORMATS = ("parquet", "orc", "delta")


@dataclass(frozen=True)
class TableWriter:
    """Writes each result to its own directory under ``root``. Delta output requires Delta Lake on the cluster."""

    root: str
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"The table format must be one of {', '.join(TABLE_FORMATS)}, not {self.table_format}."
            )

    def table(
        self, name: str, df: DataFrame, partitions: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write a table and read it back.

        ``partitions`` maps new partition column names to SQL expressions, enabling partition pruning on read.
        """
        location = f"{self.root}/{name}"
        df = df.select("*", *named_columns(**(partitions or {})))
        df.write.save(location, self.table_format, "overwrite", list(partitions or ()))
        if (
            partitions
            and self.table_format != "delta"
            and first_data_file(df.sparkSession, location) is None
        ):
            # An empty partitioned write produces no data files, but readers need one to infer the schema.
            df.limit(0).write.save(location, self.table_format, "append")
        reader = df.sparkSession.read.format(self.table_format)
        return (
            reader if self.table_format == "delta" else reader.schema(df.schema)
        ).load(location)

    def register(
        self,
        name: str,
        table_df: DataFrame,
        qualified_name: str,
        partitions: Collection[str] = (),
    ) -> None:
        """Register a written table in the session catalog as ``schema.table``, replacing any external table of that name."""
        spark = table_df.sparkSession
        filesystem, path = resolve_path(spark, f"{self.root}/{name}")
        location = quoted(filesystem.makeQualified(path).toString())
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified_name.rpartition('.')[0]}")
        # Dropping a managed table would delete its data, and this writer only creates external tables.
        if (
            spark.catalog.tableExists(qualified_name)
            and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_name} exists and does not come from an earlier publication."
            )
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        schema_ddl = table_df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE {qualified_name} ({schema_ddl}) USING {self.table_format} {partition_clause} LOCATION {location}"
        )
        if partitions and self.table_format != "delta":
            spark.catalog.recoverPartitions(qualified_name)

    def csv(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write CSV with headers, one file per partition, and read it back."""
        df.write.options(**CSV_DIALECT).mode("overwrite").csv(
            f"{self.root}/{name}", compression=compression
        )
        reader = df.sparkSession.read.options(**CSV_DIALECT, multiLine=True)
        return reader.schema(df.schema).csv(f"{self.root}/{name}")

    def json(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as JSON Lines. A single-row DataFrame produces a single JSON document."""
        df.write.option("ignoreNullFields", False).mode("overwrite").json(
            f"{self.root}/{name}"
        )
