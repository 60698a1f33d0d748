"""Layout of the pipeline's zones and tables under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderline import schemas
from orderline.sources.csv_files import RawZone
from orderline.sources.fact_table import FactTable
from orderline.sources.partitioned import PartitionedTable
from orderline.workspace import create_scratch_dir


@dataclass(frozen=True)
class Lake:
    """The pipeline's persistent state, on any file system shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: StructType, partition_col: str = "dt"
    ) -> PartitionedTable:
        """Return a Parquet table partitioned by ``partition_col``."""
        return PartitionedTable(self.spark, self.path(name), schema, partition_col)

    @property
    def raw(self) -> RawZone:
        """Raw CSV files written by ingest, partitioned by day."""
        return RawZone(self.spark, self.path("raw"))

    @property
    def day_markers(self) -> PartitionedTable:
        """One JSON marker per day in the raw zone, partitioned by month."""
        path = self.path("day_markers")
        return PartitionedTable(
            self.spark, path, schemas.DAY_MARKER_SCHEMA, "ym", "json"
        )

    @property
    def markers(self) -> PartitionedTable:
        """One JSON marker per upload folder, partitioned by the week of the folder's date.

        Success and failure share a single marker, so a stale success cannot mask a later failure.
        Markers are stored as JSON lines to avoid many small files as the number of feeds grows.
        """
        return PartitionedTable(
            self.spark, self.path("markers"), schemas.MARKER_SCHEMA, "week", "json"
        )

    @property
    def curated(self) -> PartitionedTable:
        """Typed order lines, partitioned by day and staged for the loader."""
        return self.table("curated", schemas.FACT_SCHEMA)

    @property
    def fact(self) -> FactTable:
        """The warehouse table that all reports read."""
        return FactTable(self.spark, self.path("fact_order_line"))
