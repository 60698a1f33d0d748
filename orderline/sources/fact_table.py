"""The warehouse fact table, partitioned by origin and day."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderline.schemas import FACT_SCHEMA, TEXT, struct_of
from orderline.sources import storage
from orderline.sources.partitioned import PartitionedTable
from orderline.sources.tables import empty_table

N_LANES = 32

UPLOADED_LINE_SCHEMA = struct_of(FACT_SCHEMA, folder=TEXT)


@dataclass(frozen=True)
class FactTable:
    """Order lines partitioned as ``origin=.../dt=YYYY-MM-DD``, readable as one Parquet table.

    Daily loads write to ``origin=daily``. Each upload batch appends to one of a fixed number of
    shards (lanes), ``origin=uploads-N``. This isolates the two load types from each other, and a
    corrected file only requires rewriting one lane of one day rather than the whole day.
    """

    spark: SparkSession
    path: str

    @property
    def daily(self) -> PartitionedTable:
        """The sub-table that is loaded one full day at a time."""
        return PartitionedTable(self.spark, f"{self.path}/origin=daily", FACT_SCHEMA)

    def lane(self, lane_id: int) -> PartitionedTable:
        """Return the sub-table for one upload lane. Rows include their source ``folder``."""
        return PartitionedTable(
            self.spark, f"{self.path}/origin=uploads-{lane_id:d}", UPLOADED_LINE_SCHEMA
        )

    def parts(self) -> list[PartitionedTable]:
        """Return the daily sub-table and all existing lanes, for jobs that scan the full table."""
        lane_paths = storage.glob(self.spark, f"{self.path}/origin=uploads-*")
        return [
            self.daily,
            *[self.lane(int(path.rpartition("-")[2])) for path in lane_paths],
        ]

    def read(self, days: Sequence[object] | None = None) -> DataFrame:
        """Read rows from all origins, optionally limited to ``days``."""
        return self._read("*", FACT_SCHEMA, days)

    def uploaded(self, days: Sequence[object] | None = None) -> DataFrame:
        """Read uploaded rows with their source ``folder``, optionally limited to ``days``."""
        return self._read("uploads-*", UPLOADED_LINE_SCHEMA, days)

    def files(self) -> DataFrame:
        """List the ``origin``, ``dt`` and ``path`` of every data file without opening any."""
        if not storage.exists(self.spark, f"{self.path}/origin=*/dt=*"):
            return empty_table(
                self.spark,
                struct_of(origin=TEXT, dt=FACT_SCHEMA["dt"].dataType, path=TEXT),
            )
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        files_df = storage.load(self.spark, reader, self.path)
        return files_df.selectExpr("origin", "date(dt) AS dt", "path")

    def _read(
        self, origin_glob: str, schema: StructType, days: Sequence[object] | None
    ) -> DataFrame:
        pattern = storage.build_partition_glob(
            f"{self.path}/origin={origin_glob}", "dt", days
        )
        if not storage.exists(self.spark, pattern):
            return empty_table(self.spark, schema)
        reader = self.spark.read.format("parquet").schema(schema)
        reader = reader.options(basePath=self.path, pathGlobFilter="*.parquet")
        source_path = self.path if origin_glob == "*" and days is None else pattern
        return storage.load(self.spark, reader, source_path).select(*schema.names)
