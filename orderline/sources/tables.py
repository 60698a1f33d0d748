"""Helpers for plain Parquet tables: reading input tables and overwriting result tables."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderline import schemas
from orderline.schedule import Day, run_date
from orderline.session import SKEW_SETTINGS, scoped_settings
from orderline.sources import storage

INPUT_TABLES = {
    "master_lines": schemas.MASTER_LINES_SCHEMA,
    "raw_drops": schemas.RAW_DROPS_SCHEMA,
    "drop_notices": schemas.DROP_NOTICES_SCHEMA,
    "raw_day_lines": schemas.RAW_DAY_LINES_SCHEMA,
    "staged_lines": schemas.STAGED_LINES_SCHEMA,
    "stage_files": schemas.STAGE_FILES_SCHEMA,
    "load_calls": schemas.LOAD_CALLS_SCHEMA,
    "fact_order_line": schemas.FACT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet``, falling back to ``data_dir/NAME``, with its declared schema.

    The fallback matches how a lake stores its fact table, so every report also runs on a lake.
    """
    path = f"{data_dir}/{name}.parquet"
    if not storage.exists(spark, path):
        path = f"{data_dir}/{name}"
    return storage.load(
        spark, spark.read.format("parquet").schema(INPUT_TABLES[name]), path
    )


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from a directory of input tables."""
    return read_table(spark, data_dir, "fact_order_line")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table."""
    with scoped_settings(df.sparkSession, SKEW_SETTINGS):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_days_df(spark: SparkSession, days: Iterable[Day]) -> DataFrame:
    """Create a DataFrame with the distinct ``days`` in a ``dt`` column."""
    run_dates = sorted({run_date(day) for day in days})
    return spark.createDataFrame(pa.table({"dt": pa.array(run_dates, pa.date32())}))


def create_counts_df(
    spark: SparkSession, counts: Mapping[str | None, int], key_col: str, value_col: str
) -> DataFrame:
    """Convert a small mapping of counts to a DataFrame with columns ``key_col`` and ``value_col``."""
    keys = pa.array(counts.keys(), pa.string())
    values = pa.array(counts.values(), pa.int64())
    return spark.createDataFrame(pa.table({key_col: keys, value_col: values}))
