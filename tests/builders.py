"""Builders for small test inputs. All orders, people and places here are fictional."""

import csv
import io
import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderline.schemas import (
    CSV_HEADERS,
    FACT_SCHEMA,
    LINE_COLUMNS,
    MASTER_LINES_SCHEMA,
)
from orderline.sources.tables import INPUT_TABLES

HEADER = [CSV_HEADERS[name] for name in LINE_COLUMNS]
SHORT_HEADER = "Order ID,Order Date,Customer ID,Product ID,Sales"


def january_date(day: int) -> date:
    return date(2015, 1, day)


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of the run for 4 January."""
    return datetime(2015, 1, 5) + timedelta(minutes=minutes)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def line(day: int | None = 4, **values: object) -> dict:
    """Build a fact row for a day in January 2015."""
    return {"order_id": "O-1", "sales": 1.0, "dt": day and january_date(day), **values}


def fact(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, FACT_SCHEMA, rows)


def master(spark: SparkSession, order_dates: Iterable[str | None]) -> DataFrame:
    rows = [
        {
            "order_id": f"O-{index}",
            "order_date": order_date,
            "postal_code": "01234",
            "sales": "2.5",
        }
        for index, order_date in enumerate(order_dates)
    ]
    return create_df(spark, MASTER_LINES_SCHEMA, rows)


def shuffled_batches(df: DataFrame) -> list[DataFrame]:
    """Randomly split ``df`` into three batches. Duplicate rows may land in different batches."""
    table = df.toArrow()
    indices = Random(1).sample(range(len(table)), len(table))
    batches = [table.take(indices[start::3]) for start in range(3)]
    return [df.sparkSession.createDataFrame(batch, df.schema) for batch in batches]


def build_csv_text(records: Iterable[Sequence[str | None]], **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def build_valid_csv_body(*order_ids: str) -> bytes:
    return "\n".join(
        [SHORT_HEADER, *[f"{order_id},1/4/2015,C,P,1.5" for order_id in order_ids]]
    ).encode()


def build_object_key(feed: str = "shop", day: object = "2015-01-04") -> str:
    return f"{feed}/dt={day}/orders_{str(day).replace('-', '')}.csv"


def drop(drop_id: int, body: bytes, at: float = 0, **values: object) -> dict:
    defaults = {
        "bucket": "landing",
        "object_key": build_object_key(),
        "dropped_at": timestamp_at_minute(at),
    }
    return {"drop_id": drop_id, "body": body, **defaults, **values}


def element(object_key: object, bucket: object = "landing", size: object = 1) -> dict:
    return {
        "s3": {"bucket": {"name": bucket}, "object": {"key": object_key, "size": size}}
    }


def build_notice(notice_id: int, at: float, *records: object) -> dict:
    payload = json.dumps({"Records": list(records)})
    return {
        "notice_id": notice_id,
        "sent_at": timestamp_at_minute(at),
        "payload": payload,
    }


def write_file(
    path: Path, content: str | bytes, modified_at: datetime | None = None
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    if modified_at:
        os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir``. Those missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def list_files_by_partition(table_path: str) -> dict[str, set[str]]:
    """Return the data file names in each partition. A rewritten file gets a new name."""
    return {
        partition_dir.name.partition("=")[2]: {
            file.name for file in partition_dir.glob("part-*")
        }
        for partition_dir in Path(table_path).glob("*=*")
    }


def changed_partitions(table_path: str, before: Mapping[str, set[str]]) -> set[str]:
    after = list_files_by_partition(table_path)
    return {name for name in {*before, *after} if before.get(name) != after.get(name)}


def list_data_files(table_path: str) -> set[Path]:
    """Recursively list the data files under a table's directory."""
    return set(Path(table_path).rglob("part-*"))
