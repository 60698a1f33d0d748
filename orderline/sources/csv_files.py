"""CSV I/O for the master file and the raw zone. All columns are strings, preserved verbatim."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    raise_error,
    transform,
    when,
)

from orderline.functions import csv_text, layouts
from orderline.functions.dates import iso_date
from orderline.functions.text import full_match, null_if_empty
from orderline.schedule import Day, run_date
from orderline.schemas import (
    CSV_HEADERS,
    DATE,
    LINE_COLUMNS,
    LONG,
    TEXT,
    header_name,
    struct_of,
)
from orderline.sources import storage
from orderline.sources.csv_records import CsvRecords
from orderline.sources.partitioned import write_partitions
from orderline.sources.tables import empty_table

# Unlike Spark's default dialect, quotes are escaped by doubling and backslashes are literal.
# Records per file are capped so that a single task can read each file back without a shuffle.
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "250000",
}

BARE_CR_MESSAGE = "Records must end in LF or CRLF, not in CR alone"
HEADER_MISMATCH_MESSAGE = "The files of the master must all have the same header"

_HEADER_TO_COLUMN = {header_name(column): column for column in CSV_HEADERS}


def _with_csv_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[CSV_HEADERS.get(name, name) for name in df.columns])


def _text_reader(spark: SparkSession, whole_text: bool) -> DataFrameReader:
    return spark.read.format("text").options(wholetext=whole_text, lineSep="\n")


def _resolve_column_names(header: Sequence[str]) -> list[str]:
    """Map known headers to column names, suffixing empty or duplicate names with their index."""
    names, seen = [], Counter()
    for index, raw_name in enumerate(header):
        name = _HEADER_TO_COLUMN.get(raw_name.strip().lower(), raw_name)
        names.append(name if name and not seen[name.lower()] else f"{name}_{index}")
        seen[name.lower()] += 1
    return names


def read_master(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Read the master CSV from a file or a directory of files with the same header.

    Known headers are mapped to column names (``Order ID`` to ``order_id``); other columns keep
    their header. LF and CRLF line endings may be mixed. Large files are read in parallel; pass
    ``multiline=False`` for a cheaper read if no field contains a line break. A filter on
    ``order_date`` is applied before the other fields are parsed.
    """
    records = CsvRecords(
        lambda whole_text: _text_reader(spark, whole_text).load(path),
        multiline=multiline,
    )
    raw_header = col("first_record")
    header = when(~csv_text.has_unquoted_cr(raw_header), csv_text.fields(raw_header))
    header_row = (
        records.headers()
        .filter(raw_header != "")
        .select(header.alias("header"))
        .first()
    )
    if header_row is None or header_row.header is None:
        raise ValueError(
            f"{path}: {BARE_CR_MESSAGE if header_row else 'There is no header'}"
        )

    def validate_header(first_record: Column) -> Column:
        header_matches = csv_text.fields(first_record) == lit(header_row.header)
        return when(header_matches, True).otherwise(
            raise_error(HEADER_MISMATCH_MESSAGE)
        )

    names = _resolve_column_names(header_row.header)
    date_index = names.index("order_date") if "order_date" in names else None
    values = [
        null_if_empty("key" if index == date_index else get("fields", index))
        for index in range(len(names))
    ]
    return (
        records.fields(validate_header, date_index)
        .filter("layout")
        .select(values)
        .toDF(*names)
    )


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as a directory of CSV files with headers, readable by :func:`read_master`."""
    _with_csv_headers(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


@dataclass(frozen=True)
class RawZone:
    """Raw CSV files partitioned by ``dt=YYYY-MM-DD``, used as the input to curation."""

    spark: SparkSession
    path: str

    def replace(self, df: DataFrame) -> list[str]:
        """Overwrite the ``dt`` partitions present in ``df`` and return their values.

        Rows whose ``dt`` is a string that is not path-safe are written to ``dt=unnamed``.
        """
        if df.schema["dt"].dataType == TEXT:
            safe_name = when(full_match("dt", r"[\w-]{1,64}"), col("dt")).otherwise(
                "unnamed"
            )
            df = df.withColumn("dt", safe_name)
        df = _with_csv_headers(df)
        return write_partitions(
            df, self.path, "dt", file_format="csv", options=WRITE_OPTIONS
        )

    def open(self, days: Sequence[Day] | None = None) -> "RawFiles":
        """Return the files for ``days``, defaulting to all partitions with a valid date."""
        run_dates = None if days is None else [run_date(day) for day in days]
        return RawFiles(
            self.spark,
            self.path,
            storage.build_partition_glob(self.path, "dt", run_dates),
        )


class RawFiles:
    """CSV files from selected raw partitions, each parsed using its own header.

    Spark matches columns across CSV files by position, so a file with a different column order
    would silently swap values.
    """

    def __init__(self, spark: SparkSession, root: str, pattern: str) -> None:
        def scan(whole_text: bool) -> DataFrame:
            if not storage.exists(spark, pattern):
                metadata_schema = struct_of(file_path=TEXT, file_size=LONG)
                return empty_table(
                    spark, struct_of(value=TEXT, _metadata=metadata_schema, dt=DATE)
                )
            reader = _text_reader(spark, whole_text).schema(
                struct_of(value=TEXT, dt=TEXT)
            )
            reader = reader.options(basePath=root, pathGlobFilter="*.csv")
            text_df = storage.load(spark, reader, pattern)
            day = iso_date("dt")
            return text_df.filter(day.isNotNull()).select(
                "value", "_metadata", day.alias("dt")
            )

        self._records = CsvRecords(scan, keep=["dt"])

    def lines(self, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
        """Return ``dt`` and the string ``columns`` for all records. Missing columns are null."""

        def get_column_indexes(first_record: Column) -> Column:
            requested = lit([header_name(column) for column in columns])
            find_indexes = lambda names: transform(
                requested, lambda n: array_position(names, n) - 1
            )
            indexes = transform(array(csv_text.header(first_record)), find_indexes)[0]
            cr_check = when(
                csv_text.has_unquoted_cr(first_record), raise_error(BARE_CR_MESSAGE)
            )
            return cr_check.otherwise(indexes.cast("array<int>"))

        values = layouts.select_by_position("fields", "layout", columns)
        return self._records.fields(get_column_indexes).select(
            "dt",
            *[null_if_empty(value).alias(name) for name, value in zip(columns, values)],
        )

    def files(self) -> DataFrame:
        """Return ``dt``, ``is_utf8``, ``header`` and ``n_records`` for each non-empty file."""
        files_df = self._records.files()
        return files_df.withColumn("header", csv_text.header("first_record")).drop(
            "first_record"
        )
