"""Parse records from CSV files of any size, using the grammar in ``functions.csv_text``.

Spark's CSV reader processes a multiline file in a single task and infers the line separator from
the first line ending, which loses records when LF and CRLF are mixed. This module reads files as
text instead. A file that fits in one task is read as a single value and parsed like an upload.

Larger files are read line by line in blocks. A task that starts mid-file cannot know whether it
is inside quotes, but each line's state transition depends only on that line: it preserves the
quote state, flips it, or forces it to a fixed value. Transitions are accumulated within each
block and then across blocks. Both read paths produce the same records for the same bytes.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    is_valid_utf8,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from orderline.functions import csv_text
from orderline.operators.joins import broadcast_if_small
from orderline.operators.ordered import with_running_columns
from orderline.operators.rows import with_columns_evaluated_once
from orderline.workspace import materialize

WHOLE_FILE_BYTES = 64 << 20

_EMPTY_LINES = ("", "\r")


def _accumulate_quote_effects(effects_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace per-row ``flips`` and ``forced`` with their cumulative values over ``window``."""
    flips = col("flips")
    forced = (last(col("forced") + flips, True).over(window) + flips) % 2
    return effects_df.withColumn("flips", F.sum(flips).over(window)).withColumn(
        "forced", forced
    )


def _is_quote_open(was_open: Column) -> Column:
    """Apply the cumulative effects to ``was_open`` and return 1 if a quote is open, else 0."""
    return coalesce("forced", (was_open + col("flips")) % 2)


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` flags for each line's quote state."""
    from_outside = csv_text.ends_inside_quotes(col("value"))
    from_inside = csv_text.ends_inside_quotes(concat(lit('"'), "value"))
    effects_df = lines_df.select(
        "*",
        "place.block",
        (from_outside & ~from_inside).cast("int").alias("flips"),
        when(from_outside == from_inside, from_outside.cast("int")).alias("forced"),
    )
    block_window = Window.partitionBy("file", "block").orderBy("place.line")
    states_df = materialize(
        _accumulate_quote_effects(effects_df, block_window)
        .withColumn("open_after", array(_is_quote_open(lit(0)), _is_quote_open(lit(1))))
        .withColumn(
            "open_before", coalesce(lag("open_after").over(block_window), lit([0, 1]))
        )
    )

    # Spark creates one block per 128 MB, so a file's block summaries fit in a single task.
    file_window = Window.partitionBy("file").orderBy("block")
    last_effects = [
        max_by(name, "place.line").alias(name) for name in ("flips", "forced")
    ]
    blocks_df = states_df.groupBy("file", "block").agg(*last_effects)
    entry_state = (
        lag(_is_quote_open(lit(0)), 1, 0).over(file_window).cast("int").alias("entry")
    )
    entry_states_df = materialize(
        _accumulate_quote_effects(blocks_df, file_window).select(
            "file", "block", entry_state
        )
    )
    return states_df.join(
        broadcast_if_small(entry_states_df), ["file", "block"]
    ).select(
        *lines_df.columns,
        (get("open_before", col("entry")) == 1).alias("starts_inside"),
        (get("open_after", col("entry")) == 1).alias("ends_inside"),
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each multiline record into one row. Single-line records skip the aggregation."""
    flagged_df = _with_quote_states(lines_df)
    is_multiline = col("starts_inside") | col("ends_inside")
    record_no = {"record_no": (~col("starts_inside")).cast("int")}
    sorted_lines = sort_array(collect_list(struct("place", "value")))
    merged_df = (
        with_running_columns(
            flagged_df.filter(is_multiline), ["file"], ["place"], totals=record_no
        )
        .groupBy("record_no", *lines_df.drop("place", "value").columns)
        .agg(
            F.min("place").alias("place"),
            array_join(sorted_lines["value"], "\n").alias("value"),
        )
    )
    return (
        flagged_df.filter(~is_multiline)
        .select(*lines_df.columns)
        .union(merged_df.select(*lines_df.columns))
    )


class CsvRecords:
    """Record reader for a set of CSV files, each with its own header.

    ``scan`` reads the files with Spark's text source, either whole or line by line, and returns
    ``value``, ``_metadata`` and the columns in ``keep``. ``multiline=False`` avoids a shuffle for
    large files, but requires that no field contains a line break.
    """

    def __init__(
        self,
        scan: Callable[[bool], DataFrame],
        keep: Sequence[str] = (),
        multiline: bool = True,
    ) -> None:
        self._scan = scan
        self._keep = list(keep)
        self._multiline = multiline
        self._is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
        self._file = col("_metadata.file_path").alias("file")
        text_df = scan(True)
        self._has_large = not text_df.filter(self._is_large).isEmpty()
        text = csv_text.strip_bom(col("value")).alias("text")
        self._small = text_df.filter(~self._is_large).select(*keep, self._file, text)

    def headers(self) -> DataFrame:
        """Return each ``file`` with its ``first_record``, or an empty string if it has none."""
        small_df = self._small.select(
            "file", csv_text.first_record("text").alias("first_record")
        )
        return (
            small_df.union(self._large[1].drop("first_place"))
            if self._has_large
            else small_df
        )

    def files(self) -> DataFrame:
        """Return ``first_record``, ``is_utf8`` and ``n_records`` for each non-empty ``file``."""
        small_df = self._small.select(
            *self._keep,
            "file",
            csv_text.first_record("text").alias("first_record"),
            is_valid_utf8("text").alias("is_utf8"),
            csv_text.count_data_records("text").alias("n_records"),
        )
        if not self._has_large:
            return small_df
        records_df, headers_df = self._large
        stats_df = records_df.groupBy(*self._keep, "file").agg(
            bool_and(is_valid_utf8("value")).alias("is_utf8"),
            (count("*") - 1).alias("n_records"),
        )
        return small_df.unionByName(
            stats_df.join(headers_df.drop("first_place"), "file")
        )

    def fields(
        self, layout_fn: Callable[[Column], Column], key_index: int | None = None
    ) -> DataFrame:
        """Return each data record's ``fields`` and the ``layout`` derived from its file's header.

        The layout is computed once per file. The field at ``key_index`` is also extracted first,
        as ``key``, so that records filtered out by key are never fully parsed.
        """
        layout_exprs = {"layout": layout_fn(csv_text.first_record("text"))}
        indexed_records = posexplode(csv_text.split_records("text")).alias(
            "record_no", "value"
        )
        columns = [*self._keep, "layout", "value"]
        df = with_columns_evaluated_once(self._small, layout_exprs).select(
            *columns[:-1], indexed_records
        )
        df = df.filter(col("record_no") > 0).select(*columns)
        if self._has_large:
            records_df, headers_df = self._large
            layouts_df = headers_df.withColumn("layout", layout_fn(col("first_record")))
            large_df = records_df.join(broadcast_if_small(layouts_df), "file").filter(
                ~self._is_header()
            )
            df = df.union(large_df.select(*columns))
        if key_index is not None:
            df = with_columns_evaluated_once(
                df, {"key": csv_text.extract_field("value", key_index)}
            )
        return with_columns_evaluated_once(
            df, {"fields": csv_text.fields("value")}
        ).drop("value")

    def _is_header(self) -> Column:
        """Match the header by position if materialized (line IDs are stable), otherwise by text."""
        if self._multiline:
            return col("place") == col("first_place")
        return (col("place.block") == 0) & (col("value") == col("first_record"))

    @cached_property
    def _large(self) -> tuple[DataFrame, DataFrame]:
        """The records and per-file headers of the large files."""
        block = col("_metadata.file_block_start").alias("block")
        position = struct(block, monotonically_increasing_id().alias("line")).alias(
            "place"
        )
        lines_df = self._scan(False).filter(self._is_large)
        lines_df = lines_df.select(*self._keep, self._file, position, "value")
        records_df = (
            (_merge_multiline_records(lines_df) if self._multiline else lines_df)
            .filter(~col("value").isin(*_EMPTY_LINES))
            .withColumn("value", csv_text.strip_trailing_cr(col("value")))
        )
        first_record = F.min(struct("place", "value"))
        headers_df = (
            records_df.filter(col("place.block") == 0)
            .groupBy("file")
            .agg(
                first_record["value"].alias("first_record"),
                first_record["place"].alias("first_place"),
            )
        )
        return records_df, materialize(headers_df)
