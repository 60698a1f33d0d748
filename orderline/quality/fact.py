"""Data quality checks on the fact table: missing days, duplicate loads and invalid values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    trim,
    weekday,
    when,
)

from orderline.functions.amounts import finite_or_null
from orderline.functions.dates import key_date, month_label, month_start
from orderline.operators.calendar import daily_window, fill_calendar
from orderline.operators.joins import join_daily_table
from orderline.operators.staging import is_data_file
from orderline.schedule import FIRST_DAY, Day, in_date_range
from orderline.schemas import FACT_SCHEMA, FACT_COLUMNS, TEXT
from orderline.session import small_tasks
from orderline.workspace import materialize

BASELINE_WEEKS = 7

# Euclid's algorithm needs at most this many steps for 64-bit numbers.
_MAX_GCD_STEPS = 92

# With this many buckets, all row counts share a divisor by chance about once in 2**32 days.
_SCREENING_BUCKETS = 32


class EmptyDaysError(RuntimeError):
    """Raised when the fact table has no rows for one or more expected days."""


def _count_rows_per_day(
    fact: DataFrame, first_day: Day | None = None, last_day: Day | None = None
) -> DataFrame:
    """Return ``n_rows`` for every calendar day. The date range also prunes the scan."""
    in_range = fact.filter(in_date_range(first_day, last_day))
    counts = in_range.groupBy("dt").agg(count("*").alias("n_rows"))
    return fill_calendar(counts, first_day, last_day).fillna({"n_rows": 0})


def check_days(
    fact: DataFrame,
    first_day: Day = FIRST_DAY,
    last_day: Day | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Check whether each day in a date range has rows, setting ``ok`` to 1 or 0.

    The range ends at the table's latest day by default. ``strict`` raises on an empty day.
    """
    daily_counts = _count_rows_per_day(fact, first_day, last_day)
    if strict:
        empty_stats = (
            daily_counts.filter(col("n_rows") == 0).agg(count("*"), F.min("dt")).first()
        )
        if empty_stats[0]:
            raise EmptyDaysError(
                f"No rows on {empty_stats[0]} day(s), first on {empty_stats[1]}"
            )
    return daily_counts.withColumn("ok", (col("n_rows") > 0).cast("int"))


def check_day(fact: DataFrame, run_ds: Day, *, strict: bool = False) -> DataFrame:
    """Run :func:`check_days` for a single day."""
    return check_days(fact, run_ds, run_ds, strict=strict)


def find_load_gaps(
    fact: DataFrame, staged: DataFrame, first_day: Day = FIRST_DAY
) -> DataFrame:
    """Find ranges of consecutive empty days and count the days in each that have staged data.

    Uses gaps-and-islands grouping: days in one gap share the same running count of loaded days.
    """
    has_rows = col("n_rows") > 0
    empty_days = (
        _count_rows_per_day(fact, first_day)
        .withColumn("gap_no", count_if(has_rows).over(daily_window()))
        .filter(~has_rows)
    )
    staged_days = (
        staged.filter(is_data_file()).groupBy("dt").agg(count("*").alias("n_staged"))
    )
    return (
        join_daily_table(empty_days, staged_days, "left")
        .groupBy("gap_no")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").cast("int").alias("n_days"),
            count("n_staged").cast("int").alias("n_days_staged"),
        )
        .drop("gap_no")
    )


def detect_volume_anomalies(fact: DataFrame) -> DataFrame:
    """Compare each day's row count with the same weekday's median over the previous seven weeks."""
    baseline_window = (
        Window.partitionBy(weekday("dt")).orderBy("dt").rowsBetween(-BASELINE_WEEKS, -1)
    )
    history = sort_array(collect_list("n_rows").over(baseline_window))
    row_count = col("n_rows")
    baseline = col("usual_rows")
    flag = (
        when(baseline.isNull(), "no_history")
        .when(row_count * 2 < baseline, "low")
        .when(row_count * 2 > baseline * 3, "high")
        .otherwise("normal")
    )
    median = when(size(history) == BASELINE_WEEKS, get(history, BASELINE_WEEKS // 2))
    return (
        _count_rows_per_day(fact)
        .withColumn("usual_rows", median)
        .withColumn("flag", flag)
    )


def _greatest_common_divisor(numbers: Column) -> Column:
    def make_pair(a: Column, b: Column) -> Column:
        return struct(a.alias("a"), b.alias("b"))

    def euclid_step(state: Column, _: Column) -> Column:
        return when(state.b == 0, state).otherwise(
            make_pair(state.b, state.a % state.b)
        )

    def gcd(a: Column, b: Column) -> Column:
        return aggregate(
            array_repeat(lit(0), _MAX_GCD_STEPS), make_pair(a, b), euclid_step
        ).a

    return aggregate(numbers, lit(0).cast("long"), gcd)


def count_row_occurrences(fact: DataFrame) -> DataFrame:
    """Return each distinct fact row with its number of ``occurrences``."""
    return fact.groupBy(*FACT_COLUMNS).agg(count("*").alias("occurrences"))


def infer_load_counts(fact: DataFrame) -> DataFrame:
    """Infer how many times each day was loaded.

    Loading a day k times multiplies every row's occurrence count by k, while a legitimate
    duplicate line affects only its own count. So k is the GCD of the counts. Only distinct
    counts are collected, and n rows have fewer than sqrt(2n) of them.

    Nearly all rows are unique, so each task holds its entire input in memory. The counts are
    therefore computed eagerly, in tasks of bounded size, and returned as a materialized table.
    """
    counts = (
        count_row_occurrences(fact.filter(col("dt").isNotNull()))
        .groupBy("dt")
        .agg(
            F.sum("occurrences").alias("n_rows"),
            count("*").alias("n_distinct"),
            _greatest_common_divisor(collect_set("occurrences")).alias("load_count"),
        )
        .withColumn("surplus_rows", expr("n_rows - n_rows div load_count"))
    )
    with small_tasks(fact.sparkSession, fact.count()):
        return materialize(counts)


def find_duplicate_load_candidates(fact: DataFrame) -> DataFrame:
    """Prefilter the days for which :func:`infer_load_counts` may report more than one load.

    Reads one data column and has no false negatives: each day's rows are hash-bucketed by
    ``order_id``, so duplicates share a bucket and the load count divides every bucket's size.
    """
    return (
        fact.filter(col("dt").isNotNull())
        .groupBy("dt", pmod(F.hash("order_id"), lit(_SCREENING_BUCKETS)))
        .count()
        .groupBy("dt")
        .agg(_greatest_common_divisor(collect_set("count")).alias("divisor"))
        .filter(col("divisor") > 1)
    )


def _value_counts(fact: DataFrame) -> DataFrame:
    """Count value frequencies per column and month, with each value in ``text`` or ``number``."""
    column_names = [name for name in FACT_COLUMNS if name != "dt"]
    value_structs = [
        struct(
            (col(name) if FACT_SCHEMA[name].dataType == TEXT else lit(None)).alias(
                "text"
            ),
            (lit(None) if FACT_SCHEMA[name].dataType == TEXT else col(name)).alias(
                "number"
            ),
        )
        .cast("struct<text: string, number: double>")
        .alias(name)
        for name in column_names
    ]
    return (
        fact.select(month_start("dt").alias("month"), *value_structs)
        .unpivot("month", column_names, "column_name", "cell")
        .groupBy("month", "column_name", "cell.text", "cell.number")
        .agg(count("*").alias("n"))
    )


def profile_columns(fact: DataFrame) -> DataFrame:
    """Count null, invalid and distinct values per column and month in a single scan."""
    is_null = col("text").isNull() & col("number").isNull()
    is_valid = (
        when(col("text").isNotNull(), trim("text") != "")
        .when(col("column_name") == "sales", finite_or_null("number").isNotNull())
        .otherwise(key_date(col("number").try_cast("int")).isNotNull())
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        _value_counts(fact)
        .groupBy("month", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            count_rows_where(is_null).alias("n_null"),
            count_rows_where(~is_null & ~is_valid).alias("n_invalid"),
            count_if(is_valid).alias("n_distinct"),
        )
        .select(month_label("month").alias("ym"), "*")
        .drop("month")
    )
