"""Registry of all queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderline.analytics import queries as analytics
from orderline.models import queries as models
from orderline.plans import queries as plans
from orderline.quality import queries as quality
from orderline.streaming import lines, notices, sales, uploads
from orderline.streaming import queries as streaming

# A query takes a SparkSession and a directory of input tables.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each job name to its function and the tables it reads as streaming sources.
STREAMS = {
    "markers": (uploads.keep_markers, ["raw_drops"]),
    "uploads": (uploads.keep_loading, ["raw_drops"]),
    "curation": (lines.keep_curating, ["raw_day_lines"]),
    "versions": (lines.keep_newest_versions, ["staged_lines"]),
    "day-totals": (sales.keep_day_totals, ["raw_day_lines"]),
    "customer-board": (sales.keep_customer_board, ["fact_order_line"]),
    "notice-log": (notices.keep_notice_log, ["drop_notices"]),
    "alerts": (notices.keep_alerts, ["raw_drops", "drop_notices"]),
}
