"""Parse object store event notifications and match their file events to uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    md5,
    nvl,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    transform,
    when,
    zip_with,
)

from orderline.functions import object_keys
from orderline.functions.object_keys import LANDING, Convention
from orderline.operators.ordered import join_as_of
from orderline.operators.uploads import DROP
from orderline.operators.validation import NO_SUCH_KEY
from orderline.workspace import materialize

# Spark stops parsing after the first JSON value and ignores trailing text. To detect it, the
# payload is wrapped in an array and followed by a sentinel it cannot forge: its own hash. Records
# are kept as JSON strings and parsed individually, so a malformed one does not affect the others.
_PAYLOAD_WRAPPER_SCHEMA = (
    "sealed ARRAY<STRUCT<Records: ARRAY<STRING>, seal: STRING>>, damage STRING"
)
_S3_RECORD_SCHEMA = "s3 STRUCT<bucket: STRUCT<name: VARIANT>, object: STRUCT<key: VARIANT, size: VARIANT>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _get_if_type(value: Column, data_type: str) -> Column:
    """Return the variant's value if its type is ``data_type``, else null. Never coerces types."""
    return when(schema_of_variant(value) == data_type, value.try_cast(data_type))


def _parse_file_event(store: Column, index: Column) -> Column:
    key = _get_if_type(store["object"]["key"], "STRING")
    return struct(
        (index + 1).alias("record_no"),
        _get_if_type(store["bucket"]["name"], "STRING").alias("bucket"),
        replace(key, lit("%3D"), lit("=")).alias("object_key"),
        _get_if_type(store["object"]["size"], "BIGINT").alias("size_bytes"),
    )


def _extract_records(payload: Column) -> Column:
    """Return the ``Records`` elements as strings, or null if the payload is not valid JSON."""
    sentinel = md5(payload)
    wrapped = concat(
        lit('{"sealed":['), payload, lit(',{"seal":"'), sentinel, lit('"}]}')
    )

    def unwrap_records(envelope: Column) -> Column:
        parts = envelope.sealed
        is_fully_parsed = (array_size(parts) == 2) & (get(parts, 1).seal == sentinel)
        return when(is_fully_parsed & envelope.damage.isNull(), get(parts, 0).Records)

    return transform(
        array(from_json(wrapped, _PAYLOAD_WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)),
        unwrap_records,
    )[0]


def _extract_object_records(payload: Column) -> Column:
    """Like :func:`_extract_records`, but replace string-encoded JSON objects with null.

    Quotes inside such a string must be escaped, so none remain once escape sequences are masked.
    """
    masked_records = _extract_records(regexp_replace(payload, r"\\.", "_"))
    masked_or_empty = when(payload.contains("\\"), masked_records).otherwise(array())
    return zip_with(
        _extract_records(payload),
        masked_or_empty,
        lambda record, masked: when(nvl(masked, record).contains('"'), record),
    )


def with_file_events(notices: DataFrame) -> DataFrame:
    """Add ``files``, the valid file events in each payload. Empty for a malformed notification."""
    s3_entities = transform(
        _extract_object_records(col("payload")),
        lambda record: from_json(record, _S3_RECORD_SCHEMA).s3,
    )
    events = F.filter(
        transform(s3_entities, _parse_file_event),
        lambda event: event.bucket.isNotNull() & event.object_key.isNotNull(),
    )
    return notices.withColumn("files", coalesce(events, array()))


def explode_file_events(parsed_notices: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_file_events` into one row per notification and file."""
    # inline_outer keeps Spark from parsing each payload again just to test for an empty array.
    events = parsed_notices.select("notice_id", "sent_at", inline_outer("files"))
    return events.filter(col("record_no").isNotNull()).select(
        "notice_id", "record_no", "sent_at", "bucket", "object_key", "size_bytes"
    )


def get_watched_file_events(
    notices: DataFrame, convention: Convention = LANDING
) -> DataFrame:
    """Return the file events that match ``convention``, deduplicating repeated deliveries."""
    return (
        explode_file_events(with_file_events(notices))
        .filter(convention.watches("bucket", "object_key"))
        .select("notice_id", "record_no", "object_key", "sent_at")
        .distinct()
    )


def match_events_to_drops(events: DataFrame, drops: DataFrame) -> DataFrame:
    """Join each event to its key's latest drop as of ``sent_at``, without reading file contents."""
    versions = drops.select(*DROP).join(
        events.select("object_key"), "object_key", "left_semi"
    )
    version_order = ["dropped_at", "drop_id"]
    matched_events = join_as_of(
        events, versions, ["object_key"], ("sent_at", "notice_id"), version_order
    )
    return materialize(matched_events)


def join_validation_results(
    matched_events: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Join each event to its drop's validation result, defaulting to a ``NO_SUCH_KEY`` failure."""
    joined = matched_events.join(
        validation_results.drop("feed", "folder", "dt"), list(DROP), "left"
    )
    return joined.fillna({"ok": False, "message": NO_SUCH_KEY}).withColumn(
        "folder", object_keys.folder("object_key")
    )
