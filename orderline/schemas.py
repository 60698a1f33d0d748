"""Column names and explicit schemas. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each master column to its CSV header name.
CSV_HEADERS = {
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "sales_region": "Sales Region",
    "product_id": "Product ID",
    "category": "Category",
    "product_name": "Product Name",
    "sales": "Sales",
}
MASTER_COLUMNS = tuple(CSV_HEADERS)

# The source string columns of a fact row, and the subset required in a valid file.
LINE_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "city",
    "state",
    "postal_code",
    "sales",
)
REQUIRED_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "sales")
OPTIONAL_COLUMNS = tuple(name for name in LINE_COLUMNS if name not in REQUIRED_COLUMNS)


def header_name(column: str) -> str:
    """Return the lowercase name used to look up a column in a file header, e.g. ``order id``."""
    return CSV_HEADERS[column].lower()


FACT_SCHEMA = struct_of(
    order_id=TEXT,
    order_date_key=INT,
    ship_date_key=INT,
    customer_id=TEXT,
    product_id=TEXT,
    ship_mode=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=TEXT,
    sales=DOUBLE,
    dt=DATE,
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)

_VALIDATION_RESULT_SCHEMA = struct_of(
    folder=TEXT, ok=BOOLEAN, message=TEXT, n_records=LONG, n_files=LONG
)
DAY_MARKER_SCHEMA = struct_of(_VALIDATION_RESULT_SCHEMA, dt=DATE, ym=TEXT)
_VALIDATED_FILE_SCHEMA = struct_of(
    object_key=TEXT, dropped_at=TIMESTAMP, drop_id=LONG, size_bytes=LONG
)
MARKER_SCHEMA = struct_of(
    _VALIDATION_RESULT_SCHEMA, _VALIDATED_FILE_SCHEMA, dt=DATE, week=DATE
)

MASTER_LINES_SCHEMA = struct_of(**dict.fromkeys(MASTER_COLUMNS, TEXT))
RAW_DAY_LINES_SCHEMA = struct_of(
    folder_dt=TEXT, arrived_at=TIMESTAMP, **dict.fromkeys(LINE_COLUMNS, TEXT)
)
RAW_DROPS_SCHEMA = struct_of(
    drop_id=LONG, bucket=TEXT, object_key=TEXT, dropped_at=TIMESTAMP, body=BINARY
)
DROP_NOTICES_SCHEMA = struct_of(notice_id=LONG, sent_at=TIMESTAMP, payload=TEXT)
STAGED_LINES_SCHEMA = struct_of(FACT_SCHEMA, file_name=TEXT, staged_at=TIMESTAMP)
STAGE_FILES_SCHEMA = struct_of(
    file_id=LONG,
    dt=DATE,
    file_name=TEXT,
    size_bytes=LONG,
    modified_at=TIMESTAMP,
    column_names=ArrayType(TEXT),
    records=ArrayType(ArrayType(TEXT)),
)
LOAD_CALLS_SCHEMA = struct_of(call_id=LONG, run_ds=TEXT, called_at=TIMESTAMP)
