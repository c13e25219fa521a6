"""Table schemas and the mapping from column names to CSV headers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(12, 4)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_LINE_TYPES = dict(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_date=TimestampNTZType(),
    unit_price=PRICE_TYPE,
    customer_id=LongType(),
    country=StringType(),
)
_RECEIPT_TYPES = dict(
    file_id=LongType(), file_name=StringType(), received_at=TimestampNTZType()
)

LINE_COLUMNS = tuple(_LINE_TYPES)
# The same columns as DDL, for building the schemas of stored tables.
LINE_FIELDS_DDL = ", ".join(
    f"{name} {dtype.simpleString()}" for name, dtype in _LINE_TYPES.items()
)
# Columns required to load a CSV file; the other line columns are optional.
REQUIRED_COLUMNS = (
    "invoice_no",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)

INVOICE_LINES_SCHEMA = build_schema(**_LINE_TYPES)
LINE_FEED_SCHEMA = build_schema(
    message_id=LongType(), sent_at=TimestampNTZType(), **_LINE_TYPES
)
CSV_LINES_SCHEMA = build_schema(
    line_no=LongType(), **dict.fromkeys(LINE_COLUMNS, StringType())
)
RECEIPTS_SCHEMA = build_schema(
    **_RECEIPT_TYPES, size=LongType(), delivery=StringType(), digest=StringType()
)
CSV_FILES_SCHEMA = build_schema(**_RECEIPT_TYPES, content=BinaryType())
FRAME_LINES_SCHEMA = build_schema(
    invoice_no=LongType(),
    stock_code=StringType(),
    quantity=LongType(),
    invoice_date=TimestampNTZType(),
    unit_price=DoubleType(),
    customer_id=DoubleType(),
)

# The header for each column in the source CSV files and the dashboard exports.
CSV_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "sales": "Sales",
    "recency": "Recency",
    "frequency": "Frequency",
    "monetary": "Monetary",
    "customer_ltv": "Customer_LTV",
    "average_order_value": "Average_Order_Value",
    "is_churned": "Is_Churned",
    "segment": "Segment",
    "r_score": "R_Score",
    "f_score": "F_Score",
    "m_score": "M_Score",
    "is_top_20": "Is_Top_20",
    "status": "Status",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


class DataQualityError(ValueError):
    """Raised when rows fail an enforced data quality check."""


def require_columns(df: DataFrame, columns: tuple[str, ...]) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}; found {df.columns}")


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_csv_headers(df: DataFrame) -> DataFrame:
    """Rename the columns to their CSV headers. Unmapped columns keep their names."""
    return df.toDF(*[CSV_HEADERS.get(column, column) for column in df.columns])
