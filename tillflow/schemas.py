"""Table schemas, defined as ordered mappings from column name to SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

HEADER_KEY = "transaction_id"
DETAIL_KEY = "transaction_detail_id"

HEADERS_SCHEMA = {
    "transaction_id": "bigint",
    "store_id": "bigint",
    "customer_id": "bigint",
    "transaction_date": "string",
    "total_amount": "double",
}
DETAILS_SCHEMA = {
    "transaction_detail_id": "bigint",
    "transaction_id": "bigint",
    "product_id": "bigint",
    "campaign_id": "bigint",
    "quantity": "bigint",
    "total_price": "double",
    "price_at_purchase": "double",
}
REFUND_LINES_SCHEMA = {
    "transaction_detail_id": "bigint",
    "transaction_id": "bigint",
    "store_id": "bigint",
    "customer_id": "bigint",
    "transaction_date": "string",
    "product_id": "bigint",
    "quantity": "bigint",
    "total_price": "double",
    "price_at_purchase": "double",
}
STORES_SCHEMA = {"store_id": "bigint", "store_name": "string"}
LANDED_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "csv_text": "string",
}

# Until a line item is loaded, its foreign key has a different name from the header's transaction ID.
DETAIL_FOREIGN_KEY = "transaction_id_1"
STAGED_DETAILS_SCHEMA = {
    DETAIL_FOREIGN_KEY if name == HEADER_KEY else name: dtype
    for name, dtype in DETAILS_SCHEMA.items()
}

# The feed is denormalized and all strings; TYPED_FEED_SCHEMA gives the target types of its twelve columns.
TYPED_FEED_SCHEMA = {**HEADERS_SCHEMA, **STAGED_DETAILS_SCHEMA}
FEED_NUMERIC_TYPES = {
    name: dtype for name, dtype in TYPED_FEED_SCHEMA.items() if dtype != "string"
}
FEED_KEYS = (HEADER_KEY, DETAIL_KEY, DETAIL_FOREIGN_KEY)
RAW_FEED_SCHEMA = {
    **dict.fromkeys(TYPED_FEED_SCHEMA, "string"),
    "delivery_date": "date",
}

# Quarantined raw feed rows, and the min and max transaction IDs seen for each detail key per delivery.
QUARANTINE_SCHEMA = {**RAW_FEED_SCHEMA, "reason": "string"}
KEY_CLAIMS_SCHEMA = {
    DETAIL_KEY: "bigint",
    "lowest_id": "bigint",
    "highest_id": "bigint",
    "delivery_date": "date",
}

# Feed column -> name in the header row of a CSV export, in feed column order.
CSV_COLUMN_NAMES = {
    "transaction_id": "TransactionID",
    "store_id": "StoreID",
    "customer_id": "CustomerID",
    "transaction_date": "TransactionDate",
    "total_amount": "TotalAmount",
    "transaction_detail_id": "TransactionDetailID",
    "transaction_id_1": "TransactionID.1",
    "product_id": "ProductID",
    "campaign_id": "CampaignID",
    "quantity": "Quantity",
    "total_price": "TotalPrice",
    "price_at_purchase": "PriceAtPurchase",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise a ValueError listing any ``required_columns`` missing from ``df``."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the column(s) {', '.join(missing_columns)}"
        )
