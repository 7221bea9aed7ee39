"""Declared schemas of all input tables. A table's first column is its primary key."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.functions.money import MONEY_TYPE

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "branches": _build_schema(
        branch_id=ID,
        branch_name=TEXT,
        branch_location=TEXT,
        branch_manager=TEXT,
        contact_number=TEXT,
    ),
    "bank_customers": _build_schema(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone_number=TEXT,
        address=TEXT,
        join_date=DATE,
    ),
    "accounts": _build_schema(
        account_id=ID,
        customer_id=ID,
        account_type=TEXT,
        balance=MONEY_TYPE,
        account_status=TEXT,
        created_at=DATE,
        branch_id=ID,
        overdraft_limit=INT,
    ),
    "bank_transactions": _build_schema(
        transaction_id=ID,
        account_id=ID,
        transaction_date=DATE,
        amount=MONEY_TYPE,
        transaction_type=TEXT,
        description=TEXT,
    ),
    "posting_requests": _build_schema(
        seq=ID,
        requested_at=TIMESTAMP,
        account_id=ID,
        transaction_type=TEXT,
        amount=MONEY_TYPE,
        transaction_date=DATE,
        description=TEXT,
    ),
    "bank_changes": _build_schema(
        seq=ID,
        requested_at=TIMESTAMP,
        request_type=TEXT,
        requested_by=TEXT,
        transaction_id=ID,
        new_amount=MONEY_TYPE,
        account_id=ID,
        new_limit=DecimalType(10, 2),
        customer_id=ID,
        account_type=TEXT,
        balance=MONEY_TYPE,
        account_status=TEXT,
        created_at=DATE,
        omitted_columns=ArrayType(TEXT),
    ),
    "shop_users": _build_schema(user_id=ID, username=TEXT, email=TEXT),
    "suppliers": _build_schema(supplier_id=ID, name=TEXT),
    "products": _build_schema(
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        price=MONEY_TYPE,
        stock_quantity=INT,
        supplier_id=ID,
    ),
    "shop_orders": _build_schema(order_id=ID, user_id=ID, order_date=DATE),
    "order_items": _build_schema(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=INT,
        price=MONEY_TYPE,
    ),
    "shop_requests": _build_schema(
        seq=ID,
        requested_at=TIMESTAMP,
        request_type=TEXT,
        order_id=ID,
        username=TEXT,
        email=TEXT,
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        price=MONEY_TYPE,
        stock_quantity=INT,
        supplier_id=ID,
    ),
}

# Each system's tables in dependency order: parents before the tables that reference them.
BANK_TABLES = ("branches", "bank_customers", "accounts", "bank_transactions")
SHOP_TABLES = ("shop_users", "suppliers", "products", "shop_orders", "order_items")
BANK_FEEDS = ("posting_requests", "bank_changes")


class SchemaMismatchError(ValueError):
    """Raised when a stored schema differs from the declared schema."""


def get_column_names(table: str) -> list[str]:
    """Return a table's declared column names, in order."""
    return SCHEMAS[table].fieldNames()


def get_key_column(table: str) -> str:
    """Return the name of a table's primary key column."""
    return get_column_names(table)[0]


def require_columns(
    table: str, actual_schema: StructType, expected_schema: StructType, allow_more: bool
) -> None:
    """Raise unless column names and types match in any order; ``allow_more`` permits extras."""
    actual, expected = (
        {field.simpleString() for field in schema}
        for schema in (actual_schema, expected_schema)
    )
    if expected - actual or (actual - expected and not allow_more):
        raise SchemaMismatchError(
            f"{table}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
