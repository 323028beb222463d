"""Fixed schemas for the store tables and their source capture tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(12, 2)
# Shop timestamps have no time zone, so results don't depend on the session time zone.
LOCAL_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "runs": _schema(run_id=ID, username=TEXT, execution_context=TEXT),
    "products": _schema(
        product_id=ID, name=TEXT, category=TEXT, link=TEXT, first_run_id=ID
    ),
    "price_history": _schema(
        product_id=ID,
        price=MONEY,
        sale_price=MONEY,
        run_id=ID,
        observed_at=LOCAL_TIME,
        seq=ID,
    ),
    "watchlist": _schema(name=TEXT, price_point=MONEY),
    "quarantine": _schema(
        run_id=ID,
        reason=TEXT,
        seq=ID,
        observed_at=LOCAL_TIME,
        name=TEXT,
        category=TEXT,
        link=TEXT,
        price=MONEY,
        sale_price=MONEY,
        price_text=TEXT,
        offer_text=TEXT,
        page_id=ID,
        position=IntegerType(),
    ),
    "listing_pages": _schema(page_id=ID, url=TEXT, html=TEXT, observed_at=LOCAL_TIME),
    "cards": _schema(
        url=TEXT,
        observed_at=LOCAL_TIME,
        seq=ID,
        name=TEXT,
        link=TEXT,
        price_text=TEXT,
        offer_text=TEXT,
    ),
    "listings": _schema(
        name=TEXT,
        category=TEXT,
        link=TEXT,
        price=MONEY,
        sale_price=MONEY,
        observed_at=LOCAL_TIME,
        seq=ID,
    ),
    "feed_responses": _schema(
        request_id=ID,
        requested_ids=ArrayType(ID),
        status_code=IntegerType(),
        body=TEXT,
        location_id=ID,
        fetched_at=LOCAL_TIME,
    ),
    "product_items": _schema(product_id=ID, item_id=ID),
    "shop_offers": _schema(offer_id=ID, name=TEXT, link=TEXT, price=MONEY),
    "name_pairs": _schema(pair_id=ID, name_a=TEXT, name_b=TEXT, same=BooleanType()),
}

STORE_TABLES = ("runs", "products", "price_history", "watchlist")

# For each table that runs append to, the column identifying the run that wrote the row.
RUN_COLUMNS = {
    "runs": "run_id",
    "products": "first_run_id",
    "price_history": "run_id",
    "quarantine": "run_id",
}

# Chronological sort keys for each record type. Rows with equal keys are duplicates.
HISTORY_ORDER = ("observed_at", "run_id", "seq")
LISTING_ORDER = ("observed_at", "seq")
ITEM_ORDER = ("fetched_at", "request_id", "position")

PRICES = ("price", "sale_price")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def check_schema(
    table: str, actual: StructType, expected: StructType | None = None
) -> None:
    """Raise ``SchemaError`` if an expected column is missing from ``actual`` or has another type.

    ``expected`` defaults to the full schema of ``table``.
    """
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected or SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name].simpleString() != field.dataType.simpleString():
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
