"""Strict parsing of the stock service's JSON response bodies with Spark's built-in parser.

A body is valid if it is exactly one JSON object whose ``products`` field is an array. For duplicate
keys within an object, the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parse fields as strings first, so that a type mismatch in one does not affect the others.
_ITEM_SCHEMA = (
    "struct<id: string, title: string, offer: string, price: string, quantity: string>"
)
_ENVELOPE_SCHEMA = (
    "frame array<struct<products: array<{item}>, end_mark: string>>, misfit string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches an object key (group 1) or the quotes around a string value (groups 2 and 3).
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")'
)


def with_raw_items(responses: DataFrame) -> DataFrame:
    """Add ``items``: the products with their five fields as strings; null for an invalid body."""
    # Fall back to per-element parsing: one non-object element fails the fast path for a whole body.
    fallback_items = F.zip_with(
        parse_raw_products(),
        _mask_string_values(),
        lambda raw, masked: F.when(
            masked.startswith("{"), F.from_json(raw, _ITEM_SCHEMA)
        ),
    )
    items = F.coalesce(_extract_products(F.col("_quick")), fallback_items)
    return (
        responses.withColumn("_quick", _parse_body(_ITEM_SCHEMA))
        .withColumn("items", items)
        .drop("_quick")
    )


def parse_raw_products() -> Column:
    """Return the body's products as an array of strings, or null for an invalid body."""
    # Bind the envelope to a lambda variable so it is parsed once, wherever the optimizer moves it.
    return F.transform(F.array(_parse_body("string")), _extract_products)[0]


def parse_masked_products() -> Column:
    """Return the products as JSON with all string values emptied, or null for an invalid body."""
    return F.when(parse_raw_products().isNotNull(), _mask_string_values())


def infer_field_types(masked_json: Column) -> Column:
    """Return each ``field`` of a masked product with its ``json_type``; null for a non-object."""

    def infer_types(fields: Column) -> Column:
        names = F.reverse(F.map_keys(fields))
        values = F.reverse(F.map_values(fields))

        def describe_field(name: Column) -> Column:
            value = F.get(values, F.array_position(names, name).cast("int") - 1)
            return F.struct(
                name.alias("field"), _infer_json_type(value).alias("json_type")
            )

        return F.transform(F.array_distinct(names), describe_field)

    fields = F.when(
        masked_json.startswith("{"), F.from_json(masked_json, "map<string, string>")
    )
    return F.transform(F.array(fields), infer_types)[0]


def _infer_json_type(masked_value: Column) -> Column:
    return (
        F.when(masked_value.isNull(), "null")
        .when(masked_value == "", "string")
        .when(masked_value.isin("true", "false"), "boolean")
        .when(masked_value.startswith("{"), "object")
        .when(masked_value.startswith("["), "array")
        .otherwise("number")
    )


def _mask_string_values() -> Column:
    """Return the products with string values emptied, so none is mistaken for another JSON type."""
    masked_body = F.regexp_replace("body", _KEY_OR_STRING_PATTERN, "$1$2$3")
    return F.from_json(masked_body, "products array<string>")["products"]


def _parse_body(item_type: str) -> Column:
    """Parse the body wrapped in an envelope array and followed by a sentinel.

    Spark's parser ignores trailing content after the first value, so the envelope forces it to read
    the whole body. The body is exactly one JSON value if the second element is the sentinel. The
    sentinel is the body's own hash, which the body cannot contain.
    """
    suffix = F.concat(F.lit(',{"end_mark":'), _end_sentinel(), F.lit("}]}"))
    envelope = F.concat(F.lit('{"frame":['), "body", suffix)
    return F.from_json(
        envelope, _ENVELOPE_SCHEMA.format(item=item_type), _STRICT_JSON_OPTIONS
    )


def _end_sentinel() -> Column:
    return F.xxhash64("body").cast("string")


def _extract_products(parsed: Column) -> Column:
    is_single_value = F.get(parsed["frame"], 1)["end_mark"] == _end_sentinel()
    return F.when(
        parsed["misfit"].isNull() & is_single_value,
        F.get(parsed["frame"], 0)["products"],
    )
