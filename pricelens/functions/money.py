"""Column expressions for prices, discounts and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName, as_column

# A sale counts as a deal when its discount exceeds this percentage.
DEAL_THRESHOLD = 25

# Misleading sale type codes.
SALE_NOT_BELOW_OLD_PRICE = 1
LIST_PRICE_RAISED = 2

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)\z"


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string, rounding to cents. Return null on invalid input or overflow."""
    return F.regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("decimal(12,2)")


def effective_price(
    price: ColumnOrName = "price", sale_price: ColumnOrName = "sale_price"
) -> Column:
    """Return the sale price if present, even when it is higher, otherwise the list price."""
    return F.coalesce(sale_price, price)


def exact_discount(
    price: ColumnOrName = "price", sale_price: ColumnOrName = "sale_price"
) -> Column:
    """Return the discount percentage, or null if either price is null or the list price is zero.

    The result has 23 decimal places, enough to distinguish any two discounts. Use it to filter,
    sort and round: in floating point, a markdown from 4.40 to 3.30 evaluates to over 25 percent.
    """
    price = as_column(price)
    sale_price = as_column(sale_price)
    return F.try_divide(((price - sale_price) * 100).cast("decimal(23,10)"), price)


def float_discount(
    price: ColumnOrName = "price", sale_price: ColumnOrName = "sale_price"
) -> Column:
    """Return ``exact_discount`` as a double, which is much cheaper to average over many rows."""
    # Whole cents are exact in floating point, so only the division is inexact.
    price, sale_price = (
        F.rint(as_column(amount).cast("double") * 100) for amount in (price, sale_price)
    )
    return F.try_divide((price - sale_price) * 100, price)


def rounded_discount(
    price: ColumnOrName = "price", sale_price: ColumnOrName = "sale_price"
) -> Column:
    """Return the discount rounded to a whole percentage for display."""
    return round_percent(exact_discount(price, sale_price))


def round_percent(value: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(value).cast("bigint")


def is_deal(threshold: float = DEAL_THRESHOLD) -> Column:
    """Return whether a row's unrounded discount is strictly above ``threshold`` percent."""
    return exact_discount() > F.lit(Decimal(str(threshold)))


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places."""
    percent = F.try_divide(as_column(count).cast("decimal(19,0)") * 100, total)
    return F.round(percent, 2).cast("decimal(5,2)")


def prices_differ(other: ColumnOrName) -> Column:
    """Return whether a row's prices differ from those in the struct ``other`` (null-safe)."""
    other = as_column(other)
    same_price = F.col("price").eqNullSafe(other["price"])
    return ~(same_price & F.col("sale_price").eqNullSafe(other["sale_price"]))


def gouge_type(
    price: ColumnOrName, sale_price: ColumnOrName, old_price: ColumnOrName
) -> Column:
    """Return the misleading sale type given the previous list price, or null if none applies."""
    price = as_column(price)
    sale_price = as_column(sale_price)
    old_price = as_column(old_price)
    return F.when(sale_price >= old_price, SALE_NOT_BELOW_OLD_PRICE).when(
        (price > old_price) & sale_price.isNotNull(), LIST_PRICE_RAISED
    )
