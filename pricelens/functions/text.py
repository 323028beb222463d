"""Normalize names and URLs, and format values for messages."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName, as_column

MISSING_LABEL = "n/a"

# HTML special characters and their entities. The ampersand must be first to avoid double escaping.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalize_name(name: ColumnOrName) -> Column:
    """Convert a name to Unicode NFC, lowercase it and normalize its whitespace."""
    return normalize_whitespace(F.lower(_normalize_unicode(name, "NFC")))


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name, also stripping accents and replacing "ß" with "ss"."""
    unaccented = F.regexp_replace(
        _normalize_unicode(name, "NFD"), r"[\u0300-\u036F]", ""
    )
    return normalize_whitespace(F.replace(F.lower(unaccented), F.lit("ß"), F.lit("ss")))


def _normalize_unicode(text: ColumnOrName, form: str) -> Column:
    """Normalize Unicode in a UDF, as Spark has no built-in for it. ASCII strings are skipped."""

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
        non_ascii_texts = texts.filter(is_non_ascii).to_pylist()
        normalized = pa.array(
            [unicodedata.normalize(form, value) for value in non_ascii_texts],
            texts.type,
        )
        return pc.replace_with_mask(texts, is_non_ascii, normalized)

    return normalize(text)


def normalize_category(category: ColumnOrName = "category") -> Column:
    """Strip the query string that paginated URLs add to a category, as in ``gin?page=2``."""
    return F.substring_index(category, "?", 1)


def normalize_link(link: ColumnOrName = "link") -> Column:
    """Strip a link's query string and fragment. Return null if the result is empty."""
    return F.nullif(
        F.substring_index(F.substring_index(link, "?", 1), "#", 1), F.lit("")
    )


def extract_host(link: ColumnOrName = "link") -> Column:
    """Extract the lowercase host, or an empty string if the link is null or has no host."""
    return F.lower(F.regexp_extract(F.coalesce(link, F.lit("")), "://([^/?#]*)", 1))


def escape_html(text: ColumnOrName) -> Column:
    """Escape scraped text for an HTML element or quoted attribute. Null becomes an empty string."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity in _HTML_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as currency, such as ``$1299.00`` or ``$-5.00``."""
    return F.coalesce(
        F.concat(F.lit("$"), as_column(amount).cast("string")), F.lit(MISSING_LABEL)
    )


def format_percent(value: ColumnOrName) -> Column:
    """Format a whole percentage, such as ``27%``."""
    return F.coalesce(
        F.concat(as_column(value).cast("string"), F.lit("%")), F.lit(MISSING_LABEL)
    )
