"""Extract product cards from stored listing pages and parse their text into typed prices."""

from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import markup
from pricelens.functions.markup import CardLayout, CardReader
from pricelens.functions.money import parse_amount
from pricelens.functions.text import normalize_whitespace
from pricelens.operators.skew import use_all_cores
from pricelens.operators.timeline import Timeline, previous_row, row_number
from pricelens.session import temporary_setting

# Pickle the HTML parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Card validation errors. Only the first that applies is reported.
MISSING_ELEMENT = "missing_element"
BAD_PRICE = "bad_price"
BAD_OFFER = "bad_offer"
CARD_ERRORS = (MISSING_ELEMENT, BAD_PRICE, BAD_OFFER)

DEFAULT_LAYOUT = CardLayout()

# Exceeds the number of cards a page can hold, given the 2 GB limit on a string value.
_POSITIONS_PER_PAGE = 100_000_000
# Keep batches small: parsed tags and cards use several times the memory of their HTML.
_HTML_BYTES_PER_BATCH = 1 << 20
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to the pages a Python worker will parse next.

    Compute cards inside this context. By default, a worker receives and holds up to 10,000 pages
    or 64 MB at once.
    """
    return temporary_setting(spark, _ARROW_BATCH_BYTES_SETTING, _HTML_BYTES_PER_BATCH)


def extract_cards(pages: DataFrame, layout: CardLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per product card with its text fields and link, as a browser would parse them.

    Cards missing a heading, link or price element are kept, with ``error`` set. Large tables are
    parsed in their input partitions, so their HTML is never shuffled.
    """
    card_fields = [
        pa.field("position", pa.int32()),
        *(
            pa.field(text, pa.string())
            for text in ("name", "link", "price_text", "offer_text")
        ),
        pa.field("is_complete", pa.bool_()),
    ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = chunk_bytes = 0
            for stop, page_bytes in enumerate(
                pc.binary_length(batch["html"]).to_pylist(), 1
            ):
                chunk_bytes += page_bytes
                if chunk_bytes >= _HTML_BYTES_PER_BATCH or stop == len(batch):
                    yield batch[start:stop]
                    start, chunk_bytes = stop, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            reader = CardReader(layout)
            page_indices = []
            cards = []
            for page_index, (html, url) in enumerate(
                zip(batch["html"], batch["url"], strict=True)
            ):
                for position, card in enumerate(
                    reader.read(html.as_py(), url.as_py()), 1
                ):
                    page_indices.append(page_index)
                    cards.append((position, *card))
            result = batch.drop_columns("html").take(pa.array(page_indices, pa.int64()))
            columns = pa.array(cards, pa.struct(card_fields)).flatten()
            for field, values in zip(card_fields, columns, strict=True):
                result = result.append_column(field, values)
            yield result

    return (
        use_all_cores(pages, "page_id")
        .filter(F.col("html").contains(layout.card))
        .select("page_id", "url", "observed_at", "html")
        .mapInArrow(
            parse_batches,
            "page_id bigint, url string, observed_at timestamp_ntz, position int, name string, "
            "link string, price_text string, offer_text string, is_complete boolean",
        )
        .select(
            "page_id",
            "position",
            "url",
            "observed_at",
            "name",
            "link",
            "price_text",
            "offer_text",
            F.when(~F.col("is_complete"), MISSING_ELEMENT).alias("error"),
        )
    )


def sequence_cards(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Assign each extracted card a distinct ``seq`` ordered by (observed_at, page_id, position).

    Only the page keys are sorted, since there are far more cards. Duplicate pages get the same
    sequence numbers, which identifies their cards as duplicates.
    """
    page_keys = pages.select("page_id", "observed_at", F.lit(0).alias("batch"))
    timeline = Timeline.of(page_keys, ["batch"], ["observed_at", "page_id"])
    page_numbers = timeline.compute(page_no=row_number()).rows.select(
        "page_id", "page_no"
    )
    seq = F.col("page_no") * _POSITIONS_PER_PAGE + F.col("position")
    return cards.join(page_numbers, "page_id").withColumn("seq", seq).drop("page_no")


def normalize_prices(cards: DataFrame) -> DataFrame:
    """Parse ``price`` from the first token of ``price_text``. Empty text is a valid null price."""
    first_token = F.substring_index(_extract_price_tokens("price_text"), " ", 1)
    parsed = cards.withColumn("price", parse_amount(first_token))
    return _flag_error(parsed, (first_token != "") & F.col("price").isNull(), BAD_PRICE)


def resolve_sale_price(cards: DataFrame) -> DataFrame:
    """Parse ``sale_price`` from ``offer_text``, ignoring any extra amounts in ``price_text``."""
    parsed = cards.withColumn(
        "sale_price", parse_amount(_extract_price_tokens("offer_text"))
    )
    return _flag_error(
        parsed,
        F.col("offer_text").isNotNull() & F.col("sale_price").isNull(),
        BAD_OFFER,
    )


def tag_category(cards: DataFrame) -> DataFrame:
    """Add ``category`` from the text after the last slash in the page URL."""
    return cards.withColumn("category", F.substring_index("url", "/", -1))


def normalize_cards(cards: DataFrame) -> DataFrame:
    """Add both prices, ``category`` and ``error``. Cards without an error are valid listings."""
    checked = _flag_error(
        cards, F.col("name").isNull() | F.col("price_text").isNull(), MISSING_ELEMENT
    )
    return tag_category(resolve_sale_price(normalize_prices(checked)))


def capture_quality(cards: DataFrame) -> DataFrame:
    """Compute quality metrics and a ``state`` for each page visit.

    A visit is "broken" if it has no valid cards, or "short" if it has fewer than half as many
    cards as the previous visit.
    """
    has_two_prices = _extract_price_tokens("price_text").contains(" ")
    visits = (
        normalize_cards(cards)
        .select(
            "url",
            "observed_at",
            "seq",
            "error",
            (has_two_prices & F.col("offer_text").isNotNull()).alias(
                "has_two_sale_prices"
            ),
        )
        .distinct()
        .groupBy("url", "observed_at")
        .agg(
            F.count("*").alias("card_count"),
            *(
                F.count_if(F.col("error") == error).alias(error)
                for error in CARD_ERRORS
            ),
            F.count_if("has_two_sale_prices").alias("two_sale_prices"),
        )
    )
    timeline = Timeline.of(
        visits, ["url"], ["observed_at"], cards.count(), may_hold_copies=False
    )
    state = (
        F.when(sum(map(F.col, CARD_ERRORS)) == F.col("card_count"), "broken")
        .when(2 * F.col("card_count") < F.col("previous_count"), "short")
        .otherwise("ok")
    )
    return (
        timeline.compute(before=previous_row("card_count"))
        .rows.select(
            *visits.columns, F.col("before.card_count").alias("previous_count")
        )
        .withColumn("state", state)
    )


def _extract_price_tokens(text: str) -> Column:
    """Return space-separated price tokens with dollar signs and thousands separators removed."""
    return normalize_whitespace(F.translate(text, "$,", ""))


def _flag_error(cards: DataFrame, condition: Column, error: str) -> DataFrame:
    """Set ``error`` where ``condition`` is true, preserving any error from an earlier step."""
    new_error = F.when(condition, error)
    return cards.withColumn(
        "error",
        F.coalesce("error", new_error) if "error" in cards.columns else new_error,
    )
