"""Render the digest and the watchlist alert as DataFrames of ready-to-send HTML messages."""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import (
    LIST_PRICE_RAISED,
    SALE_NOT_BELOW_OLD_PRICE,
    effective_price,
    exact_discount,
)
from pricelens.functions.text import escape_html, format_money, format_percent
from pricelens.operators.indicators import METRICS, band
from pricelens.operators.timeline import number_rows

# A body is a single value, which Spark limits to 2 GB. Leave room for copies made during assembly.
MAX_BODY_BYTES = 1 << 30
# Lines are sorted and concatenated in parallel, in chunks of this size, before message assembly.
_LINES_PER_CHUNK = 5_000

# Digest sections in display order. All but the KPIs are lists with a title and a count column.
KPI, WATCHLIST, DEAL, CHANGE = SECTIONS = ("kpi", "watchlist", "deal", "change")
_LIST_TITLES = {WATCHLIST: "Watchlist", DEAL: "Top deals", CHANGE: "Price changes"}
_LIST_COUNT_COLUMNS = {
    WATCHLIST: "watch_items",
    DEAL: "deal_items",
    CHANGE: "change_items",
}
_METRIC_TITLES = {
    "percent_discounted": "On sale",
    "average_discount": "Average discount",
}

# Templates for message lines and subjects.
_PRODUCT_TEMPLATE = '<a href="%s">%s</a> (%s)<br>'
_BELOW_TARGET_TEMPLATE = "The price is below the price point of %s: It is now <b>%s</b>"
_ON_SALE_TEMPLATE = "<s>%s</s> <b>%s %s</b> off!"
_CHANGE_TEMPLATE = "Currently %s Previously %s"
_WARNINGS = {
    SALE_NOT_BELOW_OLD_PRICE: '<b style="color:red"> (Sale not better than previous price!) </b>',
    LIST_PRICE_RAISED: '<b style="color:red"> (Bumped price above previous price) </b>',
}
_DIGEST_SUBJECT = "Price update"
_ALERT_SUBJECT = "Watchlist Hit"
_DEV_SUBJECT_SUFFIX = " (DEV)"


class MessageTooLong(ValueError):
    """Raised when a message body is too large for a single Spark value."""


def watchlist_lines(hits: DataFrame) -> DataFrame:
    """Add an HTML ``line`` to each row of ``watchlist_hits``."""
    alert_html = F.format_string(
        _BELOW_TARGET_TEMPLATE, format_money("price_point"), format_money("price")
    )
    return hits.withColumn("line", F.concat(_product_html(), alert_html))


def deal_lines(deals: DataFrame) -> DataFrame:
    """Add an HTML ``line`` to each deal, and a ``rank`` that sorts the largest discount first."""
    line = F.concat(_product_html(), _prices_html())
    return deals.withColumns({"line": line, "rank": -exact_discount()})


def change_lines(changes: DataFrame) -> DataFrame:
    """Add an HTML ``line`` to each flagged price change, with a warning on misleading sales."""
    change_html = F.format_string(
        _CHANGE_TEMPLATE, _prices_html("c_"), _prices_html("p_")
    )
    warnings = (
        F.when(F.col("gouge_type") == kind, text) for kind, text in _WARNINGS.items()
    )
    return changes.withColumn(
        "line", F.concat_ws("", _product_html(), change_html, *warnings)
    )


def digest_entries(
    hits: DataFrame, deals: DataFrame, changes: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Union all digest sections, one row per entry, numbered by ``entry_no`` in display order."""
    sections = {
        KPI: kpis.select(
            F.col("metric").alias("name"), F.col("value").alias("percent")
        ),
        WATCHLIST: _select_line_columns(
            watchlist_lines(hits), F.col("price"), F.col("price_point")
        ),
        DEAL: _select_line_columns(
            deal_lines(deals),
            F.col("sale_price"),
            F.col("price"),
            F.col("discount").alias("percent"),
            F.col("rank"),
        ),
        CHANGE: _select_line_columns(
            change_lines(changes),
            effective_price("c_price", "c_sale_price"),
            effective_price("p_price", "p_sale_price"),
            F.col("c_discount").alias("percent"),
            F.col("gouge_type"),
        ),
    }
    tagged = (
        sections[name].withColumns({"section": F.lit(name), "section_no": F.lit(index)})
        for index, name in enumerate(SECTIONS)
    )
    entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    return number_rows(
        entries, ["section_no", "rank", "product_id", "line"], "entry_no"
    ).select(
        "entry_no",
        "section",
        "product_id",
        "name",
        "amount",
        "compared_to",
        "percent",
        "gouge_type",
        "line",
    )


def check_lengths(entries: DataFrame, lines_per_message: int | None = None) -> None:
    """Fail fast with ``MessageTooLong`` before a task tries to assemble an oversized body."""
    sizes = entries.groupBy(_part_number(lines_per_message).alias("part"))
    sizes = sizes.agg(F.sum(F.octet_length(_list_item())).alias("size"))
    if oversized := sizes.filter(F.col("size") > MAX_BODY_BYTES).first():
        raise MessageTooLong(
            f"A message of {oversized.size:,} bytes is too long for one value. "
            "Split it with lines_per_message, as digest_parts does"
        )


def digest(
    entries: DataFrame,
    clock: datetime.datetime,
    dev: bool = False,
    lines_per_message: int | None = None,
) -> DataFrame:
    """Render ``digest_entries`` as one message, even if all list sections are empty.

    If ``lines_per_message`` is set, the message is split into rows numbered by ``part``, with the
    KPIs at the top of the first. Call ``check_lengths`` beforehand to validate the body sizes.
    """
    is_kpi = F.col("section") == KPI
    kpi_exprs = (
        F.max(F.when(is_kpi & (F.col("name") == metric), F.col("percent"))).alias(
            metric
        )
        for metric in METRICS
    )
    agg_exprs = [F.max(metric).alias(metric) for metric in METRICS]
    for section, count_col in _LIST_COUNT_COLUMNS.items():
        in_section = F.col("section") == section
        agg_exprs.append(
            _concat_in_order(F.when(in_section, F.col("html"))).alias(section)
        )
        agg_exprs.append(
            F.sum(F.when(in_section, F.col("lines")).otherwise(0)).alias(count_col)
        )
    parts = (
        _build_html_chunks(entries, lines_per_message, *kpi_exprs)
        .groupBy("part")
        .agg(*agg_exprs)
    )
    html_lists = (
        F.when(
            F.col(name) != "",
            F.concat(F.lit(f"<h2>{title}</h2><ul>"), name, F.lit("</ul>")),
        )
        for name, title in _LIST_TITLES.items()
    )
    body = F.concat_ws(
        "\n",
        F.lit(f"<html><body>\n<h1>{_DIGEST_SUBJECT}</h1>\n<p>{clock.ctime()}</p>"),
        *(F.when(F.col("part") == 1, _indicator_html(metric)) for metric in METRICS),
        *html_lists,
        F.lit("</body></html>"),
    )
    subject = _subject(_DIGEST_SUBJECT, _DEV_SUBJECT_SUFFIX if dev else "")
    return parts.select(
        "part",
        subject,
        body.alias("body_html"),
        *METRICS,
        *_LIST_COUNT_COLUMNS.values(),
    )


def alert_entries(lines: DataFrame) -> DataFrame:
    """Convert ``watchlist_lines`` to entries, numbered as they would be in a digest."""
    numbered = number_rows(
        lines.select("product_id", "line"), ["product_id", "line"], "entry_no"
    )
    offset_entry_no = F.col("entry_no") + len(METRICS)
    return numbered.withColumns(
        {"entry_no": offset_entry_no, "section": F.lit(WATCHLIST)}
    )


def watchlist_alert(
    entries: DataFrame, dev: bool = False, lines_per_message: int | None = None
) -> DataFrame:
    """Render watchlist entries as bare list items, split as in ``digest``; no rows if empty."""
    subject = _subject(_ALERT_SUBJECT, _DEV_SUBJECT_SUFFIX if dev else "!")
    return (
        _build_html_chunks(entries, lines_per_message)
        .groupBy("part")
        .agg(
            _concat_in_order(F.col("html")).alias("body_html"),
            F.sum("lines").alias("hits"),
        )
        .select("part", subject, "body_html", "hits")
    )


def _product_html() -> Column:
    return F.format_string(
        _PRODUCT_TEMPLATE, escape_html("link"), escape_html("name"), "product_id"
    )


def _prices_html(prefix: str = "") -> Column:
    price = format_money(f"{prefix}price")
    sale_price = format_money(f"{prefix}sale_price")
    sale_html = F.format_string(
        _ON_SALE_TEMPLATE, price, sale_price, format_percent(f"{prefix}discount")
    )
    return F.when(F.col(f"{prefix}sale_price").isNull(), price).otherwise(sale_html)


def _indicator_html(metric: str) -> Column:
    colour = F.coalesce(band(F.col(metric)), F.lit("gray"))
    template = f'<p>{_METRIC_TITLES[metric]}: <b style="color:%s">%s</b></p>'
    return F.format_string(template, colour, format_percent(metric))


def _select_line_columns(
    lines: DataFrame, amount: Column, compared_to: Column, *extra_cols: Column
) -> DataFrame:
    return lines.select(
        "product_id",
        "name",
        "line",
        amount.alias("amount"),
        compared_to.alias("compared_to"),
        *extra_cols,
    )


def _line_no() -> Column:
    """Return an entry's 1-based position among the list items. KPI entries map to line 1."""
    return F.greatest(F.col("entry_no") - len(METRICS), F.lit(1))


def _part_number(lines_per_message: int | None) -> Column:
    return (
        F.ceil(_line_no() / lines_per_message)
        if lines_per_message
        else F.lit(1).cast("bigint")
    )


def _list_item() -> Column:
    return F.concat(F.lit("<li>"), "line", F.lit("</li>"))


def _build_html_chunks(
    entries: DataFrame, lines_per_message: int | None, *extra_aggs: Column
) -> DataFrame:
    """Concatenate consecutive list items into ``html`` chunks per ``part`` and ``section``."""
    entries = entries.withColumn("part", _part_number(lines_per_message))
    return entries.groupBy(
        "part", "section", F.ceil(_line_no() / _LINES_PER_CHUNK)
    ).agg(
        F.min("entry_no").alias("entry_no"),
        _concat_in_order(_list_item()).alias("html"),
        F.count("*").alias("lines"),
        *extra_aggs,
    )


def _concat_in_order(text: Column) -> Column:
    """Concatenate a group's strings in ``entry_no`` order, skipping nulls."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("entry_no", text.alias("text")))
    )
    return F.array_join(sorted_entries["text"], "")


def _subject(title: str, suffix: str) -> Column:
    part_label = F.when(F.col("part") > 1, F.format_string(", part %s", "part"))
    return F.concat_ws("", F.lit(title), part_label, F.lit(suffix)).alias("subject")
