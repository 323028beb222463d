"""Tests for the card reader on synthetic, deliberately malformed HTML."""

import time

from pricelens.functions.markup import CardLayout, CardReader


def card(inner_html: str) -> str:
    return f'<div class="card__information">{inner_html}</div>'


def test_unmatched_end_tags_do_not_slow_parsing():
    def measure_parse_time(end_tag: str) -> float:
        page = card("<b>" * 40_000 + end_tag * 40_000 + '<p class="card__heading">Gin')
        start_time = time.process_time()
        assert (
            CardReader(CardLayout()).read(page, "https://one.example/")[0][0] == "Gin"
        )
        return time.process_time() - start_time

    assert measure_parse_time("</i>") < 10 * measure_parse_time("</b>")


def test_numeric_entity_in_link_is_decoded_without_semicolon():
    page = card(
        '<a class="full-unstyled-link" href="/p?a=1&#38b=2&#x26;c=3&copy=4"></a>'
    )
    (parsed_card,) = CardReader(CardLayout()).read(page, "https://one.example/")
    assert parsed_card[1] == "https://one.example/p?a=1&b=2&c=3&copy=4"
