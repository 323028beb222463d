"""Tests for product card extraction and price parsing. All HTML is synthetic."""

from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricelens.functions.markup import CardLayout, CardReader
from pricelens.operators import cards
from pricelens.plans import captures
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.page_tree import expected_cards
from tests.support.tables import create_df

URL = "https://shop.example/collections/tools"
OPEN_CARD = '<div class="card__information">'


def read(page: str) -> list[tuple]:
    return CardReader(CardLayout()).read(page, URL)


def names(page: str) -> list[str | None]:
    return [card[0] for card in read(page)]


def test_parses_card_with_offer_before_price():
    page = """<div class="card__information wide">
      <h3 class="card__heading">
        <a class="full-unstyled-link" href="/products/1">Nut &amp; Bolt</a>
      </h3>
      <span class="card__product-price-offer">$22.00</span><br>
      <div class="card__product-price"><s>$30.00</s></div>
    </div>"""
    assert read(page) == [
        ("Nut & Bolt", "https://shop.example/products/1", "$30.00", "$22.00", True)
    ]


@pytest.mark.parametrize(
    ("inside", "name"),
    [
        ("<H3 CLASS=card__heading>A</H3>", "A"),
        ("<h3 title='a > b' class='x\tcard__heading'>A</h3>", "A"),
        ('<h3 class="CARD__HEADING">A</h3><h3 class="card__heading-big">B</h3>', None),
        ('<h3 data-class="card__heading" title="class=card__heading">A</h3>', None),
        ('<h3 class="other" class="card__heading">A</h3>', None),
        ('<h3 class="card__heading"></h3><h3 class="card__heading">B</h3>', ""),
        ('<img class="card__heading">B', ""),
        (
            '<b class="card__heading"> A&nbsp;\n B<br/>C<p>D</p>E<i>F</i></b>',
            "A B C D EF",
        ),
        ('<b class="card__heading">A<!-- </b> -->B<!-->C</b>', "ABC"),
        (
            '<b class="card__heading">A<script>"</b>"</script>B<STYLE>p{}</STYLE>C</b>',
            "ABC",
        ),
        (
            '<b class="card__heading">1 < 2 &lt;i&gt; &amp;amp; &#127863;</b>',
            "1 < 2 <i> &amp; \U0001f377",
        ),
        ('<b class="card__heading">A</span>B</b>C', "AB"),
        ('<i><b class="card__heading">A</i>B', "A"),
    ],
)
def test_extracts_heading_text(inside, name):
    assert names(f"{OPEN_CARD}{inside}</div>") == [name]


@pytest.mark.parametrize(
    "ending", ["", "<a href='x", "</b", "<!-- <i>", "<script>var a"]
)
def test_handles_truncated_html(ending):
    assert names(f'{OPEN_CARD}<b class="card__heading">A{ending}') == ["A"]


def test_ignores_scripts_comments_and_partial_class_matches():
    page = f"<script>'{OPEN_CARD}'</script><!-- {OPEN_CARD} --><li class='card__information-box'>"
    assert read(page) == []


def test_fields_are_scoped_to_all_enclosing_cards():
    heading = '<b class="card__heading">{}</b>'.format
    page = f"{heading('out')}{OPEN_CARD}{OPEN_CARD}{heading('in')}</div></div>{OPEN_CARD}</div>"
    assert names(page + heading("after")) == ["in", "in", None]


@pytest.mark.parametrize(
    ("attribute", "link"),
    [
        ("", None),
        ('href=""', URL),
        ("href=../p/1", "https://shop.example/p/1"),
        ("HREF=' //other.example/p '", "https://other.example/p"),
        ('href="/p?a=1&amp;b=2&copy=3"', "https://shop.example/p?a=1&b=2&copy=3"),
        ('href="https://[broken/p"', "https://[broken/p"),
    ],
)
def test_resolves_links_against_page_url(attribute, link):
    assert read(f'{OPEN_CARD}<a class="full-unstyled-link" {attribute}>')[0][1] == link


@given(
    st.lists(
        st.sampled_from(
            [OPEN_CARD, "</div>", "<br class=card__information>", *"<>/=\"'!-a "]
        )
    )
)
def test_reader_handles_arbitrary_markup(fragments):
    page = "".join(fragments)
    assert len(read(page)) <= page.count("card__information")


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_extraction_matches_reference_parser(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(captures.extract_cards(spark, data_dir)) == sort_rows(
        expected_cards(data_dir)
    )


def test_extracts_cards_with_custom_css_classes(spark):
    page = '<li class="tile"><a class="title" href="/p">Gin</a><b class="cost">$5</b>'
    pages_df = create_df(spark, "listing_pages", [(1, URL, page, "2024-01-01")])
    cards_df = cards.extract_cards(
        pages_df, CardLayout("tile", "title", "title", "cost", "now")
    )
    assert collect_sorted_rows(cards_df, "name", "link", "price_text", "error") == [
        ("Gin", "https://shop.example/p", "$5", None)
    ]


def test_parses_large_page_batch_in_chunks(spark, monkeypatch):
    class CountingReader(CardReader):
        """Reader that replaces each card's offer with the total length of HTML read so far."""

        seen = 0

        def read(self, page: str, url: str) -> list[tuple]:
            self.seen += len(page)
            return [
                (*card[:3], str(self.seen), card[4]) for card in super().read(page, url)
            ]

    monkeypatch.setattr(cards, "CardReader", CountingReader)
    monkeypatch.setattr(cards, "use_all_cores", lambda df, _: df.coalesce(1))
    page = f'<!--{"x" * 100_000}-->{OPEN_CARD}<p class="card__heading">'
    rows = [
        (page_id, URL, f"{page}Gin {page_id}", "2024-01-01") for page_id in range(60)
    ]
    actual = cards.extract_cards(create_df(spark, "listing_pages", rows)).collect()
    assert [(card.page_id, card.position, card.name) for card in actual] == [
        (page_id, 1, f"Gin {page_id}") for page_id in range(60)
    ]
    assert max(int(card.offer_text) for card in actual) < 1_500_000


def test_parses_price_and_offer_text(spark):
    cases = [
        ("$19.99", None, "19.99", None, None),
        ("$1,299.00", "$1,099.50", "1299.00", "1099.50", None),
        ("$30.00 $25.00", None, "30.00", None, None),
        ("$30.00\xa0$25.00", " $22.00\xa0", "30.00", "22.00", None),
        ("$9.99 each", "-$5", "9.99", "-5.00", None),
        ("$4.995", None, "5.00", None, None),
        ("", None, None, None, None),
        ("", "$5.00", None, "5.00", None),
        ("From $9.99", "2 for $15", None, None, "bad_price"),
        ("1e3", "$5", None, "5.00", "bad_price"),
        ("$10,000,000,000", None, None, None, "bad_price"),
        ("$9.99", "2 for $15", "9.99", None, "bad_offer"),
        ("$9.99", "", "9.99", None, "bad_offer"),
        (None, "$5", None, "5.00", "missing_element"),
    ]
    rows = [
        (URL, "2024-01-01", seq, "Gin", None, *case[:2])
        for seq, case in enumerate(cases)
    ]
    normalized_df = cards.normalize_cards(create_df(spark, "cards", rows))
    assert collect_sorted_rows(
        normalized_df, "seq", "category", "price", "sale_price", "error"
    ) == [
        (seq, "tools", price and Decimal(price), sale and Decimal(sale), error)
        for seq, (_, _, price, sale, error) in enumerate(cases)
    ]
