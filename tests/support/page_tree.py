"""Slow reference implementation of card extraction that builds a DOM tree with ``html.parser``."""

from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa

from tests.support.tables import create_arrow_table, run_reference_sql, read_rows

_WHITESPACE_TAGS = {"br", "div", "p", "li", "h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class _Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find_all(self, class_name: str) -> list["_Node"]:
        matches = []
        for child in self.children:
            if isinstance(child, _Node):
                matches += [child] * (
                    class_name in (child.attributes.get("class") or "").split()
                )
                matches += child.find_all(class_name)
        return matches

    def text(self) -> str:
        inner = "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )
        return f" {inner} " if self.tag in _WHITESPACE_TAGS else inner


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [_Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def expected_cards(data_dir: str) -> list[tuple]:
    """Return the expected rows of ``extract_cards`` in ingestion order."""
    rows = []
    pages = sorted(
        read_rows(data_dir, "listing_pages"),
        key=lambda p: (p["observed_at"], p["page_id"]),
    )
    for page in pages:
        builder = _TreeBuilder()
        builder.feed(page["html"] or "")
        builder.close()
        for position, card in enumerate(
            builder.path[0].find_all("card__information"), 1
        ):
            name, price, offer = (
                next(
                    (
                        " ".join(node.text().split())
                        for node in card.find_all(f"card__{suffix}")
                    ),
                    None,
                )
                for suffix in ("heading", "product-price", "product-price-offer")
            )
            anchors = card.find_all("full-unstyled-link")
            href = anchors[0].attributes.get("href") if anchors else None
            link = None if href is None else urljoin(page["url"], href)
            error = (
                "missing_element"
                if name is None or price is None or not anchors
                else None
            )
            metadata = (page["page_id"], position, page["url"], page["observed_at"])
            rows.append((*metadata, name, link, price, offer, error))
    return rows


def expected_listings(data_dir: str) -> tuple[pa.Table, list[str | None]]:
    """Return the valid cards as listings, plus each card's error. ``seq`` is the card's index."""
    cards = expected_cards(data_dir)
    raw_cards = create_arrow_table(
        "cards", ((*card[2:4], seq, *card[4:8]) for seq, card in enumerate(cards))
    )
    normalized = run_reference_sql(
        data_dir, "normalize_cards", cards=raw_cards
    ).sort_by("seq")
    errors = [
        card[-1] or error for card, error in zip(cards, normalized["error"].to_pylist())
    ]
    is_valid = pa.array([error is None for error in errors], pa.bool_())
    return normalized.filter(is_valid).drop_columns("error"), errors
