"""Generate small synthetic tables with a high density of edge cases.

Values are sampled from short lists, so ties and boundary values are common. Each table is skewed,
with a hot key in a third of its rows, and some rows are heavily duplicated. Malformed strings are
intentional.
"""

import datetime
import html
import json
import random

from tests.support.tables import parse_timestamp

HOT_NAME = "Mixed Case"
NAMES = [
    HOT_NAME,
    "",
    " ",
    "ab",
    "Café Noir 750ml",
    "Café Noir 750ml",
    "CAFÉ  NOIR 750ML ",
    "Café Noir 375ml",
    'Tom & Jo\'s <"Best"> &amp; 100%s',
    "Two\nLines \U0001f377",
    "Long " + "name " * 300,
    *(f"Plain Gin No {number}" for number in range(9)),
]
UNKNOWN_NAMES = ["Mixed Cas", "mixed  case", "Two Lines \U0001f378", "Unheard Of", "a"]
CATEGORIES = ["gin", "gin?page=2", "Gin", "rum", "", "?page=2"]
LINKS = [
    None,
    "",
    "?only=query",
    "/no/host",
    *(
        f"https://{shop}.example/p/{n}"
        for shop in ("one", "ONE", "two", "six")
        for n in range(40)
    ),
    "https://two.example/p/1?a=1&b='2'#top",
    "https://ten.example?next=https://one.example/",
]
LIST_PRICES = [
    None,
    "0.00",
    "-4.00",
    "0.88",
    "4.40",
    "4.40",
    "10.00",
    "10.00",
    "22.00",
    "40.00",
    "100",
]
SALE_PRICES = [None] * 8 + [
    "-5.00",
    "0.00",
    "3.30",
    "2.00",
    "9.50",
    "10.00",
    "29.40",
    "74.90",
]
PRICE_TEXTS = [
    *["$10.00", "$1,299.00", "$30.00 $25.00", "$30 $25", " $4.995\n", "$9.99 each"] * 3,
    *[
        None,
        "",
        "$",
        "12,99",
        "-$5.005",
        "+.5",
        "5.",
        ".",
        "1e3",
        "NaN",
        "１２",
        "1.2.3",
    ],
    *["From $9.99", "$9,999,999,999.994", "$9,999,999,999.995"],
]
OFFER_TEXTS = [None] * 8 + [
    "$7.50",
    " $3.30 ",
    "-$5.00",
    "$ 2",
    "",
    "2 for $15",
    "$1 $2",
]
BROKEN_BODIES = [
    None,
    "",
    "<html>Back soon</html>",
    '{"products": [{"id": 1, "quantity": 5}',
    '{"products": [{"id": 1, "quantity": 5}]} trailing',
    '{"products": []}{"products": []}',
    '{"products": []}, 7',
    '{"products": []}]',
    '[{"products": []}]',
    '{"products": null}',
    '{"products": "[]"}',
    '{"products": {"id": 1}}',
    '{"Products": []}',
    "{'products': []}",
]

_MICROSECOND = datetime.timedelta(microseconds=1)
# Falls in the daylight saving gap (02:00 to 03:00) in much of North America.
_DST_GAP_TIME = parse_timestamp("2024-03-10 02:30")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    return {
        "runs": [
            (run_id, rng.choice(["pi", "Pi", "ann "]), "") for run_id in (1, 2, 4, 5, 7)
        ],
        "products": [
            (
                product_id,
                name,
                rng.choice(CATEGORIES),
                rng.choice(LINKS),
                rng.randint(1, 8),
            )
            for product_id, name in enumerate([*NAMES, NAMES[4], NAMES[4], NAMES[-1]])
        ],
        "price_history": rng.with_copies(
            (
                rng.skewed(range(26)),
                *rng.prices(),
                seq % 9 + 1,
                rng.past_time(),
                seq // 9,
            )
            for seq in range(450)
        ),
        "watchlist": rng.with_copies(
            (rng.skewed([*NAMES, *UNKNOWN_NAMES, None]), rng.choice(LIST_PRICES))
            for _ in range(60)
        ),
        "listings": rng.with_copies(
            (
                rng.name(),
                rng.choice(CATEGORIES),
                rng.link(),
                *rng.prices(),
                rng.recent_time(),
                seq,
            )
            for seq in range(300)
        ),
        "cards": rng.with_copies(
            (rng.url(), rng.recent_time(), seq, *rng.card()) for seq in range(300)
        ),
        "listing_pages": [
            (page_id, rng.url(), rng.page(), rng.recent_time()) for page_id in range(40)
        ],
        "feed_responses": rng.with_copies(
            rng.response(request_id) for request_id in range(250)
        ),
        "product_items": rng.with_copies(
            (rng.skewed(range(28)), rng.choice([1, 2, 3, 4, 9, None]))
            for _ in range(30)
        ),
    }


class _RandomDataGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows) -> list[tuple]:
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 10) + [self.choice(rows)] * (
            len(rows) // 5
        )
        return self.sample(rows, len(rows))

    def name(self) -> str:
        return self.skewed(NAMES[:-2] + UNKNOWN_NAMES)

    def link(self) -> str | None:
        return self.choice(LINKS) if self.random() < 0.3 else None

    def url(self) -> str:
        return "https://one.example/collections/" + self.skewed(CATEGORIES)

    def prices(self) -> tuple:
        if self.random() < 0.3:
            return "10.00", None
        return self.choice(LIST_PRICES), self.choice(SALE_PRICES)

    def past_time(self) -> datetime.datetime:
        if self.random() < 0.02:
            return _DST_GAP_TIME
        days = self.choice([0, 1, 2, 6, 7, 13, 14, 15, 30, 31, 37, 44, 45, 60, 74, 90])
        return (
            parse_timestamp("2024-12-22")
            - datetime.timedelta(days)
            - self.choice([0, 0, 1]) * _MICROSECOND
        )

    def recent_time(self) -> datetime.datetime:
        offset = datetime.timedelta(
            self.choice([-14, -1, 0, 0, 1, 2, 3, 9, 10]),
            minutes=self.choice([0, 0, 15, 30, 45, 600]),
        )
        return (
            parse_timestamp("2024-12-22")
            + offset
            + self.choice([0, 0, 1]) * _MICROSECOND
        )

    def card(self) -> tuple:
        name = None if self.random() < 0.05 else self.name()
        return (
            name,
            self.choice(LINKS),
            self.choice(PRICE_TEXTS),
            self.choice(OFFER_TEXTS),
        )

    def page(self) -> str | None:
        templates = (
            '<H3 CLASS="card__heading h5">{}</H3>',
            "<a class=full-unstyled-link href='{}'></a>",
            '<div class="card__product-price"><s>{}</s><br></div>',
            '<span class="card__product-price-offer">{}</span>',
        )
        cards = [
            '<li><div class="card__information">'
            + "".join(
                template.format(html.escape(text))
                for template, text in zip(templates, self.card())
                if text is not None
            )
            + "</div></li>"
            for _ in range(self.randint(0, 12))
        ]
        return "".join(cards) or None

    def response(self, request_id: int) -> tuple:
        items = [self.item() for _ in range(self.randint(0, 5))]
        body = f'{{"products": [{", ".join(items)}]}}'
        return (
            request_id,
            self.choices([1, 1, 2, 3, 4, 5, None], k=self.randint(0, 7)),
            self.choice([200] * 5 + [429, 503]),
            self.choice(BROKEN_BODIES) if self.random() < 0.2 else body,
            self.skewed([7, 8, 9]),
            self.recent_time(),
        )

    def item(self) -> str:
        if self.random() < 0.1:
            return self.choice(
                ["null", "7", '[{"id": 1}]', "{}", json.dumps('{"id": 1}')]
            )
        fields = {
            "id": self.skewed([1, 2, 3, "4", 6, None, 2.5, True, 2**70]),
            "title": (
                self.name() if self.random() < 0.9 else self.choice([None, 12, True])
            ),
            "offer": self.choice(
                [None, "Save 10%", 1.5, {"kind": "cut", "amount": 2}, [1, "a"]]
            ),
            "price": self.choice(
                [10, 10.0, "4.40", 4.395, 22, -1, None, "free", 1e15, [10]]
            ),
            "quantity": self.choice([0, 0, -1, 3, 5, "2", None, "plenty", 1.5]),
            "ID": 9,
        }
        return json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.95}
        )
