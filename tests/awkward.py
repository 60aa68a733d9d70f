"""Small tables full of awkward rows: ties, repeats, nulls, broken markup and broken JSON.

Everything here is made up and deliberately corrupted for the tests.
"""

import json
import random

from tests.samples import BASE_URL, at, make_candidate, detail, item, response

STATES = [
    ("AL", 1, "Alabama"),
    ("AK", 2, "Alaska"),
    ("TX", 3, "Texas"),
    ("T2", 4, "Texas"),
]
SITES = [
    (1, BASE_URL),
    (2, "https://b.example"),
    (3, BASE_URL),
    (4, 'https://c.example/"a|b '),
]
CODES = ["AL", "AL", "AK", "TX", "T2", "ZZ", "01", "a b/c+%", ""]
PATHS = [f"/story/{number}" for number in range(25)]
ADDRESSES = [
    *(
        f"{n} {road}, {t}, AL"
        for n in (1, 12)
        for road in ("Main St", "Oak Rd")
        for t in "EF"
    ),
    *(
        "1 main st. E AL",
        "1 Mian St, E, AL",
        "12 Öak Rd, E, AL",
        "12 ÖAK RD, E, AL",
        "1 Oak Rd",
    ),
    *(
        "E, AL",
        "É, AL",
        " E , AL",
        "x",
        "xy",
        " ",
        "",
        "--",
        "\t",
        "A|B",
        "3 Elm St, F, AL",
    ),
]
PLACE_NAMES = ["Giant Egg Museum", "GIANT EGG", "The Giant Egg", ""]
TYPES = ["park", "Zoo", "é", "a", "b", "c", "", None]
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (None, 1.0),
    (float("nan"), 1.0),
    (91.0, 0.0),
    (-90.0, 180.0),
    (0.0, 5.0),
]
TEXT_FRAGMENTS = [
    *(
        "Egg",
        "Café",
        "Cafe\u0301",
        "🦖",
        " ",
        "  ",
        "\t",
        "\r",
        "\u00a0",
        "\u2028",
        "\\",
        "#",
        ",",
    ),
    *(
        '"',
        '""',
        "|",
        "::",
        ":",
        "a>:",
        "'",
        "&amp;",
        "<em>",
        "</a>",
        ">",
        "<",
        "$1",
        "\n",
    ),
]
HTML_FRAGMENTS = [
    *(
        "<h1>",
        "</h1>",
        "<h1>",
        "</h1",
        "Address:",
        "</a></dd><dt>",
        "<dt>",
        "</dt><dd>",
        "</dd>",
    ),
    *(
        "<li><span> <a href=",
        "<LI><span><a\thref=",
        "<li><a href=",
        "<strong>",
        ":</strong>",
    ),
    *('<a href="', '<a href="/story/3">', '">', "\n", "\r\n"),
]


def generate_edge_case_tables(seed):
    pick = random.Random(seed)

    def text(pieces=TEXT_FRAGMENTS, most=5):
        return "".join(pick.choices(pieces, k=pick.randint(0, most)))

    def maybe(value):
        return None if pick.random() < 0.1 else value

    def moment():
        day = pick.choice([0, 30, 31, 119, 120, 121, 150])
        return at(
            day,
            minutes=pick.choice([0, 0, 30, 60, 91]),
            microseconds=pick.choice([0, 0, 1]),
        )

    def url():
        return pick.choice(SITES)[1] + pick.choice(PATHS)

    def lines(make):
        numbers = [-3, *range(1, 30), 16_383, 16_384, 40_000, 2**40]
        keys = {
            (pick.randint(1, 5), pick.choice(CODES), pick.choice(numbers))
            for _ in range(500)
        }
        return [(*key, *make()) for key in sorted(keys)]

    def listing_page():
        rows = (
            pick.choice([item(pick.choice(PATHS), text()), text(HTML_FRAGMENTS, 8)])
            for _ in range(14)
        )
        return pick.choice(["\n", "\r\n"]).join(rows)

    def detail_page():
        page = detail(pick.choice(["Egg", text()]), pick.choice(ADDRESSES))
        links = f'<a href="{pick.choice(PATHS)}">next</a>'
        cut_off = page[: pick.randint(0, 90)]
        return pick.choice(
            [page, page + links, cut_off, text(HTML_FRAGMENTS + TEXT_FRAGMENTS, 30)]
        )

    def answer():
        def one():
            return make_candidate(
                pick.choice([32.5, 32.501, 33, -10.25]),
                pick.choice([-86.25, -86.3, 179.9]),
                pick.choice([[], ["C1"], ["C1", "C2"], ["C2", None]]),
                pick.choice([[], ["Alabama"], ["Alabama"], ["Texas"]]),
                omit=pick.choice([None] * 12 + list(make_candidate())),
                suffix=pick.choice(["", "_x"]),
                locality=pick.choice("EF"),
                postal_code="00501",
            ) | pick.choice(
                [{}, {}, {}, {"types": []}, {"types": [None, "it's"]}, {"types": None}]
            )

        good = response(*(one() for _ in range(pick.randint(1, 3))))
        bad = [
            "[]",
            "",
            "[1]",
            good[:-9],
            good + "x",
            json.dumps(one()),
            response(None, one()),
        ]
        return pick.choice(
            [good] * 18 + bad + [response(one(), 7, one()), "<html>", None, None]
        )

    def point():
        lat, lng = pick.choice(
            [(32.5, -86.25), (52.0, 179.995), (89.995, 0.0), (32.6, -86.2)]
        )
        spread = pick.choice([0, 0.004, 0.02])
        near = (
            lat - abs(pick.gauss(0, spread)),
            (lng + pick.gauss(0, spread) + 180) % 360 - 180,
        )
        return pick.choice(EDGE_CASE_POINTS) if pick.random() < 0.1 else near

    listings = [
        f"{base}/location/{code}/all"
        for _, base in SITES
        for code in ("al", "ak", "zz")
    ]
    fetches = [
        *((pick.choice(listings), maybe(listing_page())) for _ in range(70)),
        *((url(), maybe(detail_page())) for _ in range(300)),
    ]
    statuses = [200] * 8 + [301, 302, 404, 410, 500, None]
    crawl = [
        (u, moment(), pick.choice(statuses), maybe(url()), html) for u, html in fetches
    ]
    crawl += [(f"hop{n}", at(), 301, f"hop{n + 1}", None) for n in range(23)]
    crawl = [(number, pick.randint(1, 5), *fetch) for number, fetch in enumerate(crawl)]
    asked = pick.sample(ADDRESSES, 16)
    lookups = [(number, pick.choice(asked), moment(), answer()) for number in range(90)]
    lookups.append((90, "never answered", at(), None))

    def entry():
        return pick.choice(
            [
                f'Elm <a href="{pick.choice(PATHS)}">Egg',
                text(HTML_FRAGMENTS + TEXT_FRAGMENTS),
            ]
        )

    def line():
        return pick.choice(
            [text(most=14), f'"{url()}"|"{text()}"|"{pick.choice(ADDRESSES)}"']
        )

    def link():
        return maybe(pick.choice([url(), url(), url(), "", " "]))

    def published(place_id):
        return (
            place_id,
            pick.randint(1, 5),
            pick.choice(CODES),
            maybe(pick.choice(PLACE_NAMES) + text(most=2)),
            maybe(text()),
            *point(),
            maybe(pick.choices(TYPES, k=pick.randint(0, 3))),
            pick.choice([None, "C1", "C2", ""]),
            maybe(pick.choice(["Alabama", "Texas", "texas", ""])),
            pick.choice([link(), f"own{place_id}", f"own{place_id}"]),
            moment(),
        )

    def milepost(number):
        mile = pick.choice([*map(str, range(12)), "007", "9" * 19, "٣", "5\n", ""])
        route = f"{pick.choice(['Hwy 7', 'hwy 7', 'É', '', 'Ten mile 1'])} mile {mile}"
        states = pick.choice([[], ["Alabama"], ["Alabama"], [""]])
        found = make_candidate(
            *point(), states=states, route=route, locality=maybe(pick.choice("EF"))
        )
        return (
            number,
            f"post {number % 500}",
            moment(),
            response(found).replace("NaN", "null"),
        )

    return {
        "state_codes": STATES,
        "guide_sites": SITES,
        "crawl_pages": crawl + pick.sample(crawl, 60),
        "geocode_responses": lookups + pick.sample(lookups, 20),
        "pages": [
            (n, link(), maybe(text(HTML_FRAGMENTS + TEXT_FRAGMENTS, 40)))
            for n in range(80)
        ],
        "saved_listings": lines(lambda: [entry()])[:300],
        "detail_lines": lines(lambda: [line()]),
        "detail_records": lines(
            lambda: [link(), maybe(text()), maybe(pick.choice(ADDRESSES)), moment()]
        ),
        "catalog_places": [
            published(place_id) for place_id in pick.sample(range(-50, 900), 400)
        ],
        "road_responses": [milepost(number) for number in range(600)] * 2,
    }
