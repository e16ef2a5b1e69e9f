"""A small dataset of edge cases. All of it, including the corrupted text and XML, is synthetic test data."""

import random
from datetime import UTC, datetime, timedelta
from itertools import cycle, islice
from pathlib import Path

from tests.helpers import (
    add_file,
    make_timestamp,
    day,
    make_fetch,
    price,
    make_quote,
    series,
    make_sheet,
)

# Day 72 is the default run date, 13 March 2024. Series start early enough to train models and end after it.
FIRST_DAY, DAYS = -90, 166
MAX_PRICE = "999999.9999"

MALFORMED_VALUES = [
    "",
    " ",
    "н/д",
    "NaN",
    "1 234,5",
    "1,234.5",
    "1e3",
    ",5",
    "5,",
    "12,5\n",
    "\t12,5",
    "١٢",
    "--1",
]
LONG_VALUES = ["0" * 45 + "1,5", "2," + "4" * 60]
BAD_VALUES = [*MALFORMED_VALUES, "1000000", "999999,99995"]
GOOD_VALUES = [
    None,
    " 12,5 ",
    "+7",
    "-3,00005",
    "0",
    "999999,99994",
    *LONG_VALUES,
    "54.3250",
    "0,00004",
]
BAD_NOMINALS = ["", "0", "000", "1,0", "-1", "+1", "1234567890", "1 ед.", "10\n"]
GOOD_NOMINALS = [None, "1", " 010 ", "100", "999999999"]

EDGE_CASE_BODIES = [
    None,
    b"",
    b"<html><body>closed<br></body></html>",
    b"<html><Valute/></html>",
    b"<ValCurs/>",
    b"<valcurs><Valute/></valcurs>",
    b"<ValCurs><List><Valute/></List></ValCurs>",
    b"<ValCurs><Valute/></ValCurs>",
    b"<ValCurs><Valute/></ValCurs>trailing",
    b"<ValCurs><Valute><Name>&nbsp;</Name></Valute></ValCurs>",
    b"<ValCurs><Valute><Name>\xc5\xe2\xf0\xee</Name></Valute></ValCurs>",
    b'<?xml version="1.0" encoding="windows-1251"?><ValCurs><Valute><Name>\x98</Name></Valute></ValCurs>',
    b'<?xml version="1.0" encoding="no-such-code"?><ValCurs><Valute/></ValCurs>',
    b' <?xml version="1.0"?><ValCurs><Valute/></ValCurs>',
    b"\xef\xbb\xbf" + make_sheet(("USD", "1,5"), encoding="UTF-8"),
    make_sheet(("USD", "1,5"), ("EUR", "2,5"))[:-20],
    make_sheet(("USD", "1,5"), ("USD", "1,5")),
    make_sheet(("USD", "oops")),
    make_sheet(("AUD", "oops")),
    make_sheet(("USD", "3,5"), encoding="UTF-16"),
    b'<ValCurs Date="31.02.2024"><Valute ID=" "><Value/></Valute></ValCurs>',
    b'<ValCurs Date="1.2.2024"><Valute><value>1</value></Valute></ValCurs>',
    """<?xml version='1.0' encoding='utf-8'?><!-- a comment -->
    <ValCurs Date="29.02.2024"><Info/>
      <Valute ID=" R1 " kind="cash">
        <CharCode>
          EUR
        </CharCode><Nominal>10</Nominal><Name> A &amp; B &#30002;</Name>
        <Note><![CDATA[<Value>0</Value><Ghost/>]]></Note><Value><![CDATA[19,]]>8765</Value><Value>2</Value><Desk/>
      </Valute>
    </ValCurs>""".encode(),
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write every input table to `data_dir` and return its path."""
    rng = random.Random(7)
    tables = {
        "currencies": [
            (code, None if code == "GBP" else code.lower())
            for code in ("USD", "EUR", "GBP", "JPY", "AUD")
        ],
        "feed_sources": [
            (1, "one", "bank", day(-95), None),
            (2, None, None, day(60), day(65)),
            (3, "one", "broker", day(70), day(60)),
            (4, "late", "bank", day(80), None),
            (5, "ends today", "bank", day(0), day(72)),
            (99, "silent", "broker", day(68), day(200)),
        ],
        "rates": _rates(rng),
        "raw_quotes": _generate_raw_quotes(rng),
        "feed_documents": _fetches(rng),
        "weekly_versions": _generate_weekly_versions(rng),
        "volatility_versions": _generate_volatility_versions(rng),
        "events": [
            (
                index // 2,
                (
                    None
                    if day_offset is None
                    else make_timestamp(day_offset, 1439).replace(tzinfo=None)
                ),
                value,
            )
            for index, day_offset in enumerate(
                [None, -500, -91, -90, 3, 3, 40, 75, 900]
            )
            for value in (None, 0.0, -2.5, float("nan"), float("-inf"))
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        add_file(data_dir, table_name, rows[::2])
        add_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


def _rates(rng: random.Random) -> list[tuple]:
    def generate_random_walk(level: float) -> list[float]:
        return [level := level * rng.lognormvariate(0, 0.01) for _ in range(DAYS)]

    def repeat_pattern(*pattern) -> list:
        return list(islice(cycle(pattern), DAYS))

    walk_a = generate_random_walk(90)
    walk_b = generate_random_walk(40)
    prices_by_key = {
        (1, "USD"): walk_a,
        (1, "EUR"): repeat_pattern(5),
        (1, "JPY"): repeat_pattern(
            "0.0001", MAX_PRICE, f"-{MAX_PRICE}", 0, None, "0.0003", "-0.0001"
        ),
        (1, "usd"): generate_random_walk(2),
        (2, "USD"): walk_a[:40] + walk_b[40:],
        (2, "EUR"): repeat_pattern(*[None] * 30, 10, 10, 10, 10, 10, 11),
        (9, "USD "): repeat_pattern(None),
        (3, "USD"): walk_b,
        (3, "EUR"): repeat_pattern(*[10] * 40, 11),
        (3, "JPY"): repeat_pattern("0.0001", "0.0002", "0.0002", "0.0003"),
        (4, "USD"): repeat_pattern(100, 50, 100, 50, 200, 100),
        (4, "EUR"): [0.0001 * 2**power for power in range(33)],
        (5, "USD"): generate_random_walk(90)[:29],
        (5, "EUR"): generate_random_walk(9)[:30],
        (5, "JPY"): generate_random_walk(1)[:31],
        (-6, "EUR"): [7],
        (2**40, "JPY"): repeat_pattern(MAX_PRICE, "999999.9998"),
    }
    rows = [
        row
        for (source, code), prices in prices_by_key.items()
        for row in series(prices, source, code, FIRST_DAY)
    ]
    for source, code, sample_fraction in [
        (7, "USD", 0.3),
        (7, "EUR", 0.9),
        (8, "USD", 0.97),
        (8, "JPY", 0.7),
    ]:
        for row in series(generate_random_walk(60), source, code, FIRST_DAY):
            nominal = rng.choice([1] * 12 + [None, 0, -10, 100, 100])
            loaded_at = rng.choice(
                [row[6]] * 30
                + [
                    None,
                    make_timestamp(60),
                    make_timestamp(60, -0.001),
                    make_timestamp(-200),
                ]
            )
            if rng.random() < sample_fraction:
                rows.append((*row[:3], nominal, *row[4:6], loaded_at))
    return rows


def _generate_raw_quotes(rng: random.Random) -> list[tuple]:
    rows = [
        make_quote("USD", value, on=72, minute=index, source=20)
        for index, value in enumerate(BAD_VALUES)
    ]
    rows += [
        make_quote("USD", "1", nominal, on=72, minute=index, source=3)
        for index, nominal in enumerate(BAD_NOMINALS)
    ]
    rows += [
        make_quote("AUD", "1", on=day_offset, source=5)
        for day_offset in range(-91, -83)
    ]
    codes = ["USD", "EUR", "JPY", "GBP"] * 4 + [
        "TRY",
        "AUD",
        "usd",
        " EUR",
        "ЕUR",
        "uſd",
        "",
        None,
    ]
    for _ in range(500):
        value = rng.choice(GOOD_VALUES if rng.random() < 0.93 else BAD_VALUES)
        nominal = rng.choice(GOOD_NOMINALS if rng.random() < 0.96 else BAD_NOMINALS)
        day_offset = rng.choice([-80, 0, *range(66, 80)])
        rows.append(
            make_quote(
                rng.choice(codes),
                value,
                nominal,
                day_offset,
                rng.randrange(4),
                rng.choice([1, 2, 7, 99]),
            )
        )
    return rows + rows[-10:]


def _fetches(rng: random.Random) -> list[tuple]:
    rows = []
    for day_offset in range(196, 240):
        for source in (1, 2):
            quotes = [
                (code, f"{rng.uniform(10, 11):.5f}".replace(".", ","))
                for code in ("USD", "AUD", "KZT")
            ]
            rows.append((make_sheet(*quotes), day_offset, 0, source, 200))
    for index, body in enumerate(EDGE_CASE_BODIES):
        rows += [
            (body, 200 + index, 0, 3, 399),
            (body, 216 + index, rng.choice([-1, 0, 1]), 2, 200),
        ]
    for minute in (0, 0, 30, 60, 90.5, 119, 149, 179.5, 1440 * 40):
        rows.append(
            (
                make_sheet(("USD", "9")),
                200,
                minute,
                rng.choice([1, 4, 4]),
                rng.choice([None, 400, 503]),
            )
        )
    return [make_fetch(fetch_id, *row) for fetch_id, row in enumerate(rows)]


def _generate_weekly_versions(rng: random.Random) -> list[tuple]:
    cutoff = datetime(2023, 10, 5, tzinfo=UTC)
    versions = [
        cutoff - timedelta(9),
        cutoff,
        cutoff,
        cutoff + timedelta(seconds=1),
        datetime(2099, 1, 1, tzinfo=UTC),
    ]
    rows = []
    for insert_id in range(80):
        monday_offset = rng.choice([-98, -91, 70])
        prices = [price(rng.choice([None, 1, 1, 1, 2]))] * 5
        key = (
            rng.choice([1, 2, 50]),
            rng.choice(["USD", "usd", "EUR"]),
            day(monday_offset),
            day(monday_offset + 6),
        )
        rows.append(
            (insert_id, *key, *prices, rng.choice([7, 7, 3]), rng.choice(versions))
        )
    return rows


def _generate_volatility_versions(rng: random.Random) -> list[tuple]:
    rows = []
    for insert_id in range(150):
        key = (
            rng.choice([1, 2, 51]),
            rng.choice(["USD", "usd", "GBP"]),
            day(rng.choice([-98, -92, -91, 5])),
        )
        prices = [price(rng.choice([None, 0, 2]))] * 3
        statistics = [rng.choice([None, 0.0, 0.5, float("inf")])] * 4
        rows.append(
            (
                insert_id,
                *key,
                *prices,
                *statistics,
                rng.choice([None, 0, 1]),
                make_timestamp(rng.choice([9, 9, 10])),
            )
        )
    return rows
