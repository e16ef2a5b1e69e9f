"""Test the XML feed queries against a single-machine reference parser."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from ratemill.functions.dates import DateRange
from ratemill.plans.landing import land_feed
from ratemill.queries import chains, feeds, streams
from ratemill.queries.shared_sql import (
    LATEST_VALID_RATES,
    TRACKED_CODES_FILTER,
    period_start,
    volatility_rows,
    weekly_bars,
)
from ratemill.sources.archive import scan_feed_xml
from tests.helpers import (
    add_file,
    assert_same_rows,
    day,
    make_fetch,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_feed_archive,
    make_sheet,
)

QUOTE_CHILD_TAGS = ("NumCode", "CharCode", "Nominal", "Name", "Value")


@dataclass
class Fetch:
    fetch_id: int
    source_id: int
    request_date: date
    fetched_at: datetime
    http_status: int | None
    body: bytes | None

    def __post_init__(self):
        self.quotes, self.document_date = [], None
        self.reason = self._read()

    def _read(self) -> str | None:
        if self.http_status is None:
            return "no_response"
        if self.http_status >= 400:
            return "http_error"
        try:
            root = minidom.parseString(self.body or b"").documentElement
        except (ExpatError, LookupError):
            return "malformed"
        if root.tagName == "ValCurs":
            self.quotes = [
                _fields(node) for node in root.childNodes if node.nodeName == "Valute"
            ]
        if re.fullmatch(r"\d\d\.\d\d\.\d{4}", root.getAttribute("Date")):
            try:
                self.document_date = datetime.strptime(
                    root.getAttribute("Date"), "%d.%m.%Y"
                ).date()
            except ValueError:
                self.document_date = None
        return None if self.quotes else "no_quotes"


def _fields(quote: minidom.Element) -> dict[str, str | None]:
    fields = {f"@{name}": text for name, text in quote.attributes.items()}
    for child in reversed(quote.childNodes):
        if child.nodeType == child.ELEMENT_NODE:
            fields[child.tagName] = "".join(node.data for node in child.childNodes)
    return {name: text.strip(" \t\r\n") or None for name, text in fields.items()}


@pytest.fixture(scope="session")
def fetches(data_dir) -> list[Fetch]:
    rows = run_sql(
        data_dir, "SELECT * FROM feed_documents ORDER BY fetched_at, fetch_id"
    )
    return [Fetch(**row) for row in rows.to_pylist()]


@pytest.fixture(scope="session")
def landed(fetches) -> list[Fetch]:
    return list(
        {
            (fetch.source_id, fetch.request_date): fetch
            for fetch in fetches
            if not fetch.reason
        }.values()
    )


@pytest.fixture(scope="session")
def loaded_dir(data_dir, landed, tmp_path_factory) -> str:
    """Build a data directory with rates from the landed documents, filtered to codes in the currencies table."""
    output_dir = tmp_path_factory.mktemp("loaded")
    raw_quotes = [
        (
            fetch.source_id,
            fetch.request_date,
            fetch.fetched_at,
            *map(quote.get, ("@ID", *QUOTE_CHILD_TAGS)),
        )
        for fetch in landed
        for quote in fetch.quotes
    ]
    add_file(output_dir, "raw_quotes", raw_quotes)
    add_file(
        output_dir,
        "currencies",
        collect_sorted_rows(run_sql(data_dir, "FROM currencies")),
    )
    rates_sql = LATEST_VALID_RATES.replace(
        TRACKED_CODES_FILTER, "char_code IN (SELECT char_code FROM currencies)"
    )
    add_file(
        output_dir,
        "rates",
        collect_sorted_rows(run_sql(str(output_dir), f"FROM {rates_sql}")),
    )
    return str(output_dir)


def test_parses_every_valid_fetch(spark, data_dir, fetches):
    expected = [
        (
            fetch.fetch_id,
            position,
            fetch.source_id,
            fetch.request_date,
            fetch.document_date,
            *map(quote.get, QUOTE_CHILD_TAGS),
        )
        for fetch in fetches
        for position, quote in enumerate(fetch.quotes, 1)
    ]
    assert_same_rows(feeds.parse_feed_documents(spark, data_dir), expected)


def test_lands_latest_valid_fetch(spark, data_dir, landed):
    expected = [
        (
            fetch.source_id,
            fetch.request_date,
            *map(quote.get, ("@ID", *QUOTE_CHILD_TAGS)),
        )
        for fetch in landed
        for quote in fetch.quotes
    ]
    assert_same_rows(feeds.land_feed_archive(spark, data_dir), expected)


def test_landing_from_files_matches_landing_from_table(spark, data_dir, tmp_path):
    write_feed_archive(
        collect_sorted_rows(run_sql(data_dir, "FROM feed_documents")),
        tmp_path / "feed_archive",
    )
    assert_same_rows(
        feeds.land_feed_files(spark, str(tmp_path)),
        feeds.land_feed_files(spark, data_dir),
    )


def test_xml_namespaces_do_not_change_field_names(spark, tmp_path):
    body = make_sheet(("USD", "1")).replace(
        b"<ValCurs", b'<ValCurs xmlns="urn:x" xmlns:p="urn:p"'
    )
    body = body.replace(b'ID="V0">', b'ID="V0" xml:lang="ru"><p:Desk>7</p:Desk>')
    add_file(tmp_path, "feed_documents", [make_fetch(1, body)])
    write_feed_archive([make_fetch(1, body, source=5)], tmp_path / "sheets")
    landed_df = feeds.land_feed_archive(
        spark, str(tmp_path), archive=str(tmp_path / "sheets")
    )
    assert collect_sorted_rows(landed_df.select("source_id", "char_code")) == [
        (5, "USD")
    ]
    fields = {
        row.field for row in feeds.feed_field_drift(spark, str(tmp_path)).collect()
    }
    assert fields == {"@ID", "@xml:lang", "p:Desk", *QUOTE_CHILD_TAGS}


def test_stream_lands_latest_valid_fetch(spark, data_dir, landed):
    expected = [
        (
            fetch.source_id,
            fetch.request_date,
            fetch.fetch_id,
            fetch.fetched_at,
            len(fetch.quotes),
        )
        for fetch in landed
    ]
    assert_same_rows(streams.stream_land_feed(spark, data_dir), expected)


def test_rejects_dates_without_valid_fetch(spark, data_dir, fetches):
    attempts_by_key = defaultdict(list)
    for fetch in fetches:
        attempts_by_key[fetch.source_id, fetch.request_date].append(fetch)
    expected = [
        (*key, len(attempts), attempts[-1].fetch_id, attempts[-1].reason)
        for key, attempts in attempts_by_key.items()
        if all(fetch.reason for fetch in attempts)
    ]
    assert_same_rows(feeds.refused_feed_days(spark, data_dir), expected)


def test_counts_fetch_outcomes_per_source(spark, data_dir, fetches):
    outcomes = defaultdict(lambda: defaultdict(list))
    for fetch in fetches:
        outcomes[fetch.source_id][fetch.request_date].append(fetch.reason is None)
    expected = []
    for source, attempts_by_date in outcomes.items():
        attempts = [
            is_valid
            for daily_attempts in attempts_by_date.values()
            for is_valid in daily_attempts
        ]
        first_attempt_successes = sum(first for first, *_ in attempts_by_date.values())
        expected.append(
            (
                source,
                len(attempts),
                attempts.count(False),
                len(attempts_by_date),
                sum(map(any, attempts_by_date.values())),
                first_attempt_successes,
            )
        )
    assert_same_rows(feeds.source_fetch_reliability(spark, data_dir), expected)


def test_reports_landed_documents_with_mismatched_dates(spark, data_dir, landed):
    expected = []
    for fetch in landed:
        if fetch.document_date not in (None, fetch.request_date):
            age_days = (fetch.request_date - fetch.document_date).days
            is_weekend = fetch.request_date.weekday() >= 5
            expected.append(
                (
                    fetch.source_id,
                    fetch.request_date,
                    fetch.fetch_id,
                    fetch.document_date,
                    age_days,
                    is_weekend,
                )
            )
    assert_same_rows(feeds.misdated_feed_days(spark, data_dir), expected)


def test_field_drift_counts_every_field(spark, data_dir, fetches):
    quote_counts = Counter()
    dates_by_field = defaultdict(list)
    for fetch in fetches:
        quote_counts[fetch.source_id] += len(fetch.quotes)
        for quote in fetch.quotes:
            for name in quote:
                dates_by_field[fetch.source_id, name].append(fetch.request_date)
    expected = [
        (
            source,
            name,
            len(dates),
            quote_counts[source] - len(dates),
            min(dates),
            max(dates),
        )
        for (source, name), dates in dates_by_field.items()
    ]
    assert_same_rows(feeds.feed_field_drift(spark, data_dir), expected)


def test_pipeline_weekly_bars_match_reference(spark, data_dir, loaded_dir):
    assert_same_rows(
        chains.feed_to_marts(spark, data_dir),
        run_sql(loaded_dir, f"FROM {weekly_bars()}"),
    )


def test_catch_up_z_scores_match_reference_after_restart(spark, data_dir, loaded_dir):
    expected_sql = f"SELECT source_id, currency_code, rate_date, rate_per_unit, z_score FROM {volatility_rows()}"
    assert_same_rows(
        chains.feed_catch_up_restart(spark, data_dir), run_sql(loaded_dir, expected_sql)
    )


def test_streaming_pipeline_marts_match_reference(spark, data_dir, loaded_dir):
    expected_sql = f"""
        SELECT source_id, currency_code, rate_date, rates.rate_per_unit, close_rate, z_score
        FROM (SELECT *, char_code AS currency_code, {period_start("week")} AS week_start_date FROM rates) AS rates
        JOIN {weekly_bars()} USING (source_id, currency_code, week_start_date)
        LEFT JOIN {volatility_rows()} USING (source_id, currency_code, rate_date)"""
    assert_same_rows(
        streams.stream_feed_to_marts(spark, data_dir), run_sql(loaded_dir, expected_sql)
    )


def test_landing_rerun_overwrites_only_matching_source_and_date(spark, warehouse):
    body = make_sheet(("USD", "1"), ("EUR", "2"))
    initial_fetches = [
        make_fetch(1, body),
        make_fetch(2, body, source=2),
        make_fetch(3, body, on=1),
    ]
    land_feed(warehouse, make_df(spark, "feed_documents", initial_fetches))
    rerun_fetches = [
        make_fetch(4, make_sheet(("USD", "3")), minute=5),
        make_fetch(5, make_sheet(("USD", "4")), minute=-5, source=2),
        make_fetch(6, b"<ValCurs>", minute=9),
        make_fetch(7, make_sheet(("USD", "5")), on=1, minute=5),
    ]
    for _ in range(2):
        land_feed(warehouse, make_df(spark, "feed_documents", rerun_fetches), day(0))
        stored_df = warehouse.raw_quotes.read().select("fetch_id", "value")
        assert collect_sorted_rows(stored_df) == [
            (2, "1"),
            (2, "2"),
            (3, "1"),
            (3, "2"),
            (4, "3"),
        ]
        assert collect_sorted_rows(
            warehouse.refused_fetches.read().select("fetch_id", "reason")
        ) == [(6, "malformed")]


def test_landing_xml_directory_preserves_extra_fields(spark, warehouse, tmp_path):
    files = {
        "date=2024-01-01/feed.xml": make_sheet(("USD", "90,1234")).replace(
            b"</Valute>", b"<Desk> 7 </Desk></Valute>"
        ),
        "date=2024-01-02/5_11_1000_200.xml": make_sheet(("EUR", "2"), encoding="UTF-8"),
        "date=2024-01-02/5_12_2000_none.xml": b"\n",
        "date=2024-01-02/notes.txt": b"not a sheet",
        "date=2024-01-03/feed.xml": make_sheet(("USD", "3")),
    }
    for name, body in files.items():
        (tmp_path / "archive" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "archive" / name).write_bytes(body)
    land_feed(
        warehouse,
        scan_feed_xml(
            spark, str(tmp_path / "archive"), DateRange(end=day(1)), source_id=9
        ),
    )

    stored_df = warehouse.raw_quotes.read().select(
        "source_id", "feed_date", "num_code", "name", "value", "extra_fields"
    )
    assert collect_sorted_rows(stored_df) == [
        (5, day(1), "036", "Валюта", "2", None),
        (9, day(0), "036", "Валюта", "90,1234", [("Desk", "7")]),
    ]
    assert warehouse.raw_quotes.partitions() == {"2024-01-01", "2024-01-02"}
    assert collect_sorted_rows(
        warehouse.refused_fetches.read().select("fetch_id", "reason")
    ) == [(12, "no_response")]
