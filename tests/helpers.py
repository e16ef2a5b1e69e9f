"""Helpers for building small test tables and comparing results."""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

PRICE_TYPE = pa.decimal128(10, 4)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "currencies": {"char_code": pa.string(), "name": pa.string()},
    "feed_sources": {
        "source_id": pa.int64(),
        "name": pa.string(),
        "kind": pa.string(),
        "start_date": pa.date32(),
        "end_date": pa.date32(),
    },
    "feed_documents": {
        "fetch_id": pa.int64(),
        "source_id": pa.int64(),
        "request_date": pa.date32(),
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "body": pa.binary(),
    },
    "raw_quotes": {
        "source_id": pa.int64(),
        "feed_date": pa.date32(),
        "landed_at": TIMESTAMP_TYPE,
        **dict.fromkeys(
            ["valute_id", "num_code", "char_code", "nominal", "name", "value"],
            pa.string(),
        ),
    },
    "rates": {
        "source_id": pa.int64(),
        "rate_date": pa.date32(),
        "char_code": pa.string(),
        "nominal": pa.int32(),
        "value": PRICE_TYPE,
        "rate_per_unit": PRICE_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    "weekly_versions": {
        "insert_id": pa.int64(),
        "source_id": pa.int64(),
        "currency_code": pa.string(),
        "week_start_date": pa.date32(),
        "week_end_date": pa.date32(),
        **dict.fromkeys(
            ["open_rate", "close_rate", "min_rate", "max_rate", "avg_rate"], PRICE_TYPE
        ),
        "days_count": pa.int32(),
        "version": TIMESTAMP_TYPE,
    },
    "volatility_versions": {
        "insert_id": pa.int64(),
        "source_id": pa.int64(),
        "currency_code": pa.string(),
        "rate_date": pa.date32(),
        "rate_per_unit": PRICE_TYPE,
        "daily_return_pct": pa.decimal128(18, 4),
        "daily_return_abs": pa.decimal128(11, 4),
        **dict.fromkeys(
            ["rolling_avg_30d", "rolling_volatility_30d", "rolling_avg_return_30d"],
            pa.float64(),
        ),
        "z_score": pa.float64(),
        "is_anomaly": pa.int32(),
        "version": TIMESTAMP_TYPE,
    },
    "events": {"event_id": pa.int64(), "ts": pa.timestamp("us"), "value": pa.float64()},
}


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def make_timestamp(day_offset: int, minutes: float = 0) -> datetime:
    """Build a UTC timestamp `minutes` after midnight on the given day."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day_offset, minutes=minutes)


def price(value: float | str | None) -> Decimal | None:
    """Convert a value to a Decimal with four decimal places, preserving None."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def make_rate(
    day_offset: int, value: float | str | None, source: int = 1, code: str = "USD"
) -> tuple:
    """Build a `rates` row with a nominal of 1, loaded at noon on its rate date."""
    return (
        source,
        day(day_offset),
        code,
        1,
        price(value),
        price(value),
        make_timestamp(day_offset, 720),
    )


def series(
    prices: Iterable, source: int = 1, code: str = "USD", first_day: int = 0
) -> list[tuple]:
    """Build `rates` rows for consecutive days."""
    return [
        make_rate(day_offset, value, source, code)
        for day_offset, value in enumerate(prices, first_day)
    ]


def make_quote(
    code: str | None,
    value: str | None,
    nominal: str | None = "1",
    on: int = 0,
    minute: float = 0,
    source: int = 1,
) -> tuple:
    """Build a `raw_quotes` row landed at the given minute of day `on`."""
    return (
        source,
        day(on),
        make_timestamp(on, minute),
        "V1",
        "001",
        code,
        nominal,
        "name",
        value,
    )


def make_sheet(*quotes: tuple[str, str], encoding: str = "windows-1251") -> bytes:
    """Build an XML rate sheet from (code, value) pairs."""
    elements = "".join(
        f'<Valute ID="V{index}"><NumCode>036</NumCode><CharCode>{code}</CharCode><Nominal>1</Nominal>'
        f"<Name>Валюта</Name><Value>{value}</Value></Valute>"
        for index, (code, value) in enumerate(quotes)
    )
    declaration = f'<?xml version="1.0" encoding="{encoding}"?>'
    return f'{declaration}<ValCurs Date="29.12.2023">{elements}</ValCurs>'.encode(
        encoding
    )


def make_fetch(
    fetch_id: int,
    body: bytes | None,
    on: int = 0,
    minute: float = 0,
    source: int = 1,
    status: int | None = 200,
) -> tuple:
    """Build a `feed_documents` row fetched at the given minute of day `on`."""
    return fetch_id, source, day(on), make_timestamp(on, minute), status, body


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_file(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
    )


def write_feed_archive(fetches: Iterable[tuple], archive_dir: Path) -> None:
    """Write `feed_documents` rows as XML files in the fetcher's date-partitioned archive layout."""
    for fetch_id, source, request_date, fetched_at, status, body in fetches:
        micros = (fetched_at - datetime.fromtimestamp(0, UTC)) // timedelta(
            microseconds=1
        )
        path = (
            archive_dir
            / f"date={request_date}"
            / f"{source}_{fetch_id}_{micros}_{str(status).lower()}.xml"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body or b"\n")


def get_scanned_partitions(df: DataFrame, partition_col: str) -> set[date]:
    """Return the dates of the `partition_col` partitions that the query plan scans."""
    matches = (
        re.search(rf"/{partition_col}=([-0-9]+)/", path) for path in df.inputFiles()
    )
    return {date.fromisoformat(match[1]) for match in matches if match}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as sorted tuples. Float columns are compared last, so rounding errors do not reorder rows."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = list(result)
    columns = list(zip(*rows, strict=True))
    sort_order = sorted(
        range(len(columns)),
        key=lambda index: any(isinstance(value, float) for value in columns[index]),
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is not None, row[index]) for index in sort_order],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two results contain the same rows in any order, comparing floats with a tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
