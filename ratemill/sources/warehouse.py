"""Warehouse table definitions, grouped into zones under one root directory.

`raw` holds landed text, `dwh` typed facts, `mart` analytics tables, and `ops` reports and job state.
"""

import hashlib
from functools import cached_property
from typing import Self, TypeVar

from pyspark.sql import SparkSession

from ratemill import schemas
from ratemill.session import new_scratch_path
from ratemill.sources.indexed import IndexedRates
from ratemill.sources.paths import absolute_path
from ratemill.sources.tables import TableLayout, Table
from ratemill.sources.versioned import VersionedTable

AnyTable = TypeVar("AnyTable", bound=Table)


class Warehouse:
    """The tables under `root`, which can be any Hadoop path. Each is registered in the Spark catalog on first use.

    A zone's namespace is `<name>_<zone>`. The default name is derived from the root, so that warehouses never collide.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self.root = absolute_path(spark, root)
        self.name = (
            name or f"ratemill_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"A warehouse name must be a plain identifier, not {self.name!r}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of the table properties."""
        return [
            name
            for name, member in vars(cls).items()
            if isinstance(member, cached_property)
        ]

    def open(
        self, table_cls: type[AnyTable], zone: str, table_name: str, layout: TableLayout
    ) -> AnyTable:
        """Open a table in a zone, creating the namespace and the table if they do not exist."""
        namespace = f"{self.name}_{zone}"
        zone_path = f"{self.root}/{zone}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{folder}}",
            folder=zone_path,
        )
        return table_cls(
            self.spark, f"{namespace}.{table_name}", f"{zone_path}/{table_name}", layout
        )

    @cached_property
    def raw_quotes(self) -> Table:
        """The raw zone: each source's daily rate sheet as one row of strings per quote, partitioned by day."""
        layout = TableLayout(
            schemas.RAW_ZONE, ("source_id", "quote_no"), partition_by="feed_date"
        )
        return self.open(Table, "raw", "quotes", layout)

    @cached_property
    def currencies(self) -> Table:
        """The currency dimension table that rates reference."""
        return self.open(
            Table, "dwh", "currencies", TableLayout(schemas.CURRENCIES, ("char_code",))
        )

    @cached_property
    def rates(self) -> IndexedRates:
        """The fact table, partitioned by day. `landed_at` identifies the landing and is null for imported rates."""
        layout = TableLayout(
            f"{schemas.RATES}, landed_at timestamp",
            schemas.RATE_KEY,
            partition_by="rate_date",
        )
        return self.open(IndexedRates, "dwh", "rates", layout)

    @cached_property
    def weekly(self) -> VersionedTable:
        """The weekly mart: one OHLC bar per series and week."""
        layout = TableLayout(
            schemas.WEEKLY_BARS, schemas.WEEKLY_KEY, monthly_by="week_start_date"
        )
        return self.open(VersionedTable, "mart", "rates_weekly", layout)

    @cached_property
    def volatility(self) -> VersionedTable:
        """The volatility mart: returns, rolling statistics and anomaly flags."""
        layout = TableLayout(
            schemas.VOLATILITY, schemas.VOLATILITY_KEY, monthly_by="rate_date"
        )
        return self.open(VersionedTable, "mart", "rates_volatility", layout)

    @cached_property
    def level_volatility(self) -> VersionedTable:
        """The price-level volatility mart. Its scores are not comparable with those of the volatility mart."""
        layout = TableLayout(
            schemas.LEVEL_VOLATILITY, schemas.VOLATILITY_KEY, monthly_by="rate_date"
        )
        return self.open(VersionedTable, "mart", "rates_level_volatility", layout)

    @cached_property
    def alerts(self) -> VersionedTable:
        """Rates currently flagged as anomalous."""
        layout = TableLayout(
            schemas.ALERTS, (*schemas.SERIES_KEY, "rate_date"), monthly_by="rate_date"
        )
        return self.open(VersionedTable, "mart", "alerts", layout)

    @cached_property
    def latest_rates(self) -> VersionedTable:
        """The latest price and most recent change for each series."""
        layout = TableLayout(
            schemas.LATEST_RATES, schemas.SERIES_KEY, monthly_by="rate_date"
        )
        return self.open(VersionedTable, "mart", "latest_rates", layout)

    @cached_property
    def outages(self) -> VersionedTable:
        """Periods of failed fetches per source, partitioned by end time because new failures extend the end."""
        layout = TableLayout(
            schemas.OUTAGES,
            ("source_id", "last_failed_at"),
            monthly_by="last_failed_at",
        )
        return self.open(VersionedTable, "ops", "outages", layout)

    @cached_property
    def quote_sketches(self) -> Table:
        """Bounded-size sketches of the raw quotes for each currency code and day."""
        schema = "char_code string, feed_date date, quote_rows bigint, sources binary, prices binary"
        layout = TableLayout(schema, ("char_code", "feed_date"), monthly_by="feed_date")
        return self.open(Table, "ops", "quote_sketches", layout)

    @cached_property
    def refused_fetches(self) -> Table:
        """Fetches rejected during landing, with the reason."""
        schema = "fetch_id bigint, source_id bigint, request_date date, fetched_at timestamp, reason string"
        return self.open(
            Table,
            "ops",
            "refused_fetches",
            TableLayout(schema, ("fetch_id",), monthly_by="request_date"),
        )

    @cached_property
    def refused_landings(self) -> Table:
        """Landings rejected during loading, with the reason."""
        schema = "source_id bigint, feed_date date, landed_at timestamp, reason string"
        return self.open(
            Table,
            "ops",
            "refused_landings",
            TableLayout(schema, schemas.LANDING_KEY, monthly_by="feed_date"),
        )

    @cached_property
    def loaded_landings(self) -> Table:
        """Landings that have overwritten their source day, including those that produced no rates."""
        schema = "source_id bigint, feed_date date, landed_at timestamp"
        return self.open(
            Table,
            "ops",
            "loaded_landings",
            TableLayout(schema, schemas.LANDING_KEY, monthly_by="feed_date"),
        )

    @cached_property
    def quarantined_quotes(self) -> Table:
        """Quotes for tracked currencies whose numeric fields cannot be parsed, stored in raw form."""
        schema = """
            source_id bigint, feed_date date, landed_at timestamp,
            char_code string, nominal string, value string, reason string"""
        return self.open(
            Table,
            "ops",
            "quarantined_quotes",
            TableLayout(schema, schemas.LANDING_KEY, monthly_by="feed_date"),
        )

    @cached_property
    def set_aside_rates(self) -> Table:
        """Imported rates whose currency is unknown."""
        layout = TableLayout(schemas.RATES, schemas.RATE_KEY, monthly_by="rate_date")
        return self.open(Table, "ops", "set_aside_rates", layout)

    @cached_property
    def misfit_scores(self) -> Table:
        """Price-level scores excluded from their mart, with the names of the columns that would overflow."""
        schema = "source_id bigint, currency_code string, rate_date date, misfit_columns string"
        return self.open(
            Table,
            "ops",
            "misfit_scores",
            TableLayout(schema, schemas.VOLATILITY_KEY, monthly_by="rate_date"),
        )

    @cached_property
    def finished_days(self) -> Table:
        """Source days completed by each resumable job, with the state of its input and currency list at the time."""
        schema = """
            job string, source_id bigint, day date, input_rows bigint, last_input_at timestamp, currencies bigint"""
        return self.open(
            Table,
            "ops",
            "finished_days",
            TableLayout(schema, ("day",), partition_by="job"),
        )
