"""The command line: one command per job, for a scheduler or a shell to call."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.dates import DateRange, utc_now
from ratemill.operators.constraints import require_nonempty
from ratemill.plans import chain, landing, loading, marts, publishing, setup
from ratemill.queries import chains, feeds, loads, market, models, risk, series, streams
from ratemill.queries import marts as mart_queries
from ratemill.session import build_session
from ratemill.sources.archive import scan_feed_xml, scan_raw
from ratemill.sources.database import Database, DatabaseRates
from ratemill.sources.datasets import read_table, stream_table
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.ingest import chain_available, land_available, load_available
from ratemill.streaming.marts import (
    update_alerts,
    update_latest_rates,
    update_weekly_bars,
)
from ratemill.streaming.outages import update_outages

# Each stream's job and the table that it follows.
STREAMS = {
    "chain": (chain_available, "feed_documents"),
    "land": (land_available, "feed_documents"),
    "load": (load_available, "raw_quotes"),
    "weekly": (update_weekly_bars, "rates"),
    "alerts": (update_alerts, "rates"),
    "latest": (update_latest_rates, "rates"),
    "outages": (update_outages, "feed_documents"),
}


class Jobs:
    """The commands that work on a warehouse.

    Input comes from `--archive` or `--database`, else from `--data`, else from the warehouse itself.
    """

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.warehouse = Warehouse(spark, options.warehouse, options.name)

    def setup(self) -> None:
        """Declare the tables; take currencies and rates from --data, or else seed the built-in currencies."""
        if self.options.data:
            setup.set_up_warehouse(
                self.warehouse, self._table("currencies"), self._table("rates")
            )
        else:
            setup.set_up_warehouse(self.warehouse, setup.default_currencies(self.spark))

    def land(self) -> None:
        """Land fetched sheets in the raw zone."""
        landing.land_feed(self.warehouse, self._fetches(), self._days())

    def load(self) -> None:
        """Load days of raw quotes into the rate table. Fails if a day of a closed range has no quotes at all."""
        require_nonempty(self._raw(), self._days())
        loading.load_rates(self._seeded_warehouse(), self._raw(), self._days())

    def backfill(self) -> None:
        """Load the raw days that are unfinished or have landed again."""
        loading.backfill_rates(
            self._seeded_warehouse(),
            self._raw(),
            self._days(),
            self.options.days_per_step,
        )

    def quarantine(self) -> None:
        """Store the quotes whose numbers cannot be read."""
        loading.quarantine_quotes(self.warehouse, self._raw(), self._days())

    def reload(self) -> None:
        """Load days of raw quotes and carry them into both marts."""
        chain.load_to_marts(self._seeded_warehouse(), self._raw(), self._days())

    def chain(self) -> None:
        """Take fetched sheets all the way into both marts."""
        chain.run_pipeline(self._seeded_warehouse(), self._fetches(), self._days())

    def catch_up(self) -> None:
        """Run the chain over the days that are unfinished or have been fetched again."""
        chain.catch_up(
            self._seeded_warehouse(),
            self._fetches(),
            self._days(),
            self.options.days_per_step,
        )

    def publish(self) -> None:
        """Replace days of the rate table in a relational database by those of the warehouse or of --data."""
        currencies = self._seeded_warehouse().currencies.read()
        publishing.publish_rates(
            self.warehouse,
            self._target_table(),
            currencies,
            self._stored_rates(),
            self._days(),
        )

    def load_database(self) -> None:
        """Load days of raw quotes straight into the rate table in a relational database."""
        currencies = self._seeded_warehouse().currencies.read()
        table = self._target_table()
        table.add_currencies(currencies)
        publishing.load_database(self.warehouse, table, self._raw(), self._days())

    def onboard(self) -> None:
        """Start tracking further currencies, and carry their history from the raw quotes into both marts."""
        chain.onboard_currencies(
            self._seeded_warehouse(), self._raw(), self.options.codes
        )

    def marts(self) -> None:
        """Rebuild the weekly mart and build or extend the volatility mart."""
        marts.run_daily_marts(self.warehouse, self._rates(), self.options.run_date)

    def rebuild(self) -> None:
        """Replace the weekly and the volatility mart by what all history gives."""
        prices = (
            self._database_rates().extract_prices()
            if self.options.database
            else self._stored_rates()
        )
        marts.rebuild_marts(self.warehouse, prices)

    def refresh_week(self) -> None:
        """Recompute the run date's week in the weekly mart."""
        marts.refresh_weekly_mart(self.warehouse, self._rates(), self.options.run_date)

    def score_levels(self) -> None:
        """Add the run date to the price-level mart."""
        marts.insert_level_volatility(
            self.warehouse, self._rates(), self.options.run_date
        )

    def repair(self) -> None:
        """Bring both marts up to date with the rates loaded since their last build."""
        marts.repair_weekly_mart(self.warehouse, self._rates(), self.options.built_at)
        calendar = (
            None
            if self.options.database or self.options.data
            else self.warehouse.rates.calendar()
        )
        marts.repair_volatility_mart(
            self.warehouse, self._rates(), self.options.built_at, calendar
        )

    def compact(self) -> None:
        """Drop superseded and withdrawn rows from every versioned table."""
        marts.compact_marts(self.warehouse)

    def compact_raw(self) -> None:
        """Copy each source day's latest landing to a new folder, and print what was kept and dropped."""
        report = landing.compact_raw_zone(
            self._table("raw_quotes"), self.options.output
        )
        report.groupBy().sum("kept_rows", "dropped_landings", "dropped_rows").show()

    def sketch(self) -> None:
        """Store small daily summaries of the raw quotes, for profiling any period without them."""
        landing.write_raw_zone_sketches(self.warehouse, self._raw(), self._days())

    def show(self) -> None:
        """Print or export the current rows of a table, such as a mart or a report of refusals."""
        _write_or_show(
            getattr(self.warehouse, self.options.table).read(), self.options.output
        )

    def stream(self) -> None:
        """Work off the files added to a table of --data since the last run."""
        job, table = STREAMS[self.options.stream]
        warehouse = (
            self._seeded_warehouse()
            if job in (chain_available, load_available)
            else self.warehouse
        )
        job(
            warehouse,
            stream_table(
                self.spark, self._data_dir(), table, self.options.files_per_batch
            ),
        )

    def _seeded_warehouse(self) -> Warehouse:
        """Without currencies every landing would be refused."""
        if self.warehouse.currencies.is_empty():
            raise SystemExit(
                f"ratemill {self.options.command}: no currencies in the warehouse; run setup first"
            )
        return self.warehouse

    def _days(self) -> DateRange:
        return DateRange(self.options.start, self.options.end)

    def _data_dir(self) -> str:
        if not self.options.data:
            raise SystemExit(f"ratemill {self.options.command}: no input; see --help")
        return self.options.data

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir(), name)

    def _fetches(self) -> DataFrame:
        if self.options.archive:
            return scan_feed_xml(
                self.spark, self.options.archive, self._days(), self.options.source_id
            )
        return self._table("feed_documents")

    def _raw(self) -> DataFrame:
        if self.options.archive:
            return scan_raw(
                self.spark, self.options.archive, self._days(), self.options.source_id
            )
        return (
            self._table("raw_quotes")
            if self.options.data
            else self.warehouse.raw_quotes.read()
        )

    def _rates(self) -> DataFrame:
        return (
            self._database_rates().read()
            if self.options.database
            else self._stored_rates()
        )

    def _database_rates(self) -> DatabaseRates:
        settings = json.loads(self.options.database.read_text(encoding="utf-8"))
        return DatabaseRates(
            Database(self.spark, **settings),
            self.options.database_table,
            self.options.currency_table,
        )

    def _target_table(self) -> DatabaseRates:
        table = self._database_rates()
        if self.options.create:
            table.create()
        return table

    def _stored_rates(self) -> DataFrame:
        return (
            self._table("rates") if self.options.data else self.warehouse.rates.read()
        )


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of `ratemill.queries` by name."""
    return {
        name: function
        for module in (
            feeds,
            loads,
            mart_queries,
            chains,
            series,
            market,
            risk,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.start and options.end and options.start > options.end:
        parser.error("--start lies after --end")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf or ()))
    if options.command == "query":
        _write_or_show(
            get_builtin_queries()[options.query](spark, options.data), options.output
        )
    else:
        options.job(Jobs(spark, options))


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratemill", description="Exchange-rate jobs and queries on Spark."
    )
    parser.set_defaults(start=None, end=None)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(job: Callable[[Jobs], None]) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        command.add_argument(
            "--name", help="prefix of the warehouse's namespaces in the catalog"
        )
        command.add_argument("--data", help="folder of input tables")
        return command

    for job in (Jobs.setup, Jobs.compact):
        add_job(job)
    resumable = (Jobs.backfill, Jobs.catch_up)
    for job in (
        Jobs.land,
        Jobs.load,
        Jobs.quarantine,
        Jobs.sketch,
        Jobs.reload,
        Jobs.chain,
        *resumable,
    ):
        command = add_job(job)
        _add_date_range_args(command)
        _add_archive_args(command)
        if job in resumable:
            command.add_argument(
                "--days-per-step",
                type=int,
                default=31,
                help="days done between records of progress",
            )
    for job in (Jobs.marts, Jobs.refresh_week, Jobs.score_levels):
        command = add_job(job)
        _add_database_args(command)
        command.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=utc_now().date(),
            help="default: today",
        )
    _add_database_args(add_job(Jobs.rebuild))

    repair = add_job(Jobs.repair)
    _add_database_args(repair)
    repair.add_argument(
        "--built-at", type=_instant, required=True, help="time of the last build"
    )

    for job in (Jobs.publish, Jobs.load_database):
        command = add_job(job)
        _add_date_range_args(command)
        _add_database_args(command, required=True)
        command.add_argument(
            "--create", action="store_true", help="create the database tables first"
        )
        if job is Jobs.load_database:
            _add_archive_args(command)

    onboard = add_job(Jobs.onboard)
    onboard.add_argument("codes", nargs="+", metavar="code", help="a currency to add")
    _add_archive_args(onboard)

    stream = add_job(Jobs.stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all new files in one batch"
    )

    add_job(Jobs.compact_raw).add_argument(
        "--output", required=True, help="new folder for the compacted raw zone"
    )

    show = add_job(Jobs.show)
    show.add_argument(
        "table",
        choices=Warehouse.table_names(),
        metavar="table",
        help="one of: %(choices)s",
    )
    _add_output_arg(show)

    query = commands.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query.add_argument(
        "query",
        choices=sorted(get_builtin_queries()),
        metavar="query",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of input tables")
    _add_output_arg(query)
    return parser


def _add_date_range_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--start", type=date.fromisoformat, help="first day (default: the earliest)"
    )
    command.add_argument(
        "--end", type=date.fromisoformat, help="last day (default: the latest)"
    )


def _add_archive_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--archive", help="a fetcher's folder of dated files")
    command.add_argument(
        "--source-id",
        type=int,
        default=0,
        help="source of archived files that name none",
    )


def _add_database_args(
    command: argparse.ArgumentParser, required: bool = False
) -> None:
    """Connection settings come from a file, so that no password shows in the list of processes."""
    about = (
        'JSON file with the JDBC "url" and, if needed, "properties" and "connections"'
    )
    command.add_argument("--database", type=Path, required=required, help=about)
    command.add_argument(
        "--database-table", default="rates", help="default: %(default)s"
    )
    command.add_argument(
        "--currency-table", default="currencies", help="default: %(default)s"
    )


def _add_output_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print the first rows)",
    )


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _instant(text: str) -> datetime:
    """An ISO time, taken as UTC unless it says otherwise."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
