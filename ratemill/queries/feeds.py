"""Queries over fetched sheets and the raw zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.functions.dates import ALL_DAYS, DateRange
from ratemill.operators import constraints, feeds
from ratemill.operators.directory import build_currency_directory
from ratemill.operators.revisions import build_quote_revisions
from ratemill.operators.sketches import build_monthly_quote_profile
from ratemill.plans import landing
from ratemill.session import new_scratch_path
from ratemill.sources.archive import scan_feed_xml
from ratemill.sources.datasets import read_table
from ratemill.sources.paths import path_exists
from ratemill.sources.warehouse import Warehouse

QUOTE_COLUMNS = ("num_code", "char_code", "nominal", "name", "value")


def land_feed_archive(
    spark: SparkSession,
    data_dir: str,
    days: date | DateRange = ALL_DAYS,
    archive: str | None = None,
) -> DataFrame:
    """Land each source day's latest usable sheet as text, and return the quotes in the raw zone.

    Sheets are read from the dated XML files in `archive` or `<data_dir>/feed_archive`. If `archive` is not given and
    the default directory does not exist, the responses saved in the `feed_documents` table are used instead.
    """
    return _land_and_read_quotes(spark, data_dir, days, archive).select(
        "source_id", "feed_date", "valute_id", *QUOTE_COLUMNS
    )


def land_feed_files(
    spark: SparkSession,
    data_dir: str,
    days: date | DateRange = ALL_DAYS,
    archive: str | None = None,
) -> DataFrame:
    """Land sheets like `land_feed_archive`, and return each quote with fetch metadata, position and extra fields."""
    raw_zone = _land_and_read_quotes(spark, data_dir, days, archive)
    return raw_zone.drop("landed_at").withColumn(
        "extra_fields", F.to_json("extra_fields")
    )


def parse_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every usable fetch into one row of text fields per quote, with its position and document date."""
    quotes = feeds.explode_feed_xml(
        read_table(spark, data_dir, "feed_documents").drop("fetched_at")
    )
    return quotes.select(
        "fetch_id",
        "quote_no",
        "source_id",
        "request_date",
        "document_date",
        *QUOTE_COLUMNS,
    )


def refused_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source days that cannot be landed because every fetch failed, was malformed or had no quotes."""
    return feeds.find_rejected_days(read_table(spark, data_dir, "feed_documents"))


def source_fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fetch reliability metrics per source, for tuning retries."""
    return feeds.compute_fetch_reliability(
        read_table(spark, data_dir, "feed_documents")
    )


def misdated_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose landed sheet has a different document date, making stale prices appear current."""
    return feeds.find_misdated_sheets(read_table(spark, data_dir, "feed_documents"))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the quote fields each source sends, when they first appeared and how often they occur."""
    return feeds.detect_schema_drift(read_table(spark, data_dir, "feed_documents"))


def duplicate_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate currency codes within each landed sheet."""
    return constraints.duplicate_quote_keys(read_table(spark, data_dir, "raw_quotes"))


def unknown_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quoted codes missing from the currency table, and identify those that are misspelled tracked codes."""
    raw = read_table(spark, data_dir, "raw_quotes")
    currencies = read_table(spark, data_dir, "currencies")
    return constraints.unknown_codes(raw, currencies)


def quoted_currency_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each quoted currency with the numeric code and name most sources use, for extending the currency table."""
    return build_currency_directory(
        read_table(spark, data_dir, "raw_quotes"),
        read_table(spark, data_dir, "currencies"),
    )


def quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price revision of each daily quote with its validity interval."""
    return build_quote_revisions(read_table(spark, data_dir, "raw_quotes"))


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone to the latest landing per source day, and return the kept and dropped counts."""
    return landing.compact_raw_zone(
        read_table(spark, data_dir, "raw_quotes"), new_scratch_path(spark)
    )


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the raw zone and use them to estimate distinct sources and prices per code and month."""
    warehouse = Warehouse.scratch(spark)
    landing.write_raw_zone_sketches(
        warehouse, read_table(spark, data_dir, "raw_quotes")
    )
    return build_monthly_quote_profile(warehouse.quote_sketches.read())


def _land_and_read_quotes(
    spark: SparkSession, data_dir: str, days: date | DateRange, archive: str | None
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    archive_dir = archive or f"{data_dir}/feed_archive"
    use_archive = archive or path_exists(spark, archive_dir)
    fetches = (
        scan_feed_xml(spark, archive_dir, days)
        if use_archive
        else read_table(spark, data_dir, "feed_documents")
    )
    landing.land_feed(warehouse, fetches, days)
    return warehouse.raw_quotes.read()
