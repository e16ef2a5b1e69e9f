"""Jobs that write, compact and summarize the raw zone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, checkpoint_df, fits_broadcast
from ratemill.functions.dates import ALL_DAYS, DateRange, utc_now
from ratemill.operators.feeds import FETCH_ORDER, explode_quotes, filter_usable_sheets
from ratemill.operators.sketches import build_daily_quote_sketches
from ratemill.operators.versions import latest_version
from ratemill.schemas import FEED_DAY_KEY, LANDING_KEY
from ratemill.session import run_concurrently, write_settings
from ratemill.sources.sheets import parse_sheets_eagerly
from ratemill.sources.tables import Table
from ratemill.sources.warehouse import Warehouse


def land_feed(
    warehouse: Warehouse, fetches: DataFrame, days: date | DateRange = ALL_DAYS
) -> None:
    """Write the latest usable fetch per source and request date to the raw zone as text, and record rejected fetches.

    A landing overwrites only that source's data for the day, and never data from a later fetch. The job is
    therefore idempotent and independent of the order in which fetches arrive.
    """
    sheets = parse_sheets_eagerly(
        fetches.where(DateRange.of(days).covers("request_date"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.refused_fetches.append_new(
            sheets.where(F.col("reason").isNotNull())
        ),
        lambda: _land_latest(
            warehouse.raw_quotes,
            filter_usable_sheets(sheets).withColumnRenamed("request_date", "feed_date"),
        ),
    )


def compact_raw_zone(raw: DataFrame, output_path: str) -> DataFrame:
    """Write all rows of each source day's latest landing to the new directory `output_path`, leaving `raw` unchanged.

    Returns, per source and day, the row count read back from the output and the counts of dropped landings and rows.
    """
    row_counts = raw.groupBy(*LANDING_KEY).agg(F.count("*").alias("rows"))
    latest_landings = broadcast_if_small(
        row_counts.groupBy(*FEED_DAY_KEY).agg(
            F.max("landed_at").alias("landed_at"),
            (F.count("*") - 1).alias("dropped_landings"),
            (F.sum("rows") - F.max_by("rows", "landed_at")).alias("dropped_rows"),
        )
    )
    latest_quotes = raw.join(latest_landings, list(LANDING_KEY), "left_semi").hint(
        "rebalance", "feed_date"
    )
    with write_settings(raw.sparkSession):
        latest_quotes.sortWithinPartitions("feed_date", "source_id").write.partitionBy(
            "feed_date"
        ).parquet(output_path)

    compacted = raw.sparkSession.read.schema(raw.schema).parquet(output_path)
    return (
        compacted.groupBy(*LANDING_KEY)
        .agg(F.count("*").alias("kept_rows"))
        .join(latest_landings, list(LANDING_KEY))
    )


def write_raw_zone_sketches(
    warehouse: Warehouse, raw: DataFrame, days: date | DateRange = ALL_DAYS
) -> None:
    """Write sketches per currency code and day, so any period can be profiled without scanning the raw rows."""
    sketches = checkpoint_df(
        build_daily_quote_sketches(raw.where(DateRange.of(days).covers("feed_date")))
    )
    warehouse.quote_sketches.replace(sketches.select("feed_date").distinct(), sketches)


def _land_latest(raw_table: Table, sheets: DataFrame) -> None:
    latest_sheets = _get_latest_sheets(sheets).withColumn("landed_at", F.lit(utc_now()))
    if existing_partitions := raw_table.partitions_of(sheets):
        latest_sheets = checkpoint_df(
            _drop_superseded_sheets(
                latest_sheets, raw_table.read_partitions(existing_partitions)
            )
        )
        raw_table.replace(
            latest_sheets.select(*FEED_DAY_KEY), explode_quotes(latest_sheets)
        )
    else:
        raw_table.overwrite_partitions(explode_quotes(latest_sheets))


def _get_latest_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest sheet per source day, avoiding a shuffle for source days with only one sheet.

    Duplicates are detected from the key columns alone. If there are too many to broadcast, all sheets are ranked.
    """
    # Wrap the key in a struct to make the join null-safe, matching how a window partitions null keys.
    join_key = F.struct(*FEED_DAY_KEY)
    sheet_counts = sheets.groupBy(*FEED_DAY_KEY).count()
    duplicate_keys = checkpoint_df(
        sheet_counts.where(F.col("count") > 1).select(join_key.alias("refetched"))
    )
    if not fits_broadcast(duplicate_keys.count()):
        return latest_version(sheets, FEED_DAY_KEY, FETCH_ORDER)
    duplicate_keys = F.broadcast(duplicate_keys)
    join_condition = join_key == F.col("refetched")
    deduplicated = latest_version(
        sheets.join(duplicate_keys, join_condition, "left_semi"),
        FEED_DAY_KEY,
        FETCH_ORDER,
    )
    return sheets.join(duplicate_keys, join_condition, "left_anti").union(deduplicated)


def _drop_superseded_sheets(sheets: DataFrame, existing_quotes: DataFrame) -> DataFrame:
    """Drop sheets whose source day has already been landed from the same or a later fetch."""
    fetch_order = F.struct(*FETCH_ORDER)
    existing_fetches = (
        existing_quotes.select(*FEED_DAY_KEY, *FETCH_ORDER)
        .distinct()
        .select(*FEED_DAY_KEY, fetch_order.alias("standing"))
    )
    joined = sheets.join(existing_fetches, list(FEED_DAY_KEY), "left")
    return joined.where(
        F.col("standing").isNull() | (fetch_order > F.col("standing"))
    ).drop("standing")
