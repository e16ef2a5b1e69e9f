"""Streaming jobs that update marts incrementally. A rate may arrive arbitrarily late and may correct an earlier one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.dates import week_start
from ratemill.functions.returns import TRUNCATED
from ratemill.operators.bars import weekly_rates
from ratemill.operators.changes import AffectedRanges
from ratemill.operators.versions import latest_version
from ratemill.operators.volatility import with_scores
from ratemill.plans.marts import CONTEXT_ROWS
from ratemill.schemas import RATE_KEY, SERIES_KEY
from ratemill.session import run_concurrently
from ratemill.sources.indexed import IndexedRates
from ratemill.sources.tables import TableLayout, Table
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.journal import merge_prices
from ratemill.streaming.runner import run_available

PRICE_COLUMNS = "source_id bigint, rate_date date, char_code string, rate_per_unit decimal(10,4), loaded_at timestamp"
BATCHES_PER_COMPACTION = 8


def update_weekly_bars(warehouse: Warehouse, rates: DataFrame) -> None:
    """Update the weekly mart: store incoming prices partitioned by week, and upsert the bars of the affected weeks."""
    layout = TableLayout(f"{PRICE_COLUMNS}, week date", RATE_KEY, partition_by="week")
    price_table = warehouse.open(Table, "ops", "bar_prices", layout)

    def upsert_bars(merged: DataFrame) -> None:
        bars = weekly_rates(merged, F.bool_or("is_new").alias("is_touched"))
        week_starts = [week for (week,) in merged.select("week").distinct().collect()]
        warehouse.weekly.upsert(bars.where("is_touched"), week_starts)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merged = checkpoint_df(merge_prices(price_table, batch_df))
        run_concurrently(
            warehouse.spark,
            lambda: price_table.overwrite_partitions(merged),
            lambda: upsert_bars(merged),
        )

    run_available(
        warehouse,
        "weekly_bars",
        rates.withColumn("week", week_start("rate_date")),
        process_batch,
    )


def update_alerts(warehouse: Warehouse, rates: DataFrame) -> None:
    """Keep the alert table in sync with the anomalies in all rates received so far.

    Each batch scores its own rates and the 30 rows after them. New or changed alerts are upserted, and alerts
    invalidated by a late-arriving rate are deleted.
    """
    price_table = warehouse.open(
        IndexedRates,
        "ops",
        "alert_prices",
        TableLayout(PRICE_COLUMNS, RATE_KEY, "rate_date"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        price_table.overwrite_partitions(merge_prices(price_table, batch_df))
        ranges = AffectedRanges.of(
            batch_df, SERIES_KEY, price_table.calendar(), CONTEXT_ROWS
        )
        anomalies = with_scores(ranges.with_context(price_table.read())).where(
            F.col("is_due") & F.col("anomalous")
        )
        alerts = anomalies.withColumn(
            "daily_return_pct", TRUNCATED.as_pct(F.col("return_steps"))
        )
        warehouse.alerts.sync(alerts, ranges.days, ranges.select)

    run_available(warehouse, "alerts", rates, process_batch)


def update_latest_rates(warehouse: Warehouse, rates: DataFrame) -> None:
    """Maintain the two latest prices by date for each series. For duplicate dates, the later batch wins.

    The target table is the only state needed. Each batch reads it once, and it is compacted at fixed intervals.
    """
    target = warehouse.latest_rates

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = latest_version(
            batch_df.dropna(subset="rate_per_unit"),
            RATE_KEY,
            ["loaded_at", "rate_per_unit"],
        )
        incoming = checkpoint_df(_unpivot_latest_rates(_to_latest_rates(deduplicated)))
        existing = _unpivot_latest_rates(
            target.read().join(incoming, list(SERIES_KEY), "left_semi")
        )
        target.upsert(
            _to_latest_rates(
                incoming.unionByName(
                    existing.join(incoming, list(RATE_KEY), "left_anti")
                )
            )
        )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            target.compact()

    run_available(warehouse, "latest_rates", rates, process_batch)


def _to_latest_rates(prices: DataFrame) -> DataFrame:
    window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("rate_date"))
    latest_two = prices.withColumn("age", F.row_number().over(window)).where(
        F.col("age") <= 2
    )
    with_previous = latest_two.withColumns(
        {
            "previous_date": F.lead("rate_date").over(window),
            "previous_rate": F.lead("rate_per_unit").over(window),
        }
    )
    latest = with_previous.where(F.col("age") == 1).drop("age")
    return latest.withColumn(
        "rate_change", F.col("rate_per_unit") - F.col("previous_rate")
    )


def _unpivot_latest_rates(latest_rates: DataFrame) -> DataFrame:
    stacked = F.stack(
        F.lit(2), "rate_date", "rate_per_unit", "previous_date", "previous_rate"
    )
    return latest_rates.select(
        *SERIES_KEY, stacked.alias("rate_date", "rate_per_unit")
    ).dropna(subset="rate_date")
