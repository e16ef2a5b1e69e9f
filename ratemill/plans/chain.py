"""End-to-end pipeline from fetched sheets through the raw zone and the rate table to both marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df, create_small_df
from ratemill.functions.dates import ALL_DAYS, DateRange, utc_now
from ratemill.operators.directory import build_currency_directory
from ratemill.operators.quotes import get_latest_valid_rates, summarize_landings
from ratemill.plans.landing import land_feed
from ratemill.plans.loading import load_rates, load_landing_summaries, get_tracked_codes
from ratemill.plans.marts import update_marts
from ratemill.plans.progress import PendingBatch, process_pending_days
from ratemill.schemas import SERIES_KEY
from ratemill.sources.warehouse import Warehouse


def run_pipeline(
    warehouse: Warehouse, fetches: DataFrame, days: date | DateRange = ALL_DAYS
) -> None:
    """Land a date range, load rates for the tracked currencies from the stored raw zone, and update both marts.

    The raw zone is the source of truth: a source day whose latest usable sheet is rejected has no rates, even if a
    previous run loaded an older sheet. The result is therefore independent of how fetches are split across runs.
    """
    land_feed(warehouse, fetches, days)
    sync_raw_zone_to_marts(
        warehouse,
        warehouse.raw_quotes.read().where(DateRange.of(days).covers("feed_date")),
    )


def load_to_marts(
    warehouse: Warehouse,
    raw: DataFrame,
    days: date | DateRange = ALL_DAYS,
    codes: Sequence[str] | None = None,
) -> None:
    """Load new and corrected days from a raw zone and propagate them to both marts."""
    update_marts(warehouse, load_rates(warehouse, raw, days, codes))


def catch_up(
    warehouse: Warehouse,
    fetches: DataFrame,
    days: DateRange = ALL_DAYS,
    days_per_step: int | None = None,
) -> list[date]:
    """Run the pipeline for unfinished or refetched source days, and return the dates processed.

    Progress is stored in the warehouse, so calling this again resumes a run that was interrupted at any point.
    """

    def process_batch(batch: PendingBatch) -> None:
        land_feed(warehouse, batch.select_input(fetches, "request_date"))
        sync_raw_zone_to_marts(
            warehouse, batch.select(warehouse.raw_quotes.read(), "feed_date")
        )

    arrivals = fetches.where(days.covers("request_date")).select(
        "source_id", "request_date", "fetched_at"
    )
    return process_pending_days(
        warehouse, "catch_up", arrivals, process_batch, days_per_step
    )


def sync_raw_zone_to_marts(warehouse: Warehouse, raw: DataFrame) -> None:
    """Sync the rate table and both marts with `raw`, which holds complete source days from the warehouse's raw zone."""
    codes = get_tracked_codes(warehouse)
    update_marts(
        warehouse,
        load_landing_summaries(
            warehouse, summarize_landings(raw, codes), codes, whole_days=True
        ),
    )


def onboard_currencies(
    warehouse: Warehouse, raw: DataFrame, codes: Sequence[str]
) -> None:
    """Add `codes` to the currency table under their most common names, and backfill their rates and marts from `raw`.

    Only quotes for these codes are considered, including when validating a landing. Existing currencies and rates
    are left unchanged, so the job is idempotent and a rerun completes an interrupted run.
    """
    existing = warehouse.currencies.read()
    directory = build_currency_directory(
        raw.where(F.col("char_code").isin(list(codes))), existing
    )
    requested = create_small_df(
        warehouse.spark, [(code,) for code in set(codes)], "char_code string"
    )
    warehouse.currencies.append(
        requested.join(existing, "char_code", "left_anti").join(
            directory, "char_code", "left"
        )
    )

    rates, rejected_landings = get_latest_valid_rates(raw, codes)
    rates = checkpoint_df(rates.withColumn("loaded_at", F.lit(utc_now())))
    warehouse.refused_landings.append_new(rejected_landings)
    warehouse.rates.append_new(rates)
    update_marts(warehouse, rates, SERIES_KEY)
