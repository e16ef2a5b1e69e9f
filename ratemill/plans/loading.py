"""Jobs that load the raw zone into the rate table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.dates import ALL_DAYS, DateRange, utc_now
from ratemill.operators import quotes
from ratemill.plans.progress import PendingBatch, process_pending_days
from ratemill.schemas import FEED_DAY_KEY, LANDING_KEY, TRACKED_CODES
from ratemill.session import run_concurrently
from ratemill.sources.tables import Table
from ratemill.sources.warehouse import Warehouse


def get_tracked_codes(warehouse: Warehouse) -> tuple[str, ...]:
    """Return the codes in the warehouse's currency table, which jobs load by default."""
    return quotes.collect_currency_codes(warehouse.currencies.read())


def load_rates(
    warehouse: Warehouse,
    raw: DataFrame,
    days: date | DateRange = ALL_DAYS,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite each source day's rates with its latest valid landing, and return the source days replaced.

    Numbers and keys are validated before any write, and rejected landings are recorded. A source day is replaced in
    full, so currencies missing from the new landing are deleted. Landings older than one already loaded are skipped,
    so replaying an old file cannot revert a correction. A rerun changes only `loaded_at`.
    """
    codes = codes or get_tracked_codes(warehouse)
    summaries = quotes.summarize_landings(
        raw.where(DateRange.of(days).covers("feed_date")), codes
    )
    return load_landing_summaries(warehouse, summaries, codes, whole_days=False)


def load_landing_summaries(
    warehouse: Warehouse, summaries: DataFrame, codes: Sequence[str], whole_days: bool
) -> DataFrame:
    """Validate landing summaries, record rejects, load the latest valid landings and return the source days replaced.

    With `whole_days`, the summaries are treated as complete for their source days and override any previous load:
    a source day with only rejected landings has its rates deleted.
    """
    landings = checkpoint_df(
        quotes.validate_landings(summaries, get_tracked_codes(warehouse), codes)
    )
    valid_landings = landings.where(F.col("reason").isNull())
    if not whole_days:
        valid_landings = _drop_superseded_landings(
            valid_landings, warehouse.loaded_landings
        )
    replaced_days = quotes.source_days(
        landings if whole_days else valid_landings
    ).distinct()
    latest_landings = quotes.get_latest_valid_landings(valid_landings)
    rates = quotes.extract_landing_rates(latest_landings, codes).withColumn(
        "loaded_at", F.lit(utc_now())
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.refused_landings.append_new(
            quotes.refused_landings(landings)
        ),
        lambda: warehouse.loaded_landings.append_new(latest_landings),
        lambda: warehouse.rates.replace(replaced_days, rates),
    )
    return replaced_days


def backfill_rates(
    warehouse: Warehouse,
    raw: DataFrame,
    days: DateRange = ALL_DAYS,
    days_per_step: int | None = None,
    codes: Sequence[str] | None = None,
) -> list[date]:
    """Load the source days in a date range that are new or re-landed since their last load, and return their dates."""

    def load_batch(batch: PendingBatch) -> None:
        load_rates(warehouse, batch.select(raw, "feed_date"), ALL_DAYS, codes)

    arrivals = raw.where(days.covers("feed_date")).select(*LANDING_KEY)
    return process_pending_days(
        warehouse, "backfill_rates", arrivals, load_batch, days_per_step
    )


def quarantine_quotes(
    warehouse: Warehouse,
    raw: DataFrame,
    days: date | DateRange = ALL_DAYS,
    codes: Sequence[str] | None = None,
) -> None:
    """Quarantine tracked quotes with unparseable numbers, replacing previous results for the source days checked.

    Falls back to `TRACKED_CODES` if no codes are given and the warehouse has no currencies.
    """
    quotes_in_range = raw.where(DateRange.of(days).covers("feed_date"))
    rejected_quotes = quotes.get_rejected_quotes(
        quotes_in_range, codes or get_tracked_codes(warehouse) or TRACKED_CODES
    )
    warehouse.quarantined_quotes.replace(
        quotes_in_range.select(*FEED_DAY_KEY).distinct(), rejected_quotes
    )


def _drop_superseded_landings(landings: DataFrame, loaded_landings: Table) -> DataFrame:
    partitions = loaded_landings.partitions_of(landings)
    if not partitions:
        return landings
    latest_loaded = (
        loaded_landings.read_partitions(partitions)
        .groupBy(*FEED_DAY_KEY)
        .agg(F.max("landed_at").alias("newest"))
    )
    joined = landings.join(latest_loaded, list(FEED_DAY_KEY), "left")
    return checkpoint_df(
        joined.where(F.col("landed_at") >= F.coalesce("newest", "landed_at")).drop(
            "newest"
        )
    )
