"""Streaming ingestion of rate sheets and raw quotes."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small
from ratemill.operators import quotes
from ratemill.plans.chain import sync_raw_zone_to_marts
from ratemill.plans.landing import land_feed
from ratemill.plans.loading import load_landing_summaries, get_tracked_codes
from ratemill.schemas import FEED_DAY_KEY
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.journal import Journal
from ratemill.streaming.runner import run_available


def land_available(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Land the fetches that arrived since the last run. A late-arriving fetch never overwrites a newer one."""
    run_available(
        warehouse,
        "land_feed",
        fetches,
        lambda batch_df, _: land_feed(warehouse, batch_df),
    )


def chain_available(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Propagate the fetches that arrived since the last run to the raw zone, the rate table and both marts.

    Each stage syncs its table with the upstream table for every source day in the batch, whether or not that day
    changed. Replaying a batch after an interruption therefore completes any unfinished work.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        land_feed(warehouse, batch_df)
        feed_days = broadcast_if_small(
            batch_df.select(
                "source_id", F.col("request_date").alias("feed_date")
            ).distinct()
        )
        sync_raw_zone_to_marts(warehouse, warehouse.raw_quotes.matching(feed_days))

    run_available(warehouse, "chain", fetches, process_batch)


def load_available(
    warehouse: Warehouse, raw: DataFrame, codes: Sequence[str] | None = None
) -> None:
    """Load the raw quotes that arrived since the last run into the rate table.

    A landing can span several batches, and a late row can invalidate one that is already loaded, which restores the
    previous landing. Each batch's summaries are therefore stored, and every affected source day is revalidated.
    Summaries cover only `codes` (default: the warehouse's tracked codes), so a run with other codes starts over.
    """
    codes = codes or get_tracked_codes(warehouse)
    stream_name = f"load_rates_{zlib.crc32(repr(list(codes)).encode()):08x}"
    journal = Journal(
        warehouse, stream_name, quotes.LANDING_SUMMARY_SCHEMA, dated_by="feed_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_summaries = journal.record(
            quotes.summarize_landings(batch_df, codes), batch_id
        )
        summaries = journal.matching(
            broadcast_if_small(new_summaries.select(*FEED_DAY_KEY).distinct())
        )
        load_landing_summaries(
            warehouse,
            quotes.merge_landing_summaries(summaries, codes),
            codes,
            whole_days=True,
        )

    run_available(warehouse, stream_name, raw, process_batch)
