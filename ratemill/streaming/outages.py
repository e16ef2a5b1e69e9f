"""Outage detection on the fetch log. An outage is a session of one source's failed requests separated by short gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, broadcast_with_dates
from ratemill.functions.dates import DateRange, utc_date
from ratemill.functions.rolling import SeriesColumns
from ratemill.operators.series import with_run_number
from ratemill.schemas import OUTAGES
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.journal import Journal
from ratemill.streaming.runner import run_available

MAX_GAP_MICROS = 30 * 60 * 1_000_000


def update_outages(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Update the outage table. A late-arriving failure may extend an outage or merge two into one.

    Failures in the same fixed 30-minute slot always belong to the same outage, so each batch is pre-aggregated by
    slot. This leaves at most 48 rows per source and day to sessionize, however often a source fails. Only the new
    slots and those of adjacent stored outages are sessionized again.
    """
    journal = Journal(
        warehouse, "failure_slots", f"{OUTAGES}, slot bigint, day date", dated_by="day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_slots, days = broadcast_with_dates(
            journal.record(_with_day(_merge_outages(batch_df, "slot")), batch_id), "day"
        )
        if not days:
            return
        # A two-day lookback covers the gap before a failure in any time zone.
        date_range = DateRange(start=days[0] - timedelta(2))
        adjacent_outages = broadcast_if_small(
            _find_adjacent_outages(warehouse.outages.read(date_range), new_slots)
        )
        slots = (
            _with_slots(adjacent_outages, 0)
            .select("source_id", "slot")
            .union(new_slots.select("source_id", "slot"))
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(
                adjacent_outages, ["source_id", "last_failed_at"], "left_semi"
            )

        warehouse.outages.sync(
            _sessionize_outages(
                _merge_outages(journal.matching(_with_day(slots)), "slot")
            ),
            date_range,
            filter_affected,
        )

    run_available(warehouse, "outages", _failures_to_outages(fetches), process_batch)


def _slot(timestamp_col: str) -> Column:
    return F.floor(F.unix_micros(timestamp_col) / MAX_GAP_MICROS)


def _with_day(slots: DataFrame) -> DataFrame:
    return slots.withColumn(
        "day", utc_date(F.timestamp_micros(F.col("slot") * MAX_GAP_MICROS))
    )


def _with_slots(outages: DataFrame, padding: int) -> DataFrame:
    """Explode each outage into one row per slot it spans, plus `padding` slots on either side."""
    slot_range = F.sequence(
        _slot("first_failed_at") - padding, _slot("last_failed_at") + padding
    )
    return outages.withColumn("slot", F.explode(slot_range))


def _find_adjacent_outages(outages: DataFrame, slots: DataFrame) -> DataFrame:
    intervals = outages.select("source_id", "first_failed_at", "last_failed_at")
    return (
        _with_slots(intervals, 1)
        .join(slots, ["source_id", "slot"], "left_semi")
        .drop("slot")
        .distinct()
    )


def _failures_to_outages(fetches: DataFrame) -> DataFrame:
    """Convert each failed fetch into a single-failure outage."""
    status = F.col("http_status")
    fetched_at = F.col("fetched_at")
    return fetches.where(status.isNull() | (status >= 400)).select(
        "source_id",
        _slot("fetched_at").alias("slot"),
        fetched_at.alias("first_failed_at"),
        fetched_at.alias("last_failed_at"),
        F.lit(1).alias("failures"),
        status.isNull().cast("int").alias("no_response"),
    )


def _merge_outages(outages: DataFrame, group_col: str) -> DataFrame:
    return outages.groupBy("source_id", group_col).agg(
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failures").alias("failures"),
        F.sum("no_response").alias("no_response"),
    )


def _sessionize_outages(slots: DataFrame) -> DataFrame:
    series_cols = SeriesColumns(("source_id",), "slot")
    gap_micros = F.unix_micros("first_failed_at") - series_cols.previous(
        F.unix_micros("last_failed_at")
    )
    return _merge_outages(
        with_run_number(slots, gap_micros <= MAX_GAP_MICROS, series_cols), "run_no"
    )
