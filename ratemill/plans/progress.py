"""Progress tracking for resumable jobs that process days in batches."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df, fits_broadcast
from ratemill.functions.dates import is_in_dates
from ratemill.operators.quotes import collect_currency_codes
from ratemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingBatch:
    """A batch of dates and their pending (`source_id`, `day`) pairs.

    `is_new` is true if the job has never completed any source on any of these dates.
    """

    days: list[date]
    source_days: DataFrame
    is_new: bool = False

    def select(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter `df` to the rows whose `source_id` and `date_col` belong to this batch."""
        batch_keys = self.source_days.select("source_id", F.col("day").alias(date_col))
        return (
            df.where(is_in_dates(date_col, self.days))
            .join(batch_keys, batch_keys.columns, "left_semi")
            .select(*df.columns)
        )

    def select_input(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter the job's own input like `select`. A new batch skips the join because all its sources are pending."""
        if self.is_new:
            return df.where(
                is_in_dates(date_col, self.days) & F.col("source_id").isNotNull()
            )
        return self.select(df, date_col)


def process_pending_days(
    warehouse: Warehouse,
    job_name: str,
    arrivals: DataFrame,
    process_batch: Callable[[PendingBatch], object],
    days_per_step: int | None = None,
) -> list[date]:
    """Call `process_batch` on the job's pending source days, oldest first, and return the dates processed.

    `arrivals` has three columns: the source, date and arrival time of each input row. A source day is marked complete
    only after its batch succeeds, along with its input row count, latest arrival time and a hash of the currency list.
    An interrupted run therefore repeats at most one batch, and completed days are reprocessed only when their input or
    the currencies change. `process_batch` must be idempotent. Without `days_per_step`, all days run as one batch.
    """
    if days_per_step is not None and days_per_step < 1:
        raise ValueError("A step must cover at least one day.")
    currency_hash = F.xxhash64(
        F.lit(repr(collect_currency_codes(warehouse.currencies.read())))
    )
    input_stats = (
        arrivals.toDF("source_id", "day", "arrived_at")
        .groupBy("source_id", "day")
        .agg(
            F.count("*").alias("input_rows"),
            F.max("arrived_at").alias("last_input_at"),
            currency_hash.alias("currencies"),
        )
    )
    completed = warehouse.finished_days.read().where(F.col("job") == job_name)
    pending = checkpoint_df(
        input_stats.join(completed, input_stats.columns, "left_anti").withColumn(
            "job", F.lit(job_name)
        )
    )
    counts_by_day = dict(pending.groupBy("day").count().collect())
    days = sorted(counts_by_day)
    log.info("%s: %d days to do", job_name, len(days))
    batch_size = days_per_step or max(len(days), 1)
    for start in range(0, len(days), batch_size):
        batch_days = days[start : start + batch_size]
        source_days = pending.where(F.col("day").between(batch_days[0], batch_days[-1]))
        is_new = completed.where(is_in_dates("day", batch_days)).isEmpty()
        process_batch(
            PendingBatch(
                batch_days,
                (
                    F.broadcast(source_days)
                    if fits_broadcast(sum(map(counts_by_day.get, batch_days)))
                    else source_days
                ),
                is_new,
            )
        )
        warehouse.finished_days.append(source_days)
        log.info("%s: finished %s to %s", job_name, batch_days[0], batch_days[-1])
    return days
