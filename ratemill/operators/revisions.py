"""Revision history of quotes in the raw zone. A *quote* is one source's price for one currency on one day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, checkpoint_df
from ratemill.functions.rolling import SeriesColumns
from ratemill.schemas import FEED_DAY_KEY

QUOTE_KEY = (*FEED_DAY_KEY, "char_code")
REVISION_COLUMNS = (
    *QUOTE_KEY,
    "revision_no",
    "value",
    "valid_from",
    "valid_to",
    "landings",
)


def build_quote_revisions(
    raw: DataFrame, busy_rows: int = 1_000_000, slice_seconds: int = 60
) -> DataFrame:
    """Build an SCD Type 2 history of each quote's raw value, with a validity interval and landing count per revision.

    Duplicate quotes within a landing resolve to the max value. A source day with more than `busy_rows` rows is split
    into time slices that are processed in parallel, so a continuously polled source does not overload a single task.
    """
    quotes = raw.dropna(subset=["char_code", "value"])
    hot_keys = checkpoint_df(
        raw.groupBy(*FEED_DAY_KEY).count().where(F.col("count") > busy_rows)
    )
    if hot_keys.isEmpty():
        revisions = _collapse_runs(quotes, QUOTE_KEY)
    else:
        hot_keys = broadcast_if_small(hot_keys)
        regular_quotes, skewed_quotes = (
            quotes.join(hot_keys, list(FEED_DAY_KEY), how)
            for how in ("left_anti", "left_semi")
        )
        revisions = _collapse_runs(regular_quotes, QUOTE_KEY).unionByName(
            _find_runs_by_slice(skewed_quotes, slice_seconds)
        )
    return revisions.withColumn("revision_no", F.col("run_no").cast("int")).select(
        *REVISION_COLUMNS
    )


def _collapse_runs(quotes: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Collapse consecutive equal values into runs per key. All windows share an ordering, so only one sort is needed."""
    landed_at = F.col("landed_at")
    value = F.col("value")
    position = F.col("position")
    window = Window.partitionBy(*key).orderBy(landed_at, value)
    with_next_landing = quotes.withColumn(
        "next_landing", F.lead(landed_at).over(window)
    )
    landings = with_next_landing.where(
        ~landed_at.eqNullSafe(F.col("next_landing"))
    ).withColumns(
        {
            "position": F.row_number().over(window),
            "end": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            + 1,
            "starts_run": ~value.eqNullSafe(F.lag(value).over(window)),
        }
    )
    return landings.where("starts_run").select(
        *key,
        F.row_number().over(window).alias("run_no"),
        value,
        landed_at.alias("valid_from"),
        F.lead(landed_at).over(window).alias("valid_to"),
        (F.coalesce(F.lead(position).over(window), F.col("end")) - position).alias(
            "landings"
        ),
    )


def _find_runs_by_slice(quotes: DataFrame, slice_seconds: int) -> DataFrame:
    """Find runs per time slice, then merge across boundaries, which only a slice's first and last runs can cross."""
    landings = quotes.groupBy(*QUOTE_KEY, "landed_at").agg(
        F.max("value").alias("value")
    )
    sliced = landings.withColumn(
        "slice", F.floor(F.unix_seconds("landed_at") / slice_seconds)
    )
    runs = checkpoint_df(_collapse_runs(sliced, (*QUOTE_KEY, "slice")))
    is_boundary_run = (F.col("run_no") == 1) | F.col("valid_to").isNull()

    # `shift` is the offset that converts slice-local run numbers to run numbers for the whole day.
    series = SeriesColumns(QUOTE_KEY, "valid_from")
    continues_run = F.col("value").eqNullSafe(series.previous("value"))
    new_runs = (
        F.when(F.col("run_no") > 1, F.col("run_no") - 1)
        .when(continues_run, 0)
        .otherwise(1)
    )
    boundary_runs = runs.where(is_boundary_run).withColumn("new_runs", new_runs)
    boundary_runs = boundary_runs.withColumn(
        "shift", F.sum("new_runs").over(series.so_far) - F.col("run_no")
    )
    slice_offsets = boundary_runs.where(F.col("run_no") == 1).select(
        *QUOTE_KEY, "slice", "shift"
    )

    global_run_no = F.col("run_no") + F.col("shift")
    interior_runs = (
        runs.where(~is_boundary_run)
        .join(slice_offsets, [*QUOTE_KEY, "slice"])
        .withColumn("run_no", global_run_no)
        .drop("slice", "shift")
    )
    return interior_runs.unionByName(
        _merge_partial_runs(boundary_runs.withColumn("run_no", global_run_no))
    )


def _merge_partial_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge partial runs across slices. A run still open at the end of a slice is valid until the next run starts."""
    runs = partial_runs.groupBy(*QUOTE_KEY, "run_no", "value").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.sum("landings").alias("landings"),
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy(*QUOTE_KEY).orderBy("run_no")
    )
    return runs.withColumn("valid_to", F.coalesce("valid_to", next_start))
