"""Time series operators for date gaps, stale prices, decimal shifts and lot size changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import repartition_by_key
from ratemill.functions.rolling import RATE_SERIES, SeriesColumns
from ratemill.operators.returns import filter_positive_prices
from ratemill.schemas import SERIES_KEY, SOURCE_DAY_KEY


def with_run_number(
    df: DataFrame, continues_run: Column, series: SeriesColumns = RATE_SERIES
) -> DataFrame:
    """Add a 1-based `run_no` per series that increments on each row where `continues_run` is false or null."""
    flagged = df.withColumn("run_no", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run_no", F.sum("run_no").over(series.so_far))


def collect_series_histories(df: DataFrame, value: Column) -> DataFrame:
    """Aggregate each series into one row of date-ordered `dates` and `values` arrays (at most one entry per day)."""
    history = F.sort_array(F.collect_list(F.struct("rate_date", value.alias("value"))))
    return (
        df.groupBy(*SERIES_KEY)
        .agg(history.alias("history"))
        .select(
            *SERIES_KEY,
            F.col("history.rate_date").alias("dates"),
            F.col("history.value").alias("values"),
        )
    )


def find_rate_gaps(rates: DataFrame) -> DataFrame:
    """Find ranges of missing calendar days within each series.

    `source_days` counts the gap days on which the source quoted other currencies, so 0 indicates a full source outage.
    """
    day = F.col("rate_date")
    gaps = rates.select(
        *SERIES_KEY,
        F.date_add(RATE_SERIES.previous(day), 1).alias("gap_start"),
        F.date_sub(day, 1).alias("gap_end"),
    ).where(F.col("gap_start") <= F.col("gap_end"))
    missing_days = gaps.withColumn(
        "rate_date", F.explode(F.sequence("gap_start", "gap_end"))
    )
    quoted_days = (
        rates.select(*SOURCE_DAY_KEY).distinct().withColumn("quoted", F.lit(True))
    )
    return (
        missing_days.join(quoted_days, list(SOURCE_DAY_KEY), "left")
        .groupBy(*gaps.columns)
        .agg(
            F.count("*").cast("int").alias("missing_days"),
            F.count("quoted").cast("int").alias("source_days"),
        )
    )


def stale_runs(rates: DataFrame, min_rows: int = 7) -> DataFrame:
    """Find runs of at least `min_rows` consecutive rows with the same price. `ongoing` flags a run ending the series."""
    price = F.col("rate_per_unit")
    flagged = repartition_by_key(rates, SERIES_KEY).withColumn(
        "is_last", F.lead("rate_date").over(RATE_SERIES.window).isNull()
    )
    runs = (
        with_run_number(flagged, price == RATE_SERIES.previous(price))
        .where(price.isNotNull())
        .groupBy(*SERIES_KEY, "run_no")
        .agg(
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            F.count("*").cast("int").alias("row_count"),
            F.min(price).alias("rate_per_unit"),
            F.max("is_last").alias("ongoing"),
        )
    )
    return runs.where(F.col("row_count") >= min_rows).drop("run_no")


def find_decimal_shifts(rates: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find positive prices with a misplaced decimal point and compute their `repaired_rate`.

    A price is shifted by `places` if dividing it by that power of ten brings it within the relative `tolerance` of
    both the previous and next positive prices. Persistent level changes, such as redenominations, are not flagged.
    """
    price = F.col("rate_per_unit").cast("double")
    places = F.col("places")
    with_neighbours = filter_positive_prices(rates).withColumns(
        {
            "previous_rate": RATE_SERIES.previous("rate_per_unit"),
            "next_rate": F.lead("rate_per_unit").over(RATE_SERIES.window),
        }
    )
    repaired_rate = price / F.pow(F.lit(10.0), places)
    near_previous = F.abs(repaired_rate / F.col("previous_rate") - 1) < tolerance
    near_next = F.abs(repaired_rate / F.col("next_rate") - 1) < tolerance
    return (
        with_neighbours.withColumn(
            "places", F.rint(F.log10(price / F.col("previous_rate"))).cast("int")
        )
        .where((places != 0) & near_previous & near_next)
        .select(
            *SERIES_KEY,
            "rate_date",
            "previous_rate",
            "rate_per_unit",
            "next_rate",
            places,
        )
        .withColumn("repaired_rate", repaired_rate)
    )


def build_lot_size_periods(rates: DataFrame) -> DataFrame:
    """Build the validity periods of each series' lot sizes. The last period is open-ended."""
    nominal = F.col("nominal")
    runs = (
        with_run_number(
            rates.where(nominal.isNotNull()), nominal == RATE_SERIES.previous(nominal)
        )
        .groupBy(*SERIES_KEY, "run_no", nominal)
        .agg(
            F.min("rate_date").alias("valid_from"),
            F.count("*").cast("int").alias("row_count"),
        )
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("valid_from")
    return runs.select(
        *SERIES_KEY,
        "valid_from",
        F.date_sub(F.lead("valid_from").over(window), 1).alias("valid_to"),
        nominal,
        F.lag(nominal).over(window).alias("previous_nominal"),
        "row_count",
    )


def fill_calendar(rates: DataFrame) -> DataFrame:
    """Forward-fill prices for every calendar day between each series' first and last positive price."""
    days_valid = F.coalesce(
        F.datediff(F.lead("rate_date").over(RATE_SERIES.window), "rate_date"), F.lit(1)
    )
    quotes = (
        filter_positive_prices(rates)
        .withColumn("days_valid", days_valid)
        .withColumnRenamed("rate_date", "quoted_date")
    )
    return quotes.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), F.col("days_valid") - 1))
    ).select(
        *SERIES_KEY,
        F.date_add("quoted_date", "age_days").alias("rate_date"),
        "rate_per_unit",
        "quoted_date",
        "age_days",
    )
