"""Operators over stored fetches: quote extraction, delivery failure reports and schema drift detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.dates import is_weekend
from ratemill.operators.versions import latest_version
from ratemill.sources.sheets import validate_sheets, count_sheet_fields, parse_sheets

FETCH_ORDER = ("fetched_at", "fetch_id")
REQUEST_DAY_KEY = ("source_id", "request_date")


def filter_usable_sheets(sheets: DataFrame) -> DataFrame:
    """Keep the parsed fetches that contain a sheet with at least one quote."""
    return sheets.where(F.col("reason").isNull())


def explode_quotes(sheets: DataFrame) -> DataFrame:
    """Explode parsed sheets into one row of raw strings per quote, with a 1-based `quote_no`."""
    passthrough_cols = [name for name in sheets.columns if name != "quotes"]
    quotes = sheets.select(
        *passthrough_cols, F.posexplode("quotes").alias("position", "quote")
    )
    return quotes.select(
        *passthrough_cols, (F.col("position") + 1).alias("quote_no"), "quote.*"
    )


def explode_feed_xml(fetches: DataFrame) -> DataFrame:
    """Explode usable fetches into one row of raw strings per quote, with the sheet's declared date as `document_date`."""
    return explode_quotes(
        filter_usable_sheets(parse_sheets(fetches)).withColumn(
            "document_date", _parse_document_date()
        )
    )


def find_rejected_days(fetches: DataFrame) -> DataFrame:
    """Return each source and request date for which every fetch was unusable, with the last attempt's rejection reason."""
    daily_stats = (
        validate_sheets(fetches)
        .groupBy(*REQUEST_DAY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count("reason").alias("failures"),
            F.max(F.struct(*FETCH_ORDER, "reason")).alias("last"),
        )
    )
    rejected_days = daily_stats.where(F.col("failures") == F.col("attempts"))
    return rejected_days.select(
        *REQUEST_DAY_KEY,
        "attempts",
        F.col("last.fetch_id").alias("last_fetch_id"),
        "last.reason",
    )


def compute_fetch_reliability(fetches: DataFrame) -> DataFrame:
    """Count each source's total and unusable fetches, and its days requested, delivered and delivered on the first try."""
    first_attempt = F.min(F.struct(*FETCH_ORDER, "reason"))
    daily_stats = (
        validate_sheets(fetches)
        .groupBy(*REQUEST_DAY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count("reason").alias("failures"),
            first_attempt["reason"].isNull().alias("at_first_try"),
        )
    )
    return daily_stats.groupBy("source_id").agg(
        F.sum("attempts").alias("fetches"),
        F.sum("failures").alias("unusable_fetches"),
        F.count("*").alias("requested_days"),
        F.count_if(F.col("failures") < F.col("attempts")).alias("delivered_days"),
        F.count_if("at_first_try").alias("first_try_days"),
    )


def find_misdated_sheets(fetches: DataFrame) -> DataFrame:
    """Return each source and request date whose latest usable sheet declares a different date.

    These sheets are still loaded under the request date, so stale prices appear current and produce zero returns.
    This is expected on weekends (`on_weekend`); on other days it suggests a holiday or a stale feed.
    """
    dated_sheets = filter_usable_sheets(validate_sheets(fetches)).withColumn(
        "document_date", _parse_document_date()
    )
    latest_sheets = latest_version(dated_sheets, REQUEST_DAY_KEY, FETCH_ORDER)
    return latest_sheets.where(F.col("document_date") != F.col("request_date")).select(
        *REQUEST_DAY_KEY,
        "fetch_id",
        "document_date",
        F.datediff("request_date", "document_date").alias("age_days"),
        is_weekend("request_date").alias("on_weekend"),
    )


def detect_schema_drift(fetches: DataFrame) -> DataFrame:
    """Count each source's quotes with and without each field, and report when the field was first and last seen."""
    # Field names are never empty, so use the empty string as a sentinel key to count all quotes in the same pass.
    total_count_entry = F.create_map(F.lit(""), F.col("quote_count"))
    field_counts = (
        filter_usable_sheets(count_sheet_fields(fetches))
        .select(
            *REQUEST_DAY_KEY,
            F.explode(F.map_concat("field_counts", total_count_entry)).alias(
                "field", "quotes"
            ),
        )
        .groupBy("source_id", "field")
        .agg(
            F.sum("quotes").alias("quotes_with"),
            F.min("request_date").alias("first_date"),
            F.max("request_date").alias("last_date"),
        )
    )
    missing_count = F.max("quotes_with").over(Window.partitionBy("source_id")) - F.col(
        "quotes_with"
    )
    drift = field_counts.withColumn("quotes_without", missing_count).where(
        F.col("field") != ""
    )
    return drift.select(
        "source_id", "field", "quotes_with", "quotes_without", "first_date", "last_date"
    )


def _parse_document_date() -> Column:
    """Parse `sheet_date` as dd.MM.yyyy, returning null if it is malformed or not a valid date."""
    pattern = r"\A([0-9]{2})\.([0-9]{2})\.((?!0000)[0-9]{4})\z"
    raw_date = F.col("sheet_date")
    return F.when(
        raw_date.rlike(pattern),
        F.regexp_replace(raw_date, pattern, "$3-$2-$1").try_cast("date"),
    )
