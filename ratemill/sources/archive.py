"""Readers for date-partitioned fetcher output: XML sheets, or quotes already stored as Parquet."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.functions.dates import ALL_DAYS, DateRange
from ratemill.schemas import QUOTE_TEXT
from ratemill.sources.sheets import QUOTE_FIELDS

SHEET_FILE_PATTERN = r"/(-?[0-9]+)_(-?[0-9]+)_(-?[0-9]+)_(-?[0-9]+|none)\.xml$"

# Spark assumes a 4 MB open cost per file, so a split holds about 32 files, even though sheets are only a few KB.
SPLITS_PER_TASK = 64


def scan_feed_xml(
    spark: SparkSession,
    root: str,
    days: date | DateRange = ALL_DAYS,
    source_id: int = 0,
) -> DataFrame:
    """Read `<root>/date=<day>/*.xml` in parallel and return one fetch record per file, as input for `land_feed`.

    Fetch metadata is parsed from file names like `<source>_<fetch>_<Unix microseconds>_<HTTP status or "none">.xml`.
    Any other file is treated as a successful fetch from `source_id` at its modification time. Spark skips zero-byte
    files, so an empty response should be saved as a blank line.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").load(root)
    has_filename_metadata = F.col("path").rlike(SHEET_FILE_PATTERN)

    def parse_filename_field(group_index: int, default: Column) -> Column:
        parsed = F.regexp_extract("path", SHEET_FILE_PATTERN, group_index).try_cast(
            "long"
        )
        return F.when(has_filename_metadata, parsed).otherwise(default)

    fetches = files.where(DateRange.of(days).covers("date")).select(
        parse_filename_field(2, F.xxhash64("path")).alias("fetch_id"),
        parse_filename_field(1, F.lit(source_id)).alias("source_id"),
        F.col("date").alias("request_date"),
        F.timestamp_micros(
            parse_filename_field(3, F.unix_micros("modificationTime"))
        ).alias("fetched_at"),
        parse_filename_field(4, F.lit(200)).cast("int").alias("http_status"),
        F.col("content").alias("body"),
    )
    num_partitions = max(
        fetches.rdd.getNumPartitions() // SPLITS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return fetches.coalesce(num_partitions)


def scan_raw(
    spark: SparkSession,
    root: str,
    days: date | DateRange = ALL_DAYS,
    source_id: int = 0,
) -> DataFrame:
    """Read one source's `<root>/currencies/date=<day>/*.parquet`, which use the feed's field names, as raw quotes.

    Each file is treated as one landing, with its modification time as `landed_at`.
    """
    fields = [f"`{name}`" for name in QUOTE_FIELDS]
    schema = ", ".join([*(f"{name} string" for name in fields), "date date"])
    quotes = (
        spark.read.schema(schema)
        .parquet(f"{root}/currencies")
        .where(DateRange.of(days).covers("date"))
    )
    raw_quotes = quotes.select(
        F.lit(source_id).cast("long"),
        "date",
        "_metadata.file_modification_time",
        *fields,
    )
    return raw_quotes.toDF(
        "source_id", "feed_date", "landed_at", *StructType.fromDDL(QUOTE_TEXT).names
    )
