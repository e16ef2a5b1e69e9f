"""Readers for the input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ratemill import schemas

DECLARED_SCHEMAS = {
    "currencies": schemas.CURRENCIES,
    "feed_sources": schemas.FEED_SOURCES,
    "feed_documents": schemas.FEED_DOCUMENTS,
    "raw_quotes": schemas.RAW_QUOTES,
    "rates": schemas.RATES,
    "weekly_versions": schemas.WEEKLY_VERSIONS,
    "volatility_versions": schemas.VOLATILITY_VERSIONS,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if another system owns it (such as `events`)."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[table])
        if table in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema. New files are picked up as they arrive."""
    reader = spark.readStream.schema(DECLARED_SCHEMAS[table])
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams reject a path to a single file, but accept a glob that matches either a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
