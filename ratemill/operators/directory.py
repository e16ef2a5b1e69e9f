"""Derive a currency directory from source quotes, for use in extending the currency table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_well_formed_code() -> Column:
    """Check whether `char_code` is exactly three uppercase ASCII letters."""
    return F.col("char_code").rlike(r"\A[A-Z]{3}\z")


def build_currency_directory(raw_quotes: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return each quoted code with its numeric code, name, `source_count`, and `well_formed` and `tracked` flags.

    The numeric code and name each take the value reported by the most sources, or null if no source reports one. A
    source counts once per value regardless of how often it is loaded, and ties go to the value that sorts first.
    """
    field_map = F.create_map(
        *(
            item
            for name in ("char_code", "num_code", "name")
            for item in (F.lit(name), name)
        )
    )
    field_values = raw_quotes.select(
        "char_code", "source_id", F.explode(field_map).alias("field", "spelling")
    ).dropna()
    value_counts = field_values.groupBy("char_code", "field", "spelling").agg(
        F.count_distinct("source_id").alias("votes")
    )

    def most_common_value(field: str) -> Column:
        return F.min(
            F.when(F.col("field") == field, F.struct(-F.col("votes"), "spelling"))
        )["spelling"].alias(field)

    directory = value_counts.groupBy("char_code").agg(
        most_common_value("num_code"),
        most_common_value("name"),
        F.max("votes").alias("source_count"),
    )
    tracked_codes = currencies.select("char_code", F.lit(True).alias("tracked"))
    flagged = directory.withColumn("well_formed", is_well_formed_code())
    return flagged.join(tracked_codes, "char_code", "left").fillna(False, "tracked")
