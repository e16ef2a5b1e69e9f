"""Joins for skewed data, where a single join key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, checkpoint_df, fits_broadcast

ROWS_PER_SALT = 2_000_000


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow `lookup` with one row per join key. `how` must be an inner join or any left join type.

    A small lookup is broadcast. Otherwise, each hot key is salted in proportion to its row count, and only the lookup
    rows for those keys are replicated. The salt is a hash of the row, so it is deterministic across task retries.
    Adaptive query execution (AQE) alone is not enough: it does not optimize a skewed join if one side is an aggregate.
    """
    key, lookup = list(key), checkpoint_df(lookup)
    if fits_broadcast(lookup.count()):
        return df.join(F.broadcast(lookup), key, how)

    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts")
    )
    hot_keys = broadcast_if_small(salt_counts.where(F.col("salts") > 1))
    if hot_keys.isEmpty():
        return df.join(lookup, key, how)
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_lookup.drop("salts"), [*key, "salt"], how)
        .drop("salt")
    )
