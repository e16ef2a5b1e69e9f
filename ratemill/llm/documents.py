"""Helpers for building document keys and joining per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, checkpoint_df


def document_key(*extra_cols: Column) -> Column:
    """Build a join `key` from `doc_id` and a hash of `text` and `extra_cols`. Handles null and duplicate ids."""
    return F.struct(
        "doc_id",
        F.xxhash64(F.col("text").isNull(), "text", *extra_cols).alias("content"),
    ).alias("key")


def extract_domain(source_col: str) -> Column:
    """Extract the lowercase host, without `www.` or a port, from a column of URLs or site names; null if absent."""
    host = F.regexp_extract(
        F.lower(source_col),
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.nullif(F.trim(host), F.lit(""))


def nest_document(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each document in a `row` struct to avoid column name collisions with `extra_cols`."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unnest_document(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing existing columns of the same name in place."""
    # In a single select, a name inside a lambda would resolve to the newly unnested column of that name.
    df = df.select("row", *(column.alias(name) for name, column in result_cols.items()))
    new_cols = {name: df[name] for name in result_cols}
    doc_cols = [
        new_cols.pop(name.lower(), df["row"][name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*doc_cols, *new_cols.values())


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and remove its upstream shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint_df(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed


def join_checkpointed(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join with `right_df`, which grows with the corpus and is therefore unsuitable for broadcasting.

    It is checkpointed first because AQE splits skewed join partitions only if neither side is an aggregate.
    """
    return left_df.join(checkpoint_and_clean_shuffle(right_df), join_key, how)


def with_findings(
    df: DataFrame, findings: DataFrame, value_col: Column, how: str = "left"
) -> DataFrame:
    """Add a `findings` array with the sorted, distinct values of `value_col` per `key`; null for unmatched keys."""
    findings_by_key = findings.groupBy("key").agg(
        F.sort_array(F.collect_set(value_col)).alias("findings")
    )
    return join_checkpointed(df, findings_by_key, "key", how)


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` on `key` with the single-column `excluded_keys`. Text is shuffled only for large key sets."""
    return unnest_document(
        nest_document(docs, key.alias("key")).join(
            broadcast_if_small(excluded_keys.toDF("key")), "key", "left_anti"
        )
    )
