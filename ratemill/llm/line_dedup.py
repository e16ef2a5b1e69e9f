"""Remove boilerplate: lines that appear on many distinct sites, regardless of their frequency within any one site."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.llm.documents import (
    nest_document,
    document_key,
    extract_domain,
    unnest_document,
    with_findings,
)
from ratemill.llm.words import WHITESPACE
from ratemill.operators.skew import skew_aware_join


@dataclass(frozen=True)
class BoilerplateConfig:
    """Lines on at least `min_sites` distinct sites are boilerplate. HLL sketches use 2 ** `precision` registers.

    With `keep_first`, the document with the lowest id keeps the line, preserving one copy of widely syndicated text.
    """

    min_sites: int = 10
    precision: int = 10
    keep_first: bool = False

    def doubtful_estimates(self) -> tuple[int, int]:
        """Return the range of borderline estimates: those within six standard errors plus one site of the threshold."""
        margin = 1 + math.ceil(6 * 1.04 / math.sqrt(2**self.precision) * self.min_sites)
        return self.min_sites - margin, self.min_sites + margin


def strip_boilerplate(
    docs: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    source_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from `text` and add `n_lines` and `n_removed_lines`, keeping every row of `docs`.

    Lines are split on `\\n` and trimmed for comparison. Blank lines and line order are preserved. A null text stays
    null and has zero lines; a text containing only boilerplate becomes empty. A document with no site in `source_col`
    does not contribute to site counts but is still cleaned. Duplicate rows get the same result, and a null id is never
    treated as the first. Empty input produces an empty result. The counts overwrite existing columns of the same name.
    """
    result_cols = {name: F.col(name) for name in ("text", "n_lines", "n_removed_lines")}
    return unnest_document(
        _strip_boilerplate_lines(docs, config, source_col), **result_cols
    )


def drop_boilerplate(
    docs: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    source_col: str = "source",
) -> DataFrame:
    """Like `strip_boilerplate`, but omit the count columns and drop documents that contain only boilerplate."""
    is_all_boilerplate = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return unnest_document(
        _strip_boilerplate_lines(docs, config, source_col).where(~is_all_boilerplate),
        text=F.col("text"),
    )


def find_boilerplate_lines(lines: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Return each boilerplate line's hash and lowest document id, given rows of `line_hash`, `site` and `key`.

    HyperLogLog sketches of the sites are built per task and merged in the shuffle, so even a very common line costs
    only one sketch per task. Exact counts are computed only for lines near the threshold, which have few sites.
    """
    lower_bound, upper_bound = config.doubtful_estimates()
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", config.precision)).alias(
        "estimate"
    )
    approx_counts = lines.groupBy("line_hash").agg(
        estimate, F.min("key.doc_id").alias("first_id")
    )
    candidates = checkpoint_df(approx_counts.where(F.col("estimate") >= lower_bound))

    confirmed = candidates.where(F.col("estimate") > upper_bound).drop("estimate")
    borderline = skew_aware_join(
        lines.select("line_hash", "site"),
        candidates.where(F.col("estimate") <= upper_bound),
        ["line_hash"],
    )
    exact_counts = borderline.groupBy("line_hash", "first_id").agg(
        F.count_distinct("site").alias("sites")
    )
    return confirmed.unionByName(
        exact_counts.where(F.col("sites") >= config.min_sites).drop("sites")
    )


def _strip_boilerplate_lines(
    docs: DataFrame, config: BoilerplateConfig, source_col: str
) -> DataFrame:
    lines = checkpoint_df(_hash_lines(docs, source_col))
    lines_to_remove = skew_aware_join(
        lines, find_boilerplate_lines(lines, config), ["line_hash"]
    )
    if config.keep_first:
        lines_to_remove = lines_to_remove.where(
            F.coalesce(F.col("key.doc_id") != F.col("first_id"), F.lit(True))
        )

    annotated_docs = with_findings(
        nest_document(docs, document_key()), lines_to_remove, F.col("position")
    )
    annotated_docs = annotated_docs.select(
        "row", "findings", F.split("row.text", "\n").alias("lines")
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "findings"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    return annotated_docs.select(
        "row",
        F.when(F.col("findings").isNull(), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("findings"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )


def _hash_lines(docs: DataFrame, source_col: str) -> DataFrame:
    keyed_docs = docs.select(
        document_key(), extract_domain(source_col).alias("site"), "text"
    )
    lines = keyed_docs.select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed_line = F.btrim("line", F.lit(WHITESPACE.decode()))
    return lines.where(trimmed_line != "").select(
        "key", "site", "position", F.xxhash64(trimmed_line).alias("line_hash")
    )
