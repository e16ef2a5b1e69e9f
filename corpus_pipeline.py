"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, decontamination and tokenisation.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.decontamination import drop_contaminated
from ratemill.llm.line_dedup import BoilerplateConfig, drop_boilerplate
from ratemill.llm.minhash import drop_near_duplicates
from ratemill.llm.quality import drop_low_quality
from ratemill.llm.queries import read_benchmark_items, load_default_piece_model
from ratemill.llm.unigram import encode_pieces
from ratemill.session import new_scratch_path
from ratemill.sources.datasets import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across sites from all but their first document, and drop documents left empty."""
    return drop_boilerplate(docs, BoilerplateConfig(keep_first=True)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as piece ids and check that they decode to the original text."""
    return encode_pieces(docs, load_default_piece_model())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
