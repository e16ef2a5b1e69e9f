"""Small test corpora. All texts, including the malformed and low-quality ones, are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.frames import create_small_df
from ratemill.llm.arrays import Ragged

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  two  words \n\n",
    "nul\x00byte, no-break space, line separator, ▁marker▁ and <|endoftext|>",
    "Ünïcödé İstanbul ẞ 日本語のテキスト 🙂🙂 é \U0010ffff",
    "12 345 !!! ###",
    "x" * 30_000,
]
# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "key row data node root group findings lines position host site part tie rank size label draw payload"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words that rarely repeat. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuy", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]) rows, with extra columns to test name collisions."""
    docs = create_small_df(
        spark,
        [(*row, "site")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES.split(), "odd.name"]}
    ).repartition(3)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add the edge-case texts, a duplicate row, a duplicate ID and a null ID to (id, text, source) rows."""
    text_edge_cases = [
        (900_000 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    id_edge_cases = [
        (rows[0][0], generate_text(777_001, 90), "stray"),
        (None, generate_text(777_002, 90), "stray"),
    ]
    return [
        (*row, "site")[:3]
        for row in [*rows, *text_edge_cases, rows[-1], *id_edge_cases]
    ]


def to_ragged_bytes(texts: Iterable[str | None]) -> Ragged:
    """Encode texts as a ragged array of UTF-8 bytes, the representation used inside Spark tasks."""
    return Ragged.from_bytes([(text or "").encode() for text in texts])


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))
