"""Document-level quality rules, and host-level filtering based on each host's document failure rate."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.llm.arrays import Ragged, factorize
from ratemill.llm.documents import document_key, extract_domain, exclude_keys
from ratemill.llm.tasks import Columns, map_column
from ratemill.llm.words import Words, byte_membership_mask, split_words
from ratemill.operators.skew import skew_aware_join

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Lower and upper bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Percentages are compared in integer arithmetic, and a value at its threshold passes."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_repeated_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a column that is true if a document is too short or has too many words in repeated n-grams."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeated_word_percent * n_words
        )

    def failed(self) -> Column:
        """Return a column that is true if a document fails any rule."""
        return (
            self.base_failed()
            | (
                100 * F.col("n_symbols")
                > self.max_symbols_per_100_words * F.col("n_words")
            )
            | (
                100 * F.col("n_dup_lines")
                > self.max_repeated_line_percent * F.col("n_lines")
            )
        )


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return each input row's `doc_id`, quality signals, `base_failed`, `kept`, `failed` and host-level results.

    Words are split on ASCII whitespace. The signals are `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in 5-grams that occur
    more than once in the text). A document is kept unless it fails a rule or its host is rejected.

    A null or empty text has no words and therefore fails. A document with no host in `source` is evaluated on the
    document rules alone and has a null `host_failure_rate`. Ids do not affect the result, and duplicate rows each
    count towards their host. Empty input produces empty output.
    """
    result_cols = "kept", "failed", "host", "host_failure_rate", "host_rejected"
    base_failed = rules.base_failed().alias("base_failed")
    return _evaluate_rules(docs, rules, source).select(
        "key.doc_id", *SIGNALS, base_failed, *result_cols
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_document_quality` marks as `kept`, preserving all columns."""
    rejected_keys = (
        _evaluate_rules(docs, rules, source).where(~F.col("kept")).select("key")
    )
    return exclude_keys(docs, document_key(extract_domain(source)), rejected_keys)


def evaluate_host_quality(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate (`host`, `failed`) rows into a `host_failure_rate` per host, and flag hosts above `max_failure_rate`.

    The rate is the posterior mean under a beta prior fitted to all hosts. This shrinks hosts with few documents
    towards the mean rate, while large hosts stay close to their observed rate.
    """
    count_exprs = F.count("*").alias("documents"), F.count_if("failed").alias(
        "failures"
    )
    host_counts = checkpoint_df(
        doc_results.where(F.col("host").isNotNull()).groupBy("host").agg(*count_exprs)
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_rejected"),
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit beta-binomial alpha and beta to per-host `documents` and `failures` counts by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. Only variance in excess of sampling
    noise (overdispersion) is treated as a real difference between hosts.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    dispersion = variance / (mean * (1 - mean)) if 0 < mean < 1 else 0.0
    min_weight, max_weight = PRIOR_WEIGHTS
    weight = (
        (1 - dispersion) / (dispersion - noise)
        if dispersion > noise + 1e-9
        else max_weight
    )
    weight = min(max(weight, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def _evaluate_rules(docs: DataFrame, rules: QualityRules, source: str) -> DataFrame:
    texts = docs.select(
        document_key(extract_domain(source)),
        extract_domain(source).alias("host"),
        "text",
    )
    signals = map_column(
        texts,
        "text",
        _compute_signals,
        ", ".join(f"{name} long" for name in (*SIGNALS, "n_lines")),
    )
    doc_results = checkpoint_df(signals.withColumn("failed", rules.failed()))
    joined = skew_aware_join(
        doc_results,
        evaluate_host_quality(doc_results, rules.max_host_failure_rate),
        ["host"],
        "left",
    )
    return joined.fillna({"host_rejected": False}).withColumn(
        "kept", ~F.col("failed") & ~F.col("host_rejected")
    )


def _compute_signals(texts: Ragged) -> Columns:
    words = split_words(texts)
    char_counts = words.distinct.where((words.distinct.values & 0xC0) != 0x80).lengths
    symbol_counts = words.distinct.where(
        byte_membership_mask(words.distinct, SYMBOLS)
    ).lengths
    doc_lines = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts.to_bytes()
    ]
    line_counts = np.array([len(lines) for lines in doc_lines])
    return (
        words.numbers.lengths,
        words.spread(char_counts).sums(),
        words.spread(symbol_counts).sums(),
        line_counts - [len(set(lines)) for lines in doc_lines],
        words.numbers.where(_repeated_window_mask(words)).lengths,
        line_counts,
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within their text. N-gram ids are exact, not hashed."""
    word_ids = words.numbers.values
    doc_indices = words.numbers.owners()
    vocab_size = len(words.distinct)
    num_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    starts = np.flatnonzero(
        doc_indices[:num_windows] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = doc_indices[:num_windows]
    for offset in range(REPEAT_WINDOW):
        if (int(ngram_ids.max(initial=0)) + 1) * vocab_size >= 2**63:
            ngram_ids = factorize(ngram_ids)
        ngram_ids = ngram_ids * vocab_size + word_ids[offset : offset + num_windows]
    ngram_ids = factorize(ngram_ids[starts])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
