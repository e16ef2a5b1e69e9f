"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., EACL 2017).

The model is trained on a bounded sample, then scores the full text of every document without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.llm.arrays import Ragged, chunk_slices, ragged_arange
from ratemill.llm.documents import document_key
from ratemill.llm.tasks import Columns, map_column, broadcast_model
from ratemill.llm.words import Words, split_terms

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
MAX_SUBWORD_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_MAX_SNIPPET_WORDS = 64
_CALIBRATION_SNIPPETS = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, model dimensions and training hyperparameters.

    Whole documents are sampled by hash, at a rate that gives each language about `documents_per_language` documents or
    an equal share of `sample_bytes`, whichever is less, and at least one document. Every fifth document is held out for
    calibration. The acceptance threshold is the lowest score at which accuracy on held-out snippets reaches
    `accepted_accuracy`, but is never below `min_score`.
    """

    documents_per_language: int = 1000
    sample_bytes: int = 8 << 20
    bucket_bits: int = 17
    dimensions: int = 16
    steps_per_language: int = 200
    batch_size: int = 16
    learning_rate: float = 0.5
    accepted_accuracy: float = 0.99
    min_score: float = 0.8
    seed: int = 0


class LanguageModel:
    """A calibrated softmax classifier over mean-pooled character n-gram embeddings."""

    def __init__(
        self, texts: Ragged, labels: Sequence[str], config: TrainingConfig
    ) -> None:
        """Fit the model to `texts`, each of which must contain a letter. Empty input leaves it with no languages."""
        self.languages, targets = np.unique(
            np.array(labels, object), return_inverse=True
        )
        rng = np.random.default_rng(config.seed)
        self._bucket_bits = config.bucket_bits
        self._embeddings = np.zeros(
            (1 << config.bucket_bits, config.dimensions), np.float32
        )
        self._output = rng.standard_normal(
            (config.dimensions, len(self.languages)), np.float32
        )
        self._sharpness = 1.0
        self._half_trust_words = 0.0
        self.least_accepted_score = 0.0
        if not len(texts):
            return

        words = split_terms(texts)
        indices_by_language = [
            np.flatnonzero(targets == language)
            for language in range(len(self.languages))
        ]
        self._descend(
            words,
            targets,
            [np.delete(indices, np.s_[4::5]) for indices in indices_by_language],
            config,
            rng,
        )
        holdout_indices = [
            indices[4::5] if len(indices) > 4 else indices
            for indices in indices_by_language
        ]
        sample_indices = np.concatenate(
            [rng.choice(indices, _CALIBRATION_SNIPPETS) for indices in holdout_indices]
        )
        self._calibrate(
            Words(words.distinct, _sample_snippets(words.numbers, sample_indices, rng)),
            targets[sample_indices],
            config,
        )

    def predict(self, texts: Ragged) -> Columns:
        """Return each text's most likely language, its calibrated probability and a low-confidence rejection flag."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(
            texts.to_binary(pa.large_string()), r"\pL"
        ).to_numpy(zero_copy_only=False)
        if len(self.languages):
            words = split_terms(texts)
            probs = self._chances(self._logits(words), words.numbers.lengths)[
                has_letter
            ]
            languages[has_letter], scores[has_letter] = self.languages[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return (
            pa.array(languages, pa.string()),
            scores,
            (scores == 0) | (scores < self.least_accepted_score),
        )

    def _subwords(self, words: Ragged) -> Ragged:
        """Return the hash buckets of each word's character n-grams, padding the word with a space on both sides."""
        padded_words = [f" {word.decode()} " for word in words.to_bytes()]
        code_points = np.frombuffer("".join(padded_words).encode("utf-32-le"), "<u4")
        characters = Ragged.from_lengths(code_points, list(map(len, padded_words)))
        remaining_chars = np.repeat(
            characters.offsets[1:], characters.lengths
        ) - np.arange(len(code_points))

        buckets = np.empty((len(code_points), MAX_SUBWORD_LENGTH), np.int32)
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(MAX_SUBWORD_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(code_points, -offset)
            ) * _HASH_FACTOR
            buckets[:, offset] = hashes >> (32 - self._bucket_bits)
        in_bounds = np.arange(MAX_SUBWORD_LENGTH) < remaining_chars[:, None]
        return Ragged(buckets.ravel(), characters.offsets * MAX_SUBWORD_LENGTH).where(
            in_bounds.ravel()
        )

    def _logits(self, words: Words) -> np.ndarray:
        """Apply the output layer to each text's mean embedding. N-grams are summed only once per distinct word."""
        sums = np.zeros((len(words.distinct), self._embeddings.shape[1]), np.float32)
        counts = np.zeros(len(words.distinct), np.int64)
        for batch in chunk_slices(words.distinct.offsets, 1 << 12):
            subwords = self._subwords(words.distinct[batch])
            sums[batch], counts[batch] = (
                _sum_embeddings(self._embeddings, subwords),
                subwords.lengths,
            )
        means = (
            _sum_embeddings(sums, words.numbers)
            / np.maximum(words.spread(counts).sums(), 1)[:, None]
        )
        return means @ self._output

    def _chances(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * self._sharpness
            * _length_scaling_factor(word_counts, self._half_trust_words)
        )

    def _descend(
        self,
        words: Words,
        targets: np.ndarray,
        train_indices: list[np.ndarray],
        config: TrainingConfig,
        rng: Generator,
    ) -> None:
        """Minimise cross-entropy loss with SGD on random snippets, sampled equally from each language."""
        subwords = self._subwords(words.distinct)
        dim_indices = np.arange(config.dimensions)
        samples = [
            rng.choice(indices, config.steps_per_language * config.batch_size)
            for indices in train_indices
        ]
        batches = rng.permutation(np.concatenate(samples)).reshape(
            -1, config.batch_size
        )
        for learning_rate, batch in zip(
            np.linspace(config.learning_rate, 0, len(batches), endpoint=False), batches
        ):
            features = Words(
                words.distinct, _sample_snippets(words.numbers, batch, rng)
            ).expand(subwords)
            feature_counts = features.lengths[:, None]
            means = _sum_embeddings(self._embeddings, features) / feature_counts
            logit_grads = _softmax(means @ self._output)
            logit_grads[np.arange(len(batch)), targets[batch]] -= 1

            updates = (
                learning_rate * logit_grads @ self._output.T / feature_counts
            ).astype(np.float32)
            flat_indices = features.values[:, None] * config.dimensions + dim_indices
            np.subtract.at(
                self._embeddings.ravel(),
                flat_indices.ravel(),
                updates[features.owners()].ravel(),
            )
            self._output -= learning_rate * means.T @ logit_grads / len(batch)

    def _calibrate(
        self, snippets: Words, targets: np.ndarray, config: TrainingConfig
    ) -> None:
        """Fit the logit scaling by maximum likelihood on held-out snippets, then set the acceptance threshold."""
        logits = self._logits(snippets)
        lengths = snippets.numbers.lengths
        row_ids = np.arange(len(targets))

        def log_likelihood(params: tuple[float, float]) -> float:
            probs = _softmax(
                logits * params[0] * _length_scaling_factor(lengths, params[1])
            )
            return np.log(probs[row_ids, targets] + 1e-9).sum()

        param_grid = product(np.geomspace(0.25, 8, 16), (0.0, 1.0, 2.0, 4.0, 8.0, 16.0))
        self._sharpness, self._half_trust_words = max(param_grid, key=log_likelihood)

        probs = self._chances(logits, lengths)
        order = np.argsort(-probs.max(axis=1))
        cumulative_accuracy = np.cumsum((probs.argmax(axis=1) == targets)[order]) / (
            row_ids + 1
        )
        valid_cutoffs = np.flatnonzero(cumulative_accuracy >= config.accepted_accuracy)
        threshold = probs[order[valid_cutoffs[-1]]].max() if len(valid_cutoffs) else 1.0
        self.least_accepted_score = max(
            min(float(threshold), config.accepted_accuracy), config.min_score
        )


def fit_language_model(
    labelled_docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded, deduplicated sample of the documents that have a `label` and contain a letter."""
    valid_docs = labelled_docs.where(
        F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(document_key()), 11) / 2**53
    ).alias("draw")
    candidates = valid_docs.select(
        F.col(label).cast("string").alias("label"), uniform_hash, "text"
    )
    agg_exprs = (
        F.count("*").alias("rows"),
        F.sum(F.octet_length("text")).alias("bytes"),
        F.min("draw").alias("lowest"),
    )
    language_stats = checkpoint_df(candidates.groupBy("label").agg(*agg_exprs))
    language_count = language_stats.count()
    if language_count > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} has {language_count} values, which is too many for languages."
        )

    bytes_per_language = config.sample_bytes / max(language_count, 1)
    sample_rate = F.least(
        config.documents_per_language / F.col("rows"),
        bytes_per_language / F.col("bytes"),
    )
    sampled_docs = candidates.join(F.broadcast(language_stats), "label").where(
        F.col("draw") <= F.greatest(sample_rate, "lowest")
    )
    sample = sampled_docs.select(*candidates.columns).distinct()
    sample = (
        sample.withColumn("text", F.make_valid_utf8("text"))
        .toArrow()
        .sort_by([("draw", "ascending")])
    )
    return LanguageModel(
        Ragged.from_arrow(sample["text"].combine_chunks()),
        sample["label"].to_pylist(),
        config,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, a calibrated `score` and a low-confidence `rejected` flag for each input row.

    Predictions use only the text. A text is rejected as `und` with a score of 0 if it is null or has no letters, or if
    the model has no languages. Ties are broken alphabetically. Empty input produces an empty result.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    result_schema = "lang_pred string, score double, rejected boolean"
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_column(
        texts,
        "text",
        lambda batch: model_broadcast.value.predict(batch),
        result_schema,
        portion=1 << 22,
    )


def _sum_embeddings(embeddings: np.ndarray, indices: Ragged) -> np.ndarray:
    """Sum the embeddings selected by each row of `indices`, in batches small enough to fit in the CPU cache."""
    sums = np.empty((len(indices), embeddings.shape[1]), np.float32)
    for batch in chunk_slices(indices.offsets, 1 << 13):
        rows = indices[batch]
        sums[batch] = rows.with_values(embeddings.take(rows.values, axis=0)).sums(
            np.float32
        )
    return sums


def _sample_snippets(texts: Ragged, indices: np.ndarray, rng: Generator) -> Ragged:
    """Sample a random span of words from each selected text, favouring short spans as they are harder to classify."""
    text_lengths = texts.lengths[indices]
    lengths = np.minimum(
        np.ceil(_MAX_SNIPPET_WORDS ** rng.random(len(indices))).astype(np.int64),
        text_lengths,
    )
    positions = ragged_arange(
        texts.starts[indices] + rng.integers(text_lengths - lengths + 1), lengths
    )
    return positions.with_values(texts.values[positions.values])


def _length_scaling_factor(
    word_counts: np.ndarray, half_saturation_words: float
) -> np.ndarray:
    """Return a factor that scales down the logits of short texts, since mean pooling discards the word count."""
    return (word_counts / np.maximum(word_counts + half_saturation_words, 1))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
