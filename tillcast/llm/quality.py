"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over text statistics. The model is fitted
from aggregates over all labelled rows, so no sampling is needed and only two small matrices are
collected to the driver.
"""

import functools
import math
import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.workers import distribute_package, apply_text_udf

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "compressed_size",
    "upper_case",
    "digits",
    "prose_marks",
    "symbols",
)
QUALITY_THRESHOLD = 0.3

_UPPER, _DIGIT, _PROSE_MARK, _SYMBOL, _OTHER = range(5)
_PROSE_PUNCTUATION = set(".,;:'\"()-?")


def text_statistics() -> Column:
    """Compute ``STATISTICS`` over the full ``text``. Values are finite even for null or empty text.

    To stabilise variance, sizes are log-transformed and proportions use the arcsine square root.
    """
    return apply_text_udf(
        lambda texts: [_compute_statistics(text) for text in texts], "array<double>"
    )


def compute_training_statistics(
    docs: DataFrame, labels: DataFrame, max_broadcast_ids: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for training, without shuffling any text.

    With at most ``max_broadcast_ids`` labels, a broadcast semi join filters to the labelled
    documents first. Otherwise, statistics are computed for all documents.
    """
    if labels.count() <= max_broadcast_ids:
        docs = docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "semi")
    return docs.select("doc_id", text_statistics().alias("statistics"))


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with its covariance's inverse Cholesky factor precomputed."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = self.good.log_density(features) - self.bad.log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -self.prior_log_odds - log_likelihood_ratio))

    def score(self, statistics: Column) -> Column:
        """Return the probability of the good class, given the output of :func:`text_statistics`."""
        distribute_package()

        @F.arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            features = batch.flatten().to_numpy().reshape(-1, len(STATISTICS))
            return pa.array(self.probabilities(features))

        return probability(statistics)


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on ``doc_stats`` (``doc_id``, ``statistics``) and 0/1 ``quality`` labels.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the overall variances by ``shrinkage``. This keeps it invertible even with very few or very
    similar examples.

    Null ids and labels other than 0 or 1 are ignored. Labels are deduplicated, and a document with
    both labels contributes to both classes. If either class is missing, every document is scored
    with the smoothed proportion of good labels, which is 0.5 when there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    moments = _compute_class_moments(
        doc_stats.select("doc_id", "statistics").join(valid_labels, "doc_id")
    )
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        standard_normal = Gaussian.of(
            np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        )
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    total = counts.sum()
    means = sums / counts[:, None]
    scatters = products - sums[:, :, None] * means[:, None, :]
    variances = np.diag(products.sum(axis=0)) / total - np.square(
        sums.sum(axis=0) / total
    )
    shrinkage_target = np.diag(np.maximum(variances, 1e-4))
    covariances = (1 - pooling) * scatters / counts[
        :, None, None
    ] + pooling * scatters.sum(0) / total
    bad, good = map(
        Gaussian.of, means, (1 - shrinkage) * covariances + shrinkage * shrinkage_target
    )
    return QualityModel(bad, good, prior_log_odds)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a quality score of at least ``threshold``, unmodified.

    The score depends only on the full text, so identical texts get the same score. Other columns
    may have any name and contain nulls or duplicates. Null text is scored as an empty string.
    Empty input returns an empty DataFrame.
    """
    return docs.filter(model.score(text_statistics()) >= threshold)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per class to get counts, sums and cross-products."""
    terms = ["1D", *(f"statistics[{position}]" for position in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    sum_exprs = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, values in (
        examples.groupBy("quality").agg(F.expr(f"array({sum_exprs})")).collect()
    ):
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = values
    return moments


def _compute_statistics(text_bytes: bytes) -> list[float]:
    text = text_bytes.decode(errors="replace")
    words = text_bytes.lower().split()
    lines = [line for line in text_bytes.splitlines() if line.strip()]
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_class_counts = np.bincount(
        _character_class_table().take(code_points, mode="clip"), minlength=5
    ).tolist()
    return [
        math.log1p(len(words)),
        math.log((len(text) + 1) / (len(words) + 1)),
        math.log((len(words) + 1) / (len(lines) + 1)),
        _arcsine_proportion(
            sum(count for word, count in word_counts.items() if len(word) <= 3),
            len(words),
        ),
        _arcsine_proportion(len(word_counts), len(words)),
        _arcsine_proportion(max(word_counts.values(), default=1) - 1, len(words)),
        _arcsine_proportion(
            n_trigrams - len(set(zip(words, words[1:], words[2:]))), n_trigrams
        ),
        _arcsine_proportion(len(lines) - len(set(lines)), len(lines)),
        _arcsine_proportion(
            len(zlib.compress(text_bytes, 1, wbits=-15)), len(text_bytes)
        ),
        *(
            _arcsine_proportion(char_class_counts[char_class], len(text))
            for char_class in (_UPPER, _DIGIT, _PROSE_MARK, _SYMBOL)
        ),
    ]


def _arcsine_proportion(count: int, total: int) -> float:
    return math.asin(math.sqrt(min(count / max(total, 1), 1)))


@functools.cache
def _character_class_table() -> np.ndarray:
    """Map each code point below U+20000 to its character class. Higher ones use the last entry."""

    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        if (
            character in _PROSE_PUNCTUATION
            or category[0] == "P"
            and not character.isascii()
        ):
            return _PROSE_MARK
        if category[0] in "PS" or category == "Cc" and not character.isspace():
            return _SYMBOL
        return {"Lu": _UPPER, "Nd": _DIGIT}.get(category, _OTHER)

    return np.array(
        [classify_character(chr(code_point)) for code_point in range(0x20000)], np.uint8
    )
