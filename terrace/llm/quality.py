"""A document quality classifier trained by positive-unlabelled (PU) learning.

A few signals are computed over each full text and discretised into bins. A text's combination of
bins is its cell. Spark counts the trusted (positive) and unlabelled documents per cell. There are
at most ``NUM_CELLS`` cells regardless of corpus size, and the risk depends only on these counts, so
the class prior and weights are fitted on all documents in a single pass, without sampling.

Training uses the non-negative risk estimator of Kiryo et al. (2017). The prior is the best-bin
estimate of Garg et al. (2021).
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.documents import with_derived_columns
from terrace.llm.linear import fit_logistic, sigmoid
from terrace.llm.words import Words, text_udf, to_utf8_buffers, hash_ngrams

THRESHOLD = 0.7

# Bin edges for each signal. Each edge is the inclusive lower bound of the next bin.
SIGNAL_EDGES = {
    "words": (1, 50),
    "word_length": (2.5, 8, 12),
    "symbol_share": (0.02, 0.04, 0.07, 0.15),
    "capital_share": (0.2, 0.4),
    "digit_share": (0.1, 0.3),
    "stops_per_word": (0.01, 0.5),
    "symbols_per_word": (0.1, 0.2, 0.35),
    "stutter_share": (0.1, 0.2, 0.3, 0.45),
    "repeated_phrase_share": (0.2, 0.45, 0.7),
}
_SIGNAL_LEVEL_COUNTS = tuple(len(edges) + 1 for edges in SIGNAL_EDGES.values())
NUM_CELLS = math.prod(_SIGNAL_LEVEL_COUNTS)

_SENTENCE_PUNCTUATION = ".,;:?"
_SYMBOLS = "".join(
    sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION + "'\"()-"))
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over binned signals, with its corpus's estimated high-quality fraction."""

    weights: np.ndarray
    prior: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` in [0, 1] and a ``predicted`` label, 1 when ``score >= threshold``.

        The score depends only on the text, and null text is treated as empty. Every row is scored,
        including duplicates. Existing columns with the same names are replaced.
        """
        return with_derived_columns(
            docs,
            self._text_score(),
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, leaving the columns unchanged."""
        return docs.filter(self._text_score() >= threshold)

    def _text_score(self) -> Column:
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (_build_design_matrix(_assign_cells(texts)) * weights).sum(axis=1)
                )
            )

        return text_udf(score_batch, "double")(F.col("text"))


def fit_quality(
    docs: DataFrame, trusted: DataFrame, penalty: float = 0.3
) -> QualityModel:
    """Fit a classifier on ``docs``, using the ``doc_id`` values in ``trusted`` as positives.

    ``trusted`` should be a representative sample of the high-quality documents. Its null, duplicate
    and unmatched ids are ignored. Duplicate rows in ``docs`` are each counted. With no trusted
    documents there is nothing to learn from, and the model accepts every text.
    """
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    cell_udf = text_udf(lambda texts: pa.array(_assign_cells(texts)), "long")
    cell_counts = (
        docs.select("doc_id", cell_udf(F.col("text")).alias("cell"))
        .groupBy("doc_id", "cell")
        .count()
        .join(trusted_ids, "doc_id", "left")
        .groupBy("cell", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))
        .agg(
            F.expr("sum(if(trusted, count, 0)) AS positive"),
            F.sum("count").alias("unlabelled"),
        )
        .toArrow()
        .sort_by([("cell", "ascending"), ("half", "ascending")])
    )
    cells, folds, positive, unlabelled = (
        column.to_numpy() for column in cell_counts.columns
    )
    design = _build_design_matrix(cells)
    if not positive.any():
        return QualityModel(10 * np.eye(design.shape[1])[0], prior=1.0)
    prior = estimate_prior(design, positive, unlabelled, folds)
    return QualityModel(
        minimize_risk(design, positive, unlabelled, prior, penalty), prior
    )


def estimate_prior(
    design: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, folds: np.ndarray
) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    Each of the two folds is ranked by a positive-versus-unlabelled model trained on the other.
    Nearly all top-ranked rows are positive, so the fraction of unlabelled rows above a cutoff,
    divided by the fraction of positives above it, bounds the prior. The estimate uses the cutoff
    with the lowest upper confidence bound.
    """
    margins = np.zeros(len(design))
    for held_out in (folds == 0, folds == 1):
        train_positive = positive * ~held_out
        train_unlabelled = unlabelled * ~held_out
        balanced_unlabelled = (
            train_unlabelled * train_positive.sum() / max(train_unlabelled.sum(), 1)
        )
        margins[held_out] = design[held_out] @ fit_logistic(
            design, train_positive, balanced_unlabelled, penalty=1.0
        )
    _, rank = np.unique(-margins, return_inverse=True)
    recall, unlabelled_rate = (
        np.cumsum(np.bincount(rank, n)) / n.sum() for n in (positive, unlabelled)
    )
    recall, unlabelled_rate = recall[recall > 0], unlabelled_rate[recall > 0]
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * n.sum())) for n in (positive, unlabelled)
    )
    best_cutoff = np.argmin((unlabelled_rate + error_bound) / recall)
    return float(min(unlabelled_rate[best_cutoff] / recall[best_cutoff], 1.0))


def minimize_risk(
    design: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float,
    steps: int = 1500,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under logistic loss, using Adam.

    The loss on negatives is estimated as the loss on unlabelled rows minus the positives'
    contribution. A negative estimate indicates overfitting, so it is treated as zero and a gradient
    ascent step raises it. The first column is the intercept and is not regularised.
    """
    positive_weights = prior * positive / positive.sum()
    negative_weights = unlabelled / unlabelled.sum() - positive_weights
    weight_decay = np.where(
        np.arange(design.shape[1]) > 0, penalty / unlabelled.sum(), 0
    )
    weights, first_moment, second_moment = np.zeros((3, design.shape[1]))
    for step in range(1, steps + 1):
        margins = design @ weights
        scores = sigmoid(margins)
        if negative_weights @ np.logaddexp(0, margins) >= 0:
            errors = positive_weights * (scores - 1) + negative_weights * scores
        else:
            errors = -negative_weights * scores
        gradient = errors @ design + weight_decay * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.01, 1 / step) * (gradient**2 - second_moment)
        weights -= (
            0.1 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-12)
        )
    return weights


def _assign_cells(texts: pa.Array) -> np.ndarray:
    signals = _compute_signals(texts)
    bins = [np.digitize(signals[name], edges) for name, edges in SIGNAL_EDGES.items()]
    return np.ravel_multi_index(bins, _SIGNAL_LEVEL_COUNTS)


def _build_design_matrix(cells: np.ndarray) -> np.ndarray:
    """Build an intercept column, then one indicator per bin edge for ``signal >= edge``."""
    bins = np.unravel_index(cells, _SIGNAL_LEVEL_COUNTS)
    indicators = [
        bin_ids[:, None] >= np.arange(1, n_bins)
        for bin_ids, n_bins in zip(bins, _SIGNAL_LEVEL_COUNTS)
    ]
    return np.hstack([np.ones((len(cells), 1)), *indicators])


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    offsets, utf8_bytes = to_utf8_buffers(texts)
    words = Words.of(texts)
    hashes = words.hashes()
    word_text_ids = words.owners()
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.counts, 1)

    def count_characters(characters: str) -> np.ndarray:
        mask = utf8_bytes.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )

    def count_adjacent_duplicates(
        values: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        is_duplicate = (values[1:] == values[:-1]) & (text_ids[1:] == text_ids[:-1])
        return np.bincount(text_ids[1:][is_duplicate], minlength=len(texts))

    # Pack the text index into the high bits so a single sort orders the trigrams of every text.
    in_same_text = word_text_ids[2:] == word_text_ids[:-2]
    trigram_text_ids = word_text_ids[2:][in_same_text]
    trigram_keys = np.sort(
        trigram_text_ids.view(np.uint64) << 48
        | hash_ngrams(hashes, 3)[in_same_text] >> 16
    )
    n_symbols = count_characters(_SYMBOLS)
    return {
        "words": words.counts,
        "word_length": np.bincount(word_text_ids, words.ends - words.starts, len(texts))
        / n_words,
        "symbol_share": n_symbols / n_bytes,
        "capital_share": count_characters(string.ascii_uppercase) / n_bytes,
        "digit_share": count_characters(string.digits) / n_bytes,
        "stops_per_word": count_characters(_SENTENCE_PUNCTUATION) / n_words,
        "symbols_per_word": n_symbols / n_words,
        "stutter_share": count_adjacent_duplicates(hashes, word_text_ids) / n_words,
        "repeated_phrase_share": count_adjacent_duplicates(
            trigram_keys, trigram_text_ids
        )
        / n_words,
    }
