"""Toxicity scoring with a classifier chain (Read et al., 2011): one logistic model per category.

Each model's features are the hashed words and stems of the full text and the probabilities of the
preceding categories. Training uses out-of-fold predictions for those probabilities, so later models
don't rely on them more than is justified at inference time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote
from terrace.llm.documents import document_key, text_or_empty, with_derived_columns
from terrace.llm.linear import SparseMatrix, fit_logistic, sigmoid
from terrace.llm.words import (
    ALPHANUMERIC,
    Words,
    build_list_array,
    build_struct_array,
    text_udf,
)
from terrace.sources.scratch import computed_once

# Common abusive English words, by toxicity category.
LEXICON = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_TERM_BITS = 20

# A word's prefix is hashed as a separate term, to generalize to word forms unseen in training.
_STEM_BYTES = 5


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training settings for a classifier chain.

    Training uses a random sample of untruncated labelled documents, limited to ``max_examples``
    documents and ``max_bytes`` of text in total. Each model uses up to ``max_terms`` of the terms
    most strongly associated with its category.
    """

    max_examples: int = 20_000
    max_bytes: int = 32 << 20
    max_terms: int = 4096
    folds: int = 4
    penalty: float = 0.1


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model: weights for its ``terms``, preceding categories and an intercept."""

    terms: np.ndarray
    weights: np.ndarray

    def predict(
        self, vectors: SparseMatrix, previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the category's probability for each row of term ``vectors``."""
        return sigmoid(
            _build_design_matrix(vectors, self.terms, previous_probs) @ self.weights
        )


@dataclass(frozen=True)
class ToxicityChain:
    """The classifier for each category, in prediction order."""

    links: Mapping[str, CategoryClassifier]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``p_<category>`` probability column for each category.

        Scores depend only on the text, and null text is treated as empty. Every row is scored,
        including duplicates.
        """
        classifiers = {
            f"p_{category}": classifier for category, classifier in self.links.items()
        }

        def predict(texts: pa.Array) -> pa.Array:
            vectors, probs = _vectorize(texts), {}
            for name, classifier in classifiers.items():
                probs[name] = classifier.predict(vectors, list(probs.values()))
            return build_struct_array(**probs)

        predict_udf = text_udf(
            predict, ", ".join(f"{quote(name)} double" for name in classifiers)
        )
        return with_derived_columns(
            docs, predict_udf(F.col("text")), lambda p: {c: p[c] for c in classifiers}
        )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids, returning ``doc_id``, ``text`` and 0/1 labels.

    Rows of ``labels`` containing a null are ignored, and duplicate ids take each label's maximum.
    The sampled ids are broadcast to avoid shuffling the text.
    """
    valid_labels = labels.dropna()
    max_labels = [
        F.max(quote(name)).alias(name) for name in labels.columns if name != "doc_id"
    ]
    candidates = (
        valid_labels.groupBy("doc_id").agg(*max_labels).orderBy(F.xxhash64("doc_id"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(candidates.limit(config.max_examples)), "doc_id")


def with_categories(
    examples: DataFrame, lexicon: Mapping[str, Sequence[str]] = LEXICON
) -> DataFrame:
    """Add category labels to ``examples`` that only have a binary ``toxic`` label.

    A toxic example gets every category with a lexicon match; a non-toxic example gets none.
    """

    def match_lexicon(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        text_indices = words.owners()
        matches = {}
        for category, keywords in lexicon.items():
            is_match = np.isin(
                hashes, Words.of(pa.array(keywords, pa.string())).hashes()
            )
            matches[category] = (
                np.bincount(text_indices[is_match], minlength=len(texts)) > 0
            )
        return build_struct_array(**matches)

    match_udf = text_udf(
        match_lexicon, ", ".join(f"{quote(name)} boolean" for name in lexicon)
    )
    toxic = F.col("toxic").cast("int")
    return with_derived_columns(
        examples,
        match_udf(F.col("text")),
        lambda matches: {
            category: matches[category].cast("int") * toxic for category in lexicon
        },
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ToxicityChain:
    """Fit a chain to ``examples``: documents with a 0/1 column for each of ``categories``.

    Rows with a null label are ignored, and documents are deduplicated, keeping the maximum of each
    label. A category with no positive example is never predicted.
    """
    vectors, targets = _collect_training_sample(examples, categories, config)
    fold_ids = np.arange(len(targets)) % config.folds
    classifiers, previous_probs = {}, []
    for category, target in zip(categories, targets.T):
        classifiers[category] = _fit_category_classifier(
            vectors, previous_probs, target, fold_ids >= 0, config
        )
        if len(classifiers) < len(categories):
            previous_probs.append(
                predict_out_of_fold(vectors, previous_probs, target, fold_ids, config)
            )
    return ToxicityChain(classifiers)


def predict_out_of_fold(
    vectors: SparseMatrix,
    previous_probs: Sequence[np.ndarray],
    target: np.ndarray,
    fold_ids: np.ndarray,
    config: ChainTrainingConfig,
) -> np.ndarray:
    """Predict each row's probability using terms and weights learned from the other folds."""
    predictions = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        classifier = _fit_category_classifier(
            vectors, previous_probs, target, fold_ids != fold, config
        )
        predictions[fold_ids == fold] = classifier.predict(vectors, previous_probs)[
            fold_ids == fold
        ]
    return predictions


def _collect_training_sample(
    examples: DataFrame, categories: Sequence[str], config: ChainTrainingConfig
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the term vectors and labels of a random sample, up to the configured limits."""

    def to_sparse_entries(texts: pa.Array) -> pa.Array:
        vectors = _vectorize(texts)
        return build_list_array(
            vectors.rows,
            len(texts),
            build_struct_array(term=vectors.columns, value=vectors.values),
        )

    vector = text_udf(to_sparse_entries, "array<struct<term: int, value: float>>")(
        F.col("text")
    )
    labels = F.array(*[F.col(quote(name)).cast("int") for name in categories])
    n_bytes = F.octet_length(text_or_empty())
    eligible = examples.filter(
        ~F.exists(labels, F.isnull) & (n_bytes <= config.max_bytes)
    ).select(
        F.xxhash64(document_key()).alias("draw"),
        n_bytes.alias("size"),
        "text",
        labels.alias("marks"),
    )
    with computed_once(eligible, "examples") as materialized:
        max_labels = [F.max(F.col("marks")[i]) > 0 for i in range(len(categories))]
        candidates = (
            materialized.groupBy("draw", "size").agg(*max_labels).orderBy("draw")
        )
        candidates = candidates.limit(config.max_examples).toArrow()
        candidates = candidates.filter(
            np.cumsum(candidates["size"].to_numpy()) <= config.max_bytes
        )
        sample_keys, _, *targets = (column.to_numpy() for column in candidates.columns)
        if not len(sample_keys):
            return _vectorize(pa.array([], pa.string())), np.stack(targets, 1)
        sample = (
            materialized.filter(F.col("draw") <= int(sample_keys[-1]))
            .select("draw", "text")
            .distinct()
        )
        vector_keys, entries = sample.select("draw", vector).toArrow().columns
    positions = np.searchsorted(sample_keys, vector_keys.to_numpy()).astype(np.int32)
    rows = np.repeat(positions, pc.list_value_length(entries).to_numpy())
    terms, values = (field.to_numpy() for field in pc.list_flatten(entries).flatten())
    return SparseMatrix(
        rows, terms, values, (len(sample_keys), 1 << _TERM_BITS)
    ), np.stack(targets, 1)


def _vectorize(texts: pa.Array) -> SparseMatrix:
    """Compute sqrt(count per 100 words) per hashed term, treating shorter texts as 100 words."""
    words = Words.of(texts, ALPHANUMERIC)
    text_indices = words.owners()
    is_long = words.ends - words.starts > _STEM_BYTES
    hashes = np.concatenate([words.hashes(), words.hashes(_STEM_BYTES)[is_long]])
    text_indices = np.concatenate([text_indices, text_indices[is_long]])
    terms = hashes >> (64 - _TERM_BITS)
    entries, counts = np.unique(
        text_indices << _TERM_BITS | terms.view(np.int64), return_counts=True
    )
    rows = entries >> _TERM_BITS
    columns = (entries & (1 << _TERM_BITS) - 1).astype(np.int32)
    values = np.sqrt(100 * counts / np.maximum(words.counts, 100)[rows]).astype(
        np.float32
    )
    return SparseMatrix(rows, columns, values, (len(texts), 1 << _TERM_BITS))


def _build_design_matrix(
    vectors: SparseMatrix, terms: np.ndarray, previous_probs: Sequence[np.ndarray]
) -> SparseMatrix:
    dense = np.column_stack([*previous_probs, np.ones(vectors.shape[0])])
    return vectors.take_columns(terms).beside(dense)


def _fit_category_classifier(
    vectors: SparseMatrix,
    previous_probs: Sequence[np.ndarray],
    target: np.ndarray,
    train_mask: np.ndarray,
    config: ChainTrainingConfig,
) -> CategoryClassifier:
    positive = target & train_mask
    negative = ~target & train_mask
    if not positive.any():
        return CategoryClassifier(
            np.zeros(0, np.int64), np.array([*[0.0] * len(previous_probs), -40.0])
        )
    terms = _select_predictive_terms(vectors, positive, negative, config.max_terms)
    design = _build_design_matrix(vectors, terms, previous_probs)
    return CategoryClassifier(
        terms, fit_logistic(design, positive * 1.0, negative * 1.0, config.penalty)
    )


def _select_predictive_terms(
    vectors: SparseMatrix, positive: np.ndarray, negative: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select terms overrepresented in positive rows, by a likelihood-ratio test at the 1% level."""
    pos_counts, neg_counts = (
        np.bincount(vectors.columns[mask[vectors.rows]], minlength=vectors.shape[1])
        for mask in (positive, negative)
    )
    terms = np.flatnonzero(
        pos_counts * neg_counts.sum() > neg_counts * pos_counts.sum()
    )
    observed = np.stack([pos_counts[terms], neg_counts[terms]])
    expected = np.outer(
        [pos_counts.sum(), neg_counts.sum()], observed.sum(axis=0)
    ) / max(pos_counts.sum() + neg_counts.sum(), 1)
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_terms]
    return terms[top_indices[g_statistic[top_indices] > 6.63]]
