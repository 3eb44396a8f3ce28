"""PII detection and redaction with weak supervision, using only built-in Spark functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Spark counts every combination of votes and span features across the corpus; the size of this
aggregate is bounded by the number of features. Expectation-maximisation estimates each labeler's
reliability from the counts, and a logistic span classifier is trained on the resulting soft labels.
The classifier is then applied to the spans as a column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    select_keyed_texts,
    let,
    join_document_results,
)
from terrace.llm.label_model import estimate_reliabilities, compute_soft_labels
from terrace.llm.linear import fit_logistic
from terrace.llm.pii_labelers import (
    FINDERS,
    KINDS,
    LABELERS,
    SpanFinder,
    select_by_finder,
    apply_labelers,
)
from terrace.llm.spans import preceding_spans_window, reach, replace_spans
from terrace.sources.scratch import computed_once, materialize

THRESHOLD = 0.7

_CONTEXT_CHARACTERS = 40
_SHAPE_PATTERNS = ("[0-9]", r"\p{Lu}", r"\p{Ll}", "^.{10}", "^.{20}")
_NUM_FEATURES = len(LABELERS) + len(_SHAPE_PATTERNS) + len(FINDERS)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and the logistic weights trained on their soft labels."""

    reliabilities: dict[str, float]
    weights: list[float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a span with these ``features`` is PII."""
        margin = sum(
            features[i].cast("int") * weight for i, weight in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-margin))


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add or replace a ``spans`` column listing the PII found in each document's full text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a
    ``probability`` and a ``certain`` flag. The flag marks well-formed email addresses, IP
    addresses, card numbers and international phone numbers, which are always included. Other spans
    are included if they score at least ``threshold`` and are not nested in another span. Spans are
    sorted by kind, in ``KINDS`` order, then by start offset.

    Null and empty texts have no spans. Duplicate rows count once in training and are all returned.
    Only offsets and features are written to the scratch directory, never the PII itself.
    """
    pii_df = _detect_pii_spans(docs, threshold)
    return join_document_results(
        docs, pii_df, lambda result: {"spans": F.coalesce(result["spans"], F.array())}
    )


def redact_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the spans detected by :func:`find_personal_data` with tags such as ``[EMAIL]``.

    All rows and other columns are preserved. Null and empty texts are unchanged.
    """
    pii_df = _detect_pii_spans(docs, threshold)
    text = F.col("text")
    return join_document_results(
        docs, pii_df, lambda result: {"text": replace_spans(text, result["cuts"])}
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each candidate span with its offsets and ``features``, labeler flags first.

    Spark's regex extraction returns matches without their offsets. Splitting on the same pattern
    gives the gaps between matches, and a running sum within the document recovers the offsets.
    """
    text = F.col("text")
    finder_id = F.col("finder")
    value = F.col("value")
    triggers = list(dict.fromkeys(finder.trigger for finder in FINDERS))

    def extract_candidates(trigger_flags: Column) -> Column:
        matches = [
            F.when(
                trigger_flags[triggers.index(finder.trigger)],
                _extract_matches(text, finder, i),
            )
            for i, finder in enumerate(FINDERS)
        ]
        return F.flatten(F.array_compact(F.array(*matches)))

    candidates = let(
        F.array(*[text.rlike(trigger) for trigger in triggers]), extract_candidates
    )
    features = F.concat(
        apply_labelers(finder_id, value, F.col("before")),
        F.array(*[value.rlike(pattern) for pattern in _SHAPE_PATTERNS]),
        F.array(*[finder_id == i for i in range(len(FINDERS))]),
    )
    is_well_formed = F.col("features")[list(LABELERS).index("regex_well_formed")]
    running_window = Window.partitionBy(DOCUMENT_KEY_COLUMN, "finder").orderBy("number")
    char_end, byte_end = (
        F.sum(column).over(running_window).cast("int")
        for column in ("characters", "bytes")
    )
    return (
        select_keyed_texts(docs)
        .select(DOCUMENT_KEY_COLUMN, F.inline(candidates))
        .withColumns(
            dict(features=features, length=F.length(value), size=F.octet_length(value))
        )
        .drop("value", "before")
        .distinct()
        .select(
            DOCUMENT_KEY_COLUMN,
            select_by_finder(finder_id, lambda finder: F.lit(finder.kind)).alias(
                "kind"
            ),
            (
                select_by_finder(finder_id, lambda finder: F.lit(finder.certain))
                & is_well_formed
            ).alias("certain"),
            "features",
            (char_end - F.col("length")).alias("start"),
            char_end.alias("end"),
            (byte_end - F.col("size")).alias("low"),
            byte_end.alias("high"),
        )
    )


def fit_span_classifier(candidates: DataFrame, penalty: float = 0.01) -> SpanClassifier:
    """Fit the label model, then the classifier, on all spans from :func:`find_candidate_spans`."""
    count_rows = sorted(candidates.groupBy("features").count().collect())
    features = np.array([row["features"] for row in count_rows], float).reshape(
        -1, _NUM_FEATURES
    )
    counts = np.array([row["count"] for row in count_rows], float)
    votes = features[:, : len(LABELERS)] * list(LABELERS.values())
    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = compute_soft_labels(votes, reliabilities)
    weights = fit_logistic(
        features, counts * soft_labels, counts * (1 - soft_labels), penalty
    )
    return SpanClassifier(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def _detect_pii_spans(docs: DataFrame, threshold: float) -> DataFrame:
    with computed_once(find_candidate_spans(docs), "candidates") as candidates:
        classifier = fit_span_classifier(candidates)
        scored_df = candidates.withColumn(
            "probability", classifier.probability(F.col("features"))
        )
        accepted_df = scored_df.filter(
            F.col("certain") | (F.col("probability") >= threshold)
        )
        return materialize(_group_by_document(accepted_df), "personal-data")


def _extract_matches(text: Column, finder: SpanFinder, finder_id: int) -> Column:
    """Return a finder's matches with end offsets relative to the previous end, or null if none."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def to_match_struct(value: Column, index: Column) -> Column:
            gap = gaps[index]
            return F.struct(
                F.lit(finder_id).alias("finder"),
                index.alias("number"),
                value.alias("value"),
                F.right(gap, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                (F.length(gap) + F.length(value)).alias("characters"),
                (F.octet_length(gap) + F.octet_length(value)).alias("bytes"),
            )

        return F.transform(values, to_match_struct)

    def pair_with_gaps(values: Column) -> Column:
        gaps = F.split(text, finder.pattern)
        return F.when(
            F.size(values) > 0,
            let(gaps, lambda bound_gaps: build_matches(values, bound_gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(finder.pattern), 0), pair_with_gaps)


def _group_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate each document's ``spans`` and the byte-range replacements (``cuts``) to redact."""
    kind = F.col("kind")
    is_outermost = F.col("outermost")
    kind_rank = F.array_position(F.lit(list(KINDS)), kind)
    span = F.struct("kind", "start", "end", "certain", "probability")
    tag = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    redaction = F.when(is_outermost, F.struct("low", "high", tag.alias("replacement")))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_rank.alias("rank"), span.alias("span")))
    )
    preceding_window = preceding_spans_window(
        F.desc("certain"), kind_rank, F.desc("probability")
    )
    return (
        spans.withColumn("outermost", F.col("high") > reach("high", preceding_window))
        .filter(is_outermost | F.col("certain"))
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(
            sorted_spans["span"].alias("spans"),
            F.sort_array(F.collect_list(redaction)).alias("cuts"),
        )
    )
