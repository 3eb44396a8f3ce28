"""Cluster near-duplicate documents using a Jaccard similarity self-join on word n-grams.

Exact duplicates are collapsed first. A Chosen Path join over the distinct texts produces candidate
groups, and an exact comparison within each group produces links. The duplicate classes are the
connected components of those links. There are no false-positive links, and pairs at the similarity
threshold are found with the search's target recall.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.chosen_path import ChosenPath
from terrace.llm.components import connected_components
from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    deduplicate_by_key,
    unique_column_name,
    text_or_empty,
)
from terrace.llm.exact_links import TilingConfig, compute_exact_links
from terrace.llm.shingles import compute_minhash_sketches
from terrace.llm.words import text_udf
from terrace.llm.workspace import Store, hint_shuffle_hash, workspace
from terrace.operators.skew import salted_join
from terrace.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: words per shingle, candidate search and threshold, and comparison tile size."""

    width: int = 5
    search: ChosenPath = ChosenPath()
    tiling: TilingConfig = TilingConfig()


def duplicate_classes(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``is_first`` for each row of ``docs``.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. ``class_id`` is the minimum ``doc_id`` in the connected component, and
    ``is_first`` marks that canonical document. Null ids sort last, and the text hash breaks ties.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than the shingle
    width is a single shingle. A text that is null or has no words has no links and forms a
    singleton class. Other columns are ignored.
    """
    keyed_docs = docs.select(_exact_key().alias(DOCUMENT_KEY_COLUMN), "text")
    sketch = text_udf(
        lambda texts: compute_minhash_sketches(texts, join.width), "binary"
    )(F.col("text"))
    with workspace(docs.sparkSession, "near-duplicates") as store:
        doc_sketches = store(
            keyed_docs.select(
                DOCUMENT_KEY_COLUMN, f"{DOCUMENT_KEY_COLUMN}.*", sketch.alias("sketch")
            )
        )
        unique_texts = store(_deduplicate_texts(doc_sketches))
        candidate_links = join.search.links(
            unique_texts.select("node", "sketch"), store
        )
        candidate_groups = connected_components(candidate_links, store)
        candidate_keys = unique_texts.join(
            candidate_groups.toDF("node", "group"), "node"
        ).select(
            F.struct("doc_id", "fingerprint").alias(DOCUMENT_KEY_COLUMN),
            "node",
            "group",
            "copies",
        )
        candidate_docs = store(
            keyed_docs.join(hint_shuffle_hash(candidate_keys), DOCUMENT_KEY_COLUMN)
            .drop(DOCUMENT_KEY_COLUMN)
            .dropDuplicates(["node"])
        )
        links = store(
            compute_exact_links(
                candidate_docs, join.width, join.search.threshold, join.tiling, store
            )
        )

        canonical_key = F.coalesce("first", DOCUMENT_KEY_COLUMN)
        classes = store(_assign_classes(unique_texts, links, store))
        result = salted_join(
            doc_sketches, classes, ["fingerprint"], hashed=True
        ).select(
            "doc_id",
            canonical_key["doc_id"].alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (canonical_key == F.col(DOCUMENT_KEY_COLUMN)).alias("is_first"),
            DOCUMENT_KEY_COLUMN,
        )
        return materialize(result, "near-duplicates")


def remove_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return the canonical row of ``docs``, unchanged, for each of the :func:`duplicate_classes`.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    join_key = unique_column_name(docs, DOCUMENT_KEY_COLUMN)
    duplicate_keys = (
        duplicate_classes(docs, join)
        .filter("NOT is_first")
        .select(DOCUMENT_KEY_COLUMN)
        .distinct()
        .toDF(join_key)
    )
    return (
        deduplicate_by_key(docs, _exact_key(), duplicate_keys, join_key)
        .join(duplicate_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _exact_key() -> Column:
    """Build a key from the id and a text hash wide enough to make chance collisions negligible."""
    fingerprint = F.unhex(F.md5(text_or_empty()))
    return F.struct(F.col("doc_id").alias("doc_id"), fingerprint.alias("fingerprint"))


def _deduplicate_texts(doc_sketches: DataFrame) -> DataFrame:
    """Return a ``node`` id, minimum ``doc_id`` and ``copies`` count per distinct text with words."""
    return (
        doc_sketches.filter(F.length("sketch") > 0)
        .groupBy("fingerprint", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_classes(
    unique_texts: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Return ``n_links`` and the canonical key (``first``) for each text with copies or links."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        connected_components(links.select("node", "to"), store), "node"
    )
    class_members = store(
        unique_texts.join(linked_nodes, "node", "left")
        .select(
            "fingerprint",
            "doc_id",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    doc_key = F.struct("doc_id", "fingerprint")
    canonical_key = F.min_by(doc_key, F.struct(F.isnull("doc_id"), doc_key))
    canonical_keys = store(
        class_members.groupBy("root").agg(canonical_key.alias("first"))
    )
    return salted_join(class_members, canonical_keys, ["root"], "inner").select(
        "fingerprint", "n_links", "first"
    )
