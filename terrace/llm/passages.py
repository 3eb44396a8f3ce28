"""Remove long exact or near-duplicate passages from all but the first document containing them.

1. Seeds are runs of words (n-grams), sampled by winnowing so every long enough passage keeps some.
2. Each seed is paired with its first occurrence in the corpus, so a passage shared by a million
   documents produces a million matches rather than all pairs. Rare seeds are paired within their
   bucket, and frequent ones by an aggregation and a join.
3. Matches that are close together in both documents are merged into a region of each, and only
   those excerpts are fetched.
4. Matches within a pair of excerpts are chained and aligned; see :mod:`terrace.llm.chaining`.
5. A seed's first document may contain only part of a passage that later documents share, so the
   full windows around matched seeds that no chain covers are joined again. After this step, no
   verbatim passage remains in two documents.
6. Edits may break every seed of a passage, but not every short run, so all short runs outside the
   passages found so far are also joined and aligned; see :mod:`terrace.llm.runs`.
7. A run's first partner may not yield a passage either. The run is then retried with its next
   partners, until a passage covers it or its earlier occurrences are exhausted.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    select_keyed_texts,
    deduplicate_by_key,
    join_document_results,
)
from terrace.llm.runs import (
    choose_probes,
    find_next_matches,
    find_repeated_seeds,
    find_shared_runs,
    encode_words,
)
from terrace.llm.seeds import (
    COMPARISON_SCHEMA,
    PASSAGES_SCHEMA,
    PassageRule,
    align_excerpts,
    compare_excerpts,
    locate_spans,
)
from terrace.llm.spans import preceding_spans_window, reach, replace_spans
from terrace.llm.words import Words, iter_text_batches, build_struct_array
from terrace.llm.workspace import Store, hint_shuffle_hash, workspace
from terrace.session import settings
from terrace.sources.scratch import materialize

# The partner limit for runs not yet covered by a passage grows by this factor on each pass.
PARTNER_GROWTH = 64
# Maximum number of hash slots in the filter that drops unneeded texts before the join to regions.
FILTER_SLOTS = 1 << 18

# The collected lists are short, so a task can hold many before falling back to sort-based aggregation.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``docs`` with passages that occur in an earlier document removed from ``text``.

    Adds ``passages`` (word ``start`` and ``end``, ``source_id``, ``source_start``,
    ``identity``), ``n_removed_words``, and ``has_repeat``, which is also true for the source that
    keeps the passage. Existing columns with these names are overwritten.

    Words are split on ASCII whitespace, with A to Z lowercased. Documents are ordered by ``doc_id``,
    nulls last, with ties broken by a hash of the text. Duplicate rows count as one document and are
    all returned. Repeats within a document are kept. Null and empty texts are left unchanged.
    """
    texts = select_keyed_texts(docs)
    spark = docs.sparkSession
    with workspace(spark, "passages") as store, settings(spark, _HASH_AGGREGATE_CONF):
        keys, texts, text_bytes = _deduplicate_documents(texts, store)
        with workspace(spark, "passage-seeds") as seed_store:
            seed_passages = store(
                _find_seed_passages(texts, text_bytes, rule, seed_store)
            )
        numbered_docs = store(_number_documents(keys, seed_passages, store))
        run_passages = _find_run_passages(texts, text_bytes, numbered_docs, rule, store)
        passages = reduce(DataFrame.unionByName, run_passages, seed_passages)
        doc_results = materialize(_group_by_document(passages), "passages")

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": replace_spans(F.col("text"), result["cuts"]),
            "passages": F.coalesce(result["passages"], F.array()),
            "n_removed_words": F.coalesce(result["n_removed_words"], F.lit(0)),
            "has_repeat": result.isNotNull(),
        }

    return join_document_results(docs, doc_results, build_output_columns)


def _deduplicate_documents(
    texts: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame, int]:
    """Deduplicate the documents and return their keys, texts and total text size in bytes."""
    size = F.max(F.octet_length("text")).alias("bytes")
    row_count = F.count("*").alias("rows")
    doc_stats = store(texts.groupBy(DOCUMENT_KEY_COLUMN).agg(size, row_count))
    text_bytes, has_duplicates = doc_stats.agg(
        F.sum("bytes"), F.max("rows") > 1
    ).first()
    texts = (
        deduplicate_by_key(
            texts, F.col(DOCUMENT_KEY_COLUMN), doc_stats, DOCUMENT_KEY_COLUMN
        )
        if has_duplicates
        else texts
    )
    return doc_stats.select(DOCUMENT_KEY_COLUMN), texts, text_bytes or 0


def _find_seed_passages(
    texts: DataFrame, text_bytes: int, rule: PassageRule, store: Store
) -> DataFrame:
    """Find all verbatim passages, plus the near-duplicates detected through winnowed seeds."""
    seeds = store(find_repeated_seeds(texts, text_bytes, rule))
    regions = store(_merge_into_regions(_find_seed_matches(seeds, store), rule.margin))
    sides = _explode_sides(regions).withColumn(
        DOCUMENT_KEY_COLUMN, F.col(f"side.{DOCUMENT_KEY_COLUMN}")
    )
    excerpts = _extract_excerpts(_join_texts(sides, texts, DOCUMENT_KEY_COLUMN))
    comparisons = store(
        _compare_excerpts(excerpts, compare_excerpts, COMPARISON_SCHEMA, rule)
    )
    return _extract_aligned_passages(comparisons).unionByName(
        _find_verbatim_passages(comparisons, rule, store)
    )


def _find_run_passages(
    texts: DataFrame,
    text_bytes: int,
    numbered_docs: DataFrame,
    rule: PassageRule,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield the passages around short runs not covered by the spans in ``numbered_docs``."""
    texts = store(texts.join(hint_shuffle_hash(numbered_docs), DOCUMENT_KEY_COLUMN))
    shared_runs = find_shared_runs(texts, text_bytes, rule, store)
    probes = store(choose_probes(shared_runs, numbered_docs, text_bytes, rule))
    max_partners = 1
    word_codes = store(encode_words(texts, rule))
    while not probes.isEmpty():
        matches = find_next_matches(
            probes, shared_runs, word_codes, text_bytes, max_partners, rule, store
        )
        yield (
            passages := store(
                _find_passages_around_matches(matches, texts, rule, store)
            )
        )
        is_covered = F.col("word").between(
            F.col("start"), F.col("end") - rule.sure_words
        )
        spans = passages.select(
            F.col(DOCUMENT_KEY_COLUMN).alias("holder"), "start", "end"
        )
        keys = hint_shuffle_hash(numbered_docs.select("number", DOCUMENT_KEY_COLUMN))
        pending = matches.filter("tried < earlier").join(keys, "number")
        pending = pending.join(
            spans,
            (F.col(DOCUMENT_KEY_COLUMN) == F.col("holder")) & is_covered,
            "left_anti",
        )
        probes = store(pending.select(probes.columns).distinct())
        max_partners = max_partners * PARTNER_GROWTH


def _number_documents(keys: DataFrame, passages: DataFrame, store: Store) -> DataFrame:
    """Collect each document's passage ``spans`` and assign an increasing ``number`` in document order."""
    spans = passages.select(DOCUMENT_KEY_COLUMN, F.struct("start", "end").alias("span"))
    documents = (
        keys.unionByName(spans, allowMissingColumns=True)
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(F.collect_set("span").alias("spans"))
    )
    sorted_docs = store(documents).orderBy(
        F.isnull(f"{DOCUMENT_KEY_COLUMN}.doc_id"), DOCUMENT_KEY_COLUMN
    )
    return sorted_docs.withColumn("number", F.monotonically_increasing_id())


def _find_passages_around_matches(
    matches: DataFrame, texts: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Find the passages that contain or are adjacent to the given short-run matches."""

    def build_context_columns(word: Column) -> list[Column]:
        low = F.greatest(word - rule.reach, F.lit(0))
        high = word + rule.sure_words + rule.reach
        return [word.alias("word"), low.alias("low"), high.alias("high")]

    # Until the texts are joined, documents are keyed by number and ``low``/``high`` are word offsets.
    anchored_matches = matches.select(
        F.col("number").alias(DOCUMENT_KEY_COLUMN),
        "origin",
        *build_context_columns(F.col("word")),
        F.struct(*build_context_columns(F.col("source_word"))).alias("first"),
        F.array("word", "source_word").alias("seed"),
    )
    sides = _explode_sides(store(_merge_into_regions(anchored_matches, rule.reach)))
    sides = sides.withColumn("number", F.col(f"side.{DOCUMENT_KEY_COLUMN}"))
    excerpts = _extract_excerpts(_to_byte_offsets(_join_texts(sides, texts, "number")))
    own_start = F.col("own.word")
    source_start = F.col("source.word")
    anchors = F.transform(
        "seeds", lambda seed: F.array(seed[0] - own_start, seed[1] - source_start)
    )
    return_type = f"passages {PASSAGES_SCHEMA}"
    return _extract_aligned_passages(
        _compare_excerpts(
            excerpts.withColumn("seeds", anchors), align_excerpts, return_type, rule
        )
    )


def _prefixed_document_key(prefix: str = "") -> Column:
    """Build a document key from the ``doc_id`` and ``digest`` columns with the given ``prefix``."""
    return F.struct(
        *(F.col(prefix + name).alias(name) for name in ("doc_id", "digest"))
    )


def _find_seed_matches(seeds: DataFrame, store: Store) -> DataFrame:
    """Convert repeated seeds to matches. Only frequent seeds still need their first occurrence."""
    position_cols = ["word", "low", "high"]
    is_paired = F.col("first_word").isNotNull()
    own_cols = (
        _prefixed_document_key().alias(DOCUMENT_KEY_COLUMN),
        "seed",
        *position_cols,
    )
    first = F.struct(
        *(F.col(f"first_{name}").alias(name) for name in position_cols)
    ).alias("first")
    paired = seeds.filter(is_paired).select(
        *own_cols, first, _prefixed_document_key("first_").alias("origin")
    )
    return paired.unionByName(
        _join_first_occurrence(seeds.filter(~is_paired).select(*own_cols), store)
    )


def _join_first_occurrence(seeds: DataFrame, store: Store) -> DataFrame:
    """Join each later occurrence of a seed shared by multiple documents to its ``first`` occurrence."""
    occurrence = F.struct(
        F.isnull(f"{DOCUMENT_KEY_COLUMN}.doc_id").alias("nameless"),
        DOCUMENT_KEY_COLUMN,
        "word",
        "low",
        "high",
    )
    is_shared = F.min(F.hash(DOCUMENT_KEY_COLUMN)) != F.max(F.hash(DOCUMENT_KEY_COLUMN))
    first_occurrences = seeds.groupBy("seed").agg(
        F.min(occurrence).alias("first"), is_shared.alias("shared")
    )
    # With both sides materialized, adaptive query execution can split the join's skewed partitions.
    matches = seeds.join(
        hint_shuffle_hash(store(first_occurrences.filter("shared").drop("shared"))),
        "seed",
    )
    origin = F.col(f"first.{DOCUMENT_KEY_COLUMN}")
    first = F.struct("first.word", "first.low", "first.high")
    later_occurrences = matches.filter(
        (F.col("word") != F.col("first.word")) | (F.col(DOCUMENT_KEY_COLUMN) != origin)
    )
    return later_occurrences.withColumns({"origin": origin, "first": first})


def _merge_into_regions(matches: DataFrame, margin: int) -> DataFrame:
    """Merge matches whose margins touch in both documents into regions with ``own`` and ``source`` sides."""
    # Sorting by a leading numeric key is much faster than sorting by a struct.
    matches = matches.withColumn("pair", F.xxhash64(DOCUMENT_KEY_COLUMN, "origin"))
    pair_window = Window.partitionBy("pair", DOCUMENT_KEY_COLUMN, "origin").orderBy(
        "word", "first.word"
    )
    gaps = [
        F.abs(F.col(word_col) - F.lag(word_col).over(pair_window))
        for word_col in ("word", "first.word")
    ]

    def aggregate_side(key: str, prefix: str) -> Column:
        word = F.greatest(F.min(f"{prefix}word") - margin, F.lit(0))
        low = F.min(f"{prefix}low").alias("low")
        high = F.max(f"{prefix}high").alias("high")
        return F.struct(
            F.col(key).alias(DOCUMENT_KEY_COLUMN), word.alias("word"), low, high
        )

    sides = aggregate_side(DOCUMENT_KEY_COLUMN, "").alias("own"), aggregate_side(
        "origin", "first."
    ).alias("source")
    return (
        matches.withColumn("breaks", F.greatest(*gaps) > 2 * margin)
        .withColumn("stretch", F.count_if("breaks").over(pair_window))
        .groupBy("pair", DOCUMENT_KEY_COLUMN, "origin", "stretch")
        .agg(*sides, F.collect_set("seed").alias("seeds"))
        .select("own", "source", "stretch", "seeds")
    )


def _explode_sides(regions: DataFrame) -> DataFrame:
    """Explode each region into one row per ``side``, so a single join fetches both texts."""
    sides = regions.select(
        "*", F.posexplode(F.array("own", "source")).alias("place", "side")
    )
    is_own = F.col("place") == 0
    return sides.select(
        F.struct(
            F.col(f"own.{DOCUMENT_KEY_COLUMN}").alias("own"),
            f"source.{DOCUMENT_KEY_COLUMN}",
            "stretch",
        ).alias("stretch"),
        "side",
        is_own.alias("is_own"),
        (
            F.col(f"side.{DOCUMENT_KEY_COLUMN}") != F.col(f"own.{DOCUMENT_KEY_COLUMN}")
        ).alias("is_other"),
        F.when(is_own, F.col("seeds")).alias("seeds"),
    )


def _join_texts(sides: DataFrame, texts: DataFrame, join_key: str) -> DataFrame:
    """Join ``sides`` to ``texts``. A broadcast semi-join drops most unneeded texts before the shuffle."""
    slot = F.pmod(F.xxhash64(join_key), F.lit(FILTER_SLOTS))
    slots = F.broadcast(sides.select(slot.alias("slot")).distinct())
    return sides.join(texts.join(slots, slot == F.col("slot"), "left_semi"), join_key)


def _to_byte_offsets(sides: DataFrame) -> DataFrame:
    """Convert each ``side`` from word to byte offsets in its ``text``, and set its document key."""

    @F.arrow_udf("word int, low int, high int")
    def locate(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in iter_text_batches(texts):
            rows, words = slice(offset, offset := offset + len(batch)), Words.of(batch)
            start = starts[rows].to_numpy()
            end = np.minimum(ends[rows].to_numpy(), words.counts)
            results.append(
                build_struct_array(
                    **locate_spans(words, np.arange(len(batch)), start, end)
                )
            )
        return pa.concat_arrays(results)

    located = sides.withColumn("side", locate("text", "side.low", "side.high"))
    return located.withColumn(
        "side", F.struct(DOCUMENT_KEY_COLUMN, "side.word", "side.low", "side.high")
    )


def _extract_excerpts(sides: DataFrame) -> DataFrame:
    """Extract both excerpts of each region, trimming long sources before the next shuffle."""
    low = F.col("side.low")
    high = F.col("side.high")
    is_own = F.col("is_own")
    excerpt = F.substring(F.col("text").cast("binary"), low + 1, high - low).cast(
        "string"
    )
    columns = {
        "own": F.when(is_own, F.col("side")),
        "source": F.when(~is_own, F.col("side")),
        "own_excerpt": F.when(is_own, excerpt),
        # A document isn't aligned with itself, but windows around its repeated seeds stay candidates.
        "source_excerpt": F.when(F.col("is_other"), excerpt).otherwise(""),
        "seeds": F.col("seeds"),
    }
    # Alignment is expensive for the data size, so fix the partition count to prevent coalescing.
    n_partitions = int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    excerpts = (
        sides.withColumns(columns)
        .select("stretch", *columns)
        .repartition(n_partitions, "stretch")
    )
    return excerpts.groupBy("stretch").agg(
        *[F.max(name).alias(name) for name in columns]
    )


def _compare_excerpts(
    regions: DataFrame, compare_fn: Callable, return_type: str, rule: PassageRule
) -> DataFrame:
    @F.arrow_udf(return_type)
    def compare(texts: pa.Array, sources: pa.Array, seeds: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in iter_text_batches(texts):
            rows = slice(offset, offset := offset + len(batch))
            results.append(compare_fn(batch, sources[rows], seeds[rows], rule))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or Spark copies it into a filter and runs it in two Python workers.
    comparison = compare.asNondeterministic()(
        "own_excerpt", "source_excerpt", "seeds"
    ).alias("found")
    return regions.select("own", "source", comparison).select(
        "own", "source", "found.*"
    )


def _explode_with_document_offsets(
    comparisons: DataFrame, side: str, array_col: str
) -> DataFrame:
    """Explode ``array_col`` and convert its excerpt-relative offsets to document offsets for ``side``."""
    base_fields = {"word": "word", "low": "low", "high": "low"}
    doc_offsets = {
        name: F.col(name) + F.col(side)[base] for name, base in base_fields.items()
    }
    exploded = comparisons.select("own", "source", F.inline(array_col))
    return exploded.withColumns(
        {DOCUMENT_KEY_COLUMN: F.col(side)[DOCUMENT_KEY_COLUMN], **doc_offsets}
    )


def _extract_aligned_passages(comparisons: DataFrame) -> DataFrame:
    return _explode_with_document_offsets(comparisons, "own", "passages").selectExpr(
        DOCUMENT_KEY_COLUMN,
        f"source.{DOCUMENT_KEY_COLUMN} AS origin",
        "word AS start",
        "word + length AS end",
        "source.word + source_word AS source_start",
        "low",
        "high",
        "identity",
    )


def _find_verbatim_passages(
    comparisons: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Build passages from consecutive uncovered windows that are also uncovered in an earlier document."""
    own, source = (
        _explode_with_document_offsets(comparisons, side, f"{side}_windows")
        for side in ("own", "source")
    )
    matches = _join_first_occurrence(own.union(source).drop("own", "source"), store)
    # Flat columns are deduplicated by hash aggregation, whereas structs would require a sort.
    first_cols = (
        "origin.doc_id AS first_doc_id",
        "origin.digest AS first_digest",
        "first.word AS first",
    )
    pair_window = Window.partitionBy("pair", DOCUMENT_KEY_COLUMN, "origin").orderBy(
        "word"
    )
    return (
        matches.filter(F.col(DOCUMENT_KEY_COLUMN) != F.col("origin"))
        .selectExpr(f"{DOCUMENT_KEY_COLUMN}.*", "word", "low", "high", *first_cols)
        .dropDuplicates(["doc_id", "digest", "word"])
        .withColumns(
            {
                DOCUMENT_KEY_COLUMN: _prefixed_document_key(),
                "origin": _prefixed_document_key("first_"),
            }
        )
        .withColumn("pair", F.xxhash64(DOCUMENT_KEY_COLUMN, "origin"))
        .withColumn("run", F.col("word") - F.row_number().over(pair_window))
        .groupBy("pair", DOCUMENT_KEY_COLUMN, "origin", "run")
        .agg(
            F.min("word").alias("start"),
            (F.max("word") + rule.min_words).alias("end"),
            F.min_by("first", "word").alias("source_start"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.lit(1.0).alias("identity"),
        )
        .drop("pair", "run")
    )


def _group_by_document(passages: DataFrame) -> DataFrame:
    """Aggregate to one row per document that contains a duplicate passage or is the source of one."""
    preceding_window = preceding_spans_window("origin", "source_start")
    outermost = passages.withColumn("reach", reach("end", preceding_window)).filter(
        "end > reach"
    )
    source_id = F.col("origin.doc_id").alias("source_id")
    removals = outermost.select(
        DOCUMENT_KEY_COLUMN,
        F.struct("start", "end", source_id, "source_start", "identity").alias(
            "passage"
        ),
        F.struct("low", "high", F.lit("").alias("replacement")).alias("cut"),
        (F.col("end") - F.greatest("start", "reach")).alias("words"),
    )
    sources = passages.select(F.col("origin").alias(DOCUMENT_KEY_COLUMN))
    return (
        removals.unionByName(sources, allowMissingColumns=True)
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(
            F.sort_array(F.collect_list("passage")).alias("passages"),
            F.sort_array(F.collect_list("cut")).alias("cuts"),
            F.sum("words").alias("n_removed_words"),
        )
    )
