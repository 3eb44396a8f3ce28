"""Finding and removing training documents that quote a benchmark, by suffix arrays.

Each task cuts its documents into shards, builds a suffix array over the words of each shard, and
binary-searches the suffixes of the test items in it. Texts are never shuffled for the search. The
benchmark is measured first and broadcast in blocks of bounded size, with one pass for each block.

Words are runs of ASCII letters, digits and characters outside ASCII, with A to Z in lower case.
They are compared as strings, so every match is verbatim.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    select_keyed_texts,
    unique_column_name,
    text_or_empty,
)
from terrace.llm.suffix_array import SuffixArray
from terrace.llm.words import (
    ALPHANUMERIC,
    Words,
    build_list_array,
    concat_ranges,
    build_struct_array,
    text_udf,
)
from terrace.sources.parquet import read_parquet
from terrace.sources.scratch import materialize, new_scratch_path

_OVERLAP_SCHEMA = """n_words long, item_ids array<string>,
    matches array<struct<start: long, length: long, item_id: string, item_start: long>>"""


@dataclass(frozen=True)
class OverlapRule:
    """What counts as contamination, and two sizes that only bound memory.

    A match needs ``window`` consecutive words of an item, or all the words of a shorter item. A
    document is contaminated if matches cover at least ``percent`` of its words.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row per document on what it shares with the ``benchmark`` (``item_id``, ``text``).

    Besides ``doc_id`` and ``n_words`` it has ``n_hit``, the words inside any match; the sorted
    ``item_ids`` that match, as strings; ``contaminated``; ``longest_match`` in words; and the
    ``matches``, each as long as it goes, with its word positions in the document and the item.

    Null texts have no words. Repeated rows and items count once, but different texts under one id
    each count. An item with a null id hits words without being listed. Other columns are ignored.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    (size,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    blocks = max(math.ceil((size or 0) / rule.block_bytes), 1)
    folder = new_scratch_path(docs.sparkSession, "overlaps")
    for number in range(blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number
        )
        _search_block(docs, block, rule, f"{folder}/block={number}")

    def gathered(name: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(F.collect_set(name))))
        )

    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (
        read_parquet(docs.sparkSession, folder)
        .groupBy(DOCUMENT_KEY_COLUMN, "n_words")
        .agg(
            gathered("item_ids").alias("item_ids"), gathered("matches").alias("matches")
        )
        .select(
            f"{DOCUMENT_KEY_COLUMN}.doc_id",
            "*",
            _count_covered_words(F.col("matches")).alias("n_hit"),
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * n_words)
        )
        .withColumn(
            "longest_match", F.coalesce(F.array_max("matches.length"), F.lit(0))
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows of ``docs``, as they are, that :func:`find_overlaps` doesn't find contaminated.

    Null and empty texts stay, and so does every repeat of a clean row.
    """
    name = unique_column_name(docs, DOCUMENT_KEY_COLUMN)
    tainted = (
        find_overlaps(docs, benchmark, rule)
        .filter("contaminated")
        .select(DOCUMENT_KEY_COLUMN)
        .toDF(name)
    )
    # Once stored their size is known, so if they are few, as is usual, no text is shuffled.
    tainted = materialize(tainted, "contaminated")
    return (
        docs.withColumn(name, document_key())
        .join(tainted, name, "left_anti")
        .drop(name)
    )


def _search_block(
    docs: DataFrame, items: DataFrame, rule: OverlapRule, path: str
) -> None:
    in_order = items.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")]
    )
    tests = docs.sparkSession.sparkContext.broadcast(
        _build_benchmark_suffixes(in_order, rule.window)
    )
    search = text_udf(
        lambda shard: _search_shard(shard, **tests.value),
        _OVERLAP_SCHEMA,
        rule.shard_bytes,
    )
    found = select_keyed_texts(docs).select(
        DOCUMENT_KEY_COLUMN, search(F.col("text")).alias("found")
    )
    found.select(DOCUMENT_KEY_COLUMN, "found.*").write.parquet(path)
    tests.destroy()


def _build_benchmark_suffixes(
    items: pa.Table, window: int
) -> dict[str, np.ndarray | pa.Array]:
    """The items as one run of word numbers, and how many words each suffix needs for a match.

    Suffixes that are too short to hold a window need 0, and aren't searched.
    """
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded = words.as_strings().dictionary_encode()
    patterns = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], -2)
    item_starts = words.bounds[:-1] + np.arange(len(items))
    widths = np.minimum(words.counts, window)
    windows = np.where(widths > 0, words.counts - widths + 1, 0)
    needed = np.zeros(len(patterns), np.int32)
    needed[concat_ranges(item_starts, windows)] = np.repeat(widths, windows)
    return {
        "vocabulary": encoded.dictionary,
        "patterns": patterns,
        "needed": needed,
        "item_starts": item_starts,
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(
    texts: pa.Array,
    vocabulary: pa.Array,
    patterns: np.ndarray,
    needed: np.ndarray,
    item_starts: np.ndarray,
    item_ids: pa.Array,
) -> pa.Array:
    """What the items match in each text. A word that no item has ends a suffix."""
    words = Words.of(texts, ALPHANUMERIC)
    numbers = pc.index_in(words.as_strings(), vocabulary).fill_null(-1).to_numpy() + 1
    index = SuffixArray(np.insert(numbers, words.bounds[1:], 0))
    text_starts = words.bounds[:-1] + np.arange(len(texts))

    lengths, origins = np.zeros((2, len(index.tokens)), np.int64)
    pairs = [np.zeros(0, np.int64)]
    for depth, starts, low, high in index.search(patterns, np.flatnonzero(needed)):
        reached = np.flatnonzero(needed[starts] <= depth)
        distinct = reached[np.unique(low[reached], return_index=True)[1]]
        counts = high[distinct] - low[distinct]
        places = index.order[concat_ranges(low[distinct], counts)]
        lengths[places], origins[places] = depth, np.repeat(starts[distinct], counts)

        new = reached[needed[starts[reached]] == depth]
        item = _find_segment_indices(item_starts, starts[new])
        distinct = np.unique(item << 32 | low[new], return_index=True)[1]
        counts = (high - low)[new[distinct]]
        text = _find_segment_indices(
            text_starts, index.order[concat_ranges(low[new[distinct]], counts)]
        )
        pairs.append(np.unique(text << 32 | np.repeat(item[distinct], counts)))

    quoting, quoted = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    places = np.flatnonzero(lengths)
    reach = np.maximum.accumulate(places + lengths[places])
    places = places[np.diff(reach, prepend=0) > 0]
    text = _find_segment_indices(text_starts, places)
    item = _find_segment_indices(item_starts, origins[places])
    matches = build_struct_array(
        start=places - text_starts[text],
        length=lengths[places],
        item_id=item_ids.take(item),
        item_start=origins[places] - item_starts[item],
    )
    return build_struct_array(
        n_words=words.counts,
        item_ids=build_list_array(quoting, len(texts), item_ids.take(quoted)),
        matches=build_list_array(text, len(texts), matches),
    )


def _find_segment_indices(starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, places, "right") - 1


def _count_covered_words(matches: Column) -> Column:
    """The number of words inside any of ``matches``, which are sorted by their start."""

    def state(covered: Column, reach: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), reach.cast("long").alias("reach")
        )

    def add(before: Column, match: Column) -> Column:
        reach = F.greatest(before["reach"], match["start"] + match["length"])
        return state(
            before["covered"] + reach - F.greatest(before["reach"], match["start"]),
            reach,
        )

    return F.aggregate(matches, state(F.lit(0), F.lit(0)), add)["covered"]
