"""Find repeated seeds and join every run (word n-gram) of ``sure_words`` words to earlier ones.

Documents are numbered in order and carry the word ``spans`` already covered by passages. A run is
open if at least one of its words is uncovered. A probe is an open run to be matched: it has
``earlier`` occurrences in preceding documents, of which ``tried`` have already been checked.

Runs are bucketed by seed or by document for shuffling, with many runs packed into each row.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from terrace.llm.documents import DOCUMENT_KEY_COLUMN
from terrace.llm.partners import iter_block_slices, find_partners, may_be_rarest
from terrace.llm.seeds import PassageRule, is_in, find_seeds, is_duplicated
from terrace.llm.words import (
    Words,
    counts_to_offsets,
    mix64,
    concat_ranges,
    iter_text_batches,
    from_utf8_buffers,
    to_utf8_buffers,
    hash_ngrams,
)
from terrace.llm.workspace import Store

# Shuffle the runs in sequential passes so only one pass's shuffle data is on disk at a time.
NUM_PASSES = 2
MIN_BUCKETS = 48
BUCKET_TEXT_BYTES = 3 << 20
BUCKET_CONTEXTS = 50_000
BUCKET_DOCUMENT_BYTES = 16 << 20
# A seed with more occurrences than this in one batch is a hot key and is salted across buckets.
HOT_SEED_THRESHOLD = 4
# Context data grows faster than the corpus because chance matches increase. Use enough passes to
# keep each below this fraction of the corpus size in bytes; a small corpus needs only one.
PASS_FRACTION = 2 / 3
LEAST_SWEEP_BYTES = 64 << 20

_SEED_DTYPES = dict(
    seed=np.int64,
    digest=np.int64,
    word=np.int32,
    low=np.int32,
    high=np.int32,
    crowded=np.bool_,
)
_POSITION_DTYPES = dict(seed=np.int64, number=np.int64, word=np.int32)
_RUN_DTYPES = _POSITION_DTYPES | dict(open=np.bool_)
_SHARED_RUN_DTYPES = _POSITION_DTYPES | dict(count=np.int32, earlier=np.int32)
_PROBE_DTYPES = _POSITION_DTYPES | dict(earlier=np.int64, tried=np.int64)
_PROBE_SCHEMA = "seed long, number long, word int, earlier long, tried long"


def find_repeated_seeds(
    texts: DataFrame, text_bytes: int, rule: PassageRule
) -> DataFrame:
    """Return the later occurrences of the few winnowed seeds shared by multiple documents.

    The ``first_...`` columns describe the seed's first occurrence. Hot seeds are spread across
    tasks, so all their occurrences are returned, with nulls in those columns.
    """
    buckets = max(
        MIN_BUCKETS, 2 * text_bytes // ((rule.stride + 1) * BUCKET_TEXT_BYTES)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_seeds(batch, buckets, rule)
            for batch, _ in _slice_batches(batches, "text")
        )

    texts = texts.select(f"{DOCUMENT_KEY_COLUMN}.*", "text")
    id_type = dict(texts.dtypes)["doc_id"]
    fields = ["digest long", "word int", "low int", "high int", f"doc_id {id_type}"]
    schema = ", ".join(["seed long", *fields, *(f"first_{field}" for field in fields)])
    packed_df = texts.mapInArrow(
        pack_batches, f"{_packed_schema(*_SEED_DTYPES)}, ids array<{id_type}>"
    )
    return packed_df.groupBy("bucket").applyInArrow(_find_repeated_in_bucket, schema)


def find_shared_runs(
    texts: DataFrame, text_bytes: int, rule: PassageRule, store: Store
) -> DataFrame:
    """Return all occurrences of runs that are open in any document after the first containing them.

    Each row packs the occurrences for one ``seed_bucket`` and one document ``bucket``.
    """
    buckets = _num_seed_buckets(text_bytes) // NUM_PASSES
    doc_buckets = _num_document_buckets(texts, text_bytes)

    def filter_shared(key: tuple, bucket: pa.Table) -> pa.Table:
        shared = pa.table(
            _pack_by_document_bucket(
                _find_shared_in_bucket(bucket), _SHARED_RUN_DTYPES, doc_buckets
            )
        )
        return shared.append_column("seed_bucket", pa.repeat(key[0], len(shared)))

    def build_pass(part: int) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pack_runs(batch, words, part, buckets, rule)
                for batch, words in _split(batches)
            )

        schema = f"{_packed_schema(*_SHARED_RUN_DTYPES)}, seed_bucket long"
        packed_df = texts.select("number", "spans", "text").mapInArrow(
            pack_batches, _packed_schema(*_RUN_DTYPES)
        )
        return packed_df.groupBy("bucket").applyInArrow(filter_shared, schema)

    return reduce(
        DataFrame.union, [store(build_pass(part)) for part in range(NUM_PASSES)]
    )


def choose_probes(
    shared_runs: DataFrame, numbered_docs: DataFrame, text_bytes: int, rule: PassageRule
) -> DataFrame:
    """Select open runs that could be the rarest in a passage. Short, common lines yield none."""

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_runs(batches, _SHARED_RUN_DTYPES, needs="earlier"):
            yield from (
                _select_batch_probes(batch[block], rule)
                for block in iter_block_slices(len(batch), 256)
            )

    return (
        _group_by_document_bucket(
            numbered_docs.select("number", "spans"),
            shared_runs,
            _SHARED_RUN_DTYPES,
            text_bytes,
        )
        .applyInArrow(select_probes, "seed long, number long, word int, earlier int")
        .withColumns(
            {"earlier": F.col("earlier").cast("long"), "tried": F.lit(0).cast("long")}
        )
    )


def encode_words(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Hash each word to one byte in ``codes``, with a second byte in ``fine`` where needed."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_batch(batch, words, rule) for batch, words in _split(batches))

    schema = "number long, codes binary, fine binary"
    return texts.select("number", "text").mapInArrow(encode, schema)


def find_next_matches(
    probes: DataFrame,
    shared_runs: DataFrame,
    codes: DataFrame,
    text_bytes: int,
    max_matches: int,
    rule: PassageRule,
    store: Store,
) -> DataFrame:
    """Return up to ``max_matches`` further matches per probe, one per row, with ``tried`` advanced.

    The matching run starts at ``source_word`` in document number ``origin``.
    """
    aggregations = (F.max("earlier") + 1).alias("contexts"), F.max("number").alias(
        "last"
    )
    seed_stats = store(probes.groupBy("seed").agg(*aggregations))
    num_contexts = seed_stats.agg(F.sum("contexts")).first()[0] or 0
    context_bytes = num_contexts * (rule.sure_words + 2 * rule.reach)
    num_passes = 1 + int(
        context_bytes / max(PASS_FRACTION * text_bytes, LEAST_SWEEP_BYTES)
    )
    buckets = max(MIN_BUCKETS, num_contexts // (num_passes * BUCKET_CONTEXTS))
    doc_buckets = _num_document_buckets(codes, text_bytes)
    seed_bucket = F.pmod("seed", F.lit(_num_seed_buckets(text_bytes)))

    def select_sources(runs: pa.Table, seeds: pa.Table) -> pa.Table:
        return pa.table(
            _pack_by_document_bucket(
                _select_source_runs(runs, seeds), _PROBE_DTYPES, doc_buckets
            )
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = {name: batch[name].to_numpy() for name in _PROBE_DTYPES}
            yield _pack_by_document_bucket(runs, _PROBE_DTYPES, doc_buckets)

    def attach_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in _slice_batches(_with_runs(batches, _PROBE_DTYPES), "codes"):
            yield from _with_contexts(batch, buckets, rule)

    def match_bucket(runs: pa.Table) -> pa.Table:
        return _find_matches_in_bucket(runs, max_matches, rule)

    def build_pass(part: int) -> DataFrame:
        pass_probes, seeds = (
            df.filter(seed_bucket % num_passes == part) for df in (probes, seed_stats)
        )
        sources = (
            shared_runs.filter(F.col("seed_bucket") % num_passes == part)
            .select("seed_bucket", *_POSITION_DTYPES)
            .groupBy("seed_bucket")
            .cogroup(
                seeds.select(seed_bucket.alias("bucket"), "seed", "last").groupBy(
                    "bucket"
                )
            )
            .applyInArrow(select_sources, _packed_schema(*_PROBE_DTYPES))
        )
        runs = sources.union(
            pass_probes.mapInArrow(pack_batches, _packed_schema(*_PROBE_DTYPES))
        )
        return (
            _group_by_document_bucket(codes, runs, _PROBE_DTYPES, text_bytes)
            .applyInArrow(
                attach_contexts, _packed_schema(*_PROBE_DTYPES, "codes", "fine")
            )
            .groupBy("bucket")
            .applyInArrow(
                match_bucket, f"{_PROBE_SCHEMA}, origin long, source_word int"
            )
        )

    return reduce(
        DataFrame.union, [store(build_pass(part)) for part in range(num_passes)]
    )


def _num_seed_buckets(text_bytes: int) -> int:
    return NUM_PASSES * max(MIN_BUCKETS, text_bytes // (NUM_PASSES * BUCKET_TEXT_BYTES))


def _num_document_buckets(documents: DataFrame, text_bytes: int) -> int:
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, text_bytes // BUCKET_DOCUMENT_BYTES)


def _group_by_document_bucket(
    documents: DataFrame, runs: DataFrame, dtypes: dict, text_bytes: int
) -> GroupedData:
    """Group ``documents`` and their packed ``runs`` by document bucket."""
    bucket = F.pmod("number", F.lit(_num_document_buckets(documents, text_bytes)))
    packed_df = runs.select("bucket", F.struct(*dtypes).alias("runs"))
    combined_df = documents.withColumn("bucket", bucket).unionByName(
        packed_df, allowMissingColumns=True
    )
    return combined_df.groupBy("bucket")


def _with_runs(
    batches: Iterator[pa.RecordBatch], dtypes: dict, needs: str | None = None
) -> list[pa.RecordBatch]:
    """Attach a ``runs`` list to each document in a :func:`_group_by_document_bucket` group.

    Runs with 0 in the field named by ``needs`` are dropped, as are documents without runs.
    """
    bucket = pa.Table.from_batches(batches)
    packed = bucket["runs"].drop_null()
    runs = {
        name: _unpack(pc.struct_field(packed, name), dtype)
        for name, dtype in dtypes.items()
    }
    doc_number = runs.pop("number")
    order = np.flatnonzero(runs[needs]) if needs else np.arange(len(doc_number))
    if not len(order):
        return []
    order = order[np.argsort(doc_number[order])]
    starts = np.flatnonzero(np.diff(doc_number[order], prepend=-1))
    doc_rows = pc.index_in(doc_number[order[starts]], bucket["number"].combine_chunks())
    values = pa.StructArray.from_arrays(
        [field[order] for field in runs.values()], list(runs)
    )
    run_lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), values
    )
    return (
        bucket.drop_columns("runs")
        .take(doc_rows)
        .append_column("runs", run_lists)
        .to_batches()
    )


def _pack_by_document_bucket(runs: dict, dtypes: dict, buckets: int) -> pa.RecordBatch:
    """Pack ``runs`` into one row per document bucket."""
    order, bucket, offsets = _partition_by_hash(runs["number"], buckets)
    packed = {
        name: _pack(offsets, runs[name][order].astype(dtype))
        for name, dtype in dtypes.items()
    }
    return pa.record_batch({"bucket": bucket, **packed})


def _slice_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple]:
    for batch in batches:
        offset = 0
        for chunk in iter_text_batches(batch[column]):
            yield batch[offset : (offset := offset + len(chunk))], chunk


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    return (
        (batch, Words.of(texts)) for batch, texts in _slice_batches(batches, "text")
    )


def _packed_schema(*names: str) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in names)])


def _pack(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Serialize ``values`` into one binary value per pair of consecutive ``offsets``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return from_utf8_buffers(offsets * row_bytes, values.tobytes()).view(pa.binary())


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(to_utf8_buffers(chunk)[1] for chunk in column.chunks), kind
    )


def _fast_mod(hashes: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``hashes % divisor`` in a compact dtype. NumPy vectorizes ``//`` but not ``%``."""
    return (hashes - hashes // divisor * divisor).astype(np.min_scalar_type(divisor))


def _partition_by_hash(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``hashes`` by bucket, the non-empty buckets and their offsets."""
    bucket = _fast_mod(hashes, buckets)
    non_empty = np.flatnonzero(sizes := np.bincount(bucket))
    return (
        np.argsort(bucket, kind="stable"),
        non_empty,
        counts_to_offsets(sizes[non_empty]),
    )


def _flatten_struct_lists(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into parent row indices followed by one array per field."""
    fields = (field.to_numpy() for field in column.flatten().flatten())
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), *fields


def _span_coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Flag which of ``size`` positions start a ``width``-word window fully covered by the spans."""
    covered = np.zeros(size + width, bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        covered[start:end] = True
    return reduce(
        np.logical_and, (covered[shift : shift + size] for shift in range(width))
    )


def _pack_seeds(
    batch: pa.RecordBatch, buckets: int, rule: PassageRule
) -> pa.RecordBatch:
    """Pack seeds into one row per bucket, flagging the batch's hot seeds as ``crowded``."""
    row, seed, word, low, high = _flatten_struct_lists(find_seeds(batch["text"], rule))
    sorted_seeds = np.sort(seed)
    bucket_keys = seed.astype(np.uint64)
    is_hot = is_in(
        seed,
        sorted_seeds[HOT_SEED_THRESHOLD:][
            sorted_seeds[HOT_SEED_THRESHOLD:] == sorted_seeds[:-HOT_SEED_THRESHOLD]
        ],
    )
    # Leave one occurrence in the seed's own bucket to mark it as hot. Salt the rest to avoid skew.
    salt_idx = np.delete(
        np.flatnonzero(is_hot), np.unique(seed[is_hot], return_index=True)[1]
    )
    bucket_keys[salt_idx] = mix64(bucket_keys[salt_idx] + salt_idx.view(np.uint64))
    order, bucket, offsets = _partition_by_hash(bucket_keys, buckets)
    digest = batch["digest"].to_numpy()[row]
    columns = dict(
        seed=seed, digest=digest, word=word, low=low, high=high, crowded=is_hot
    )
    packed = {name: _pack(offsets, values[order]) for name, values in columns.items()}
    ids = pa.ListArray.from_arrays(
        offsets.astype(np.int32), batch["doc_id"].take(row[order])
    )
    return pa.record_batch({"bucket": bucket, **packed, "ids": ids})


def _find_repeated_in_bucket(bucket: pa.Table) -> pa.Table:
    seeds = {name: _unpack(bucket[name], dtype) for name, dtype in _SEED_DTYPES.items()}
    seed = seeds.pop("seed")
    ids = pc.list_flatten(bucket["ids"]).combine_chunks()
    is_hot = is_in(seed, seed[seeds.pop("crowded")])
    indices = np.flatnonzero(is_duplicated(seed) & ~is_hot)
    # Null ids rank last.
    keys = (
        seed[indices],
        pc.rank(ids.take(indices), tiebreaker="dense").to_numpy(),
        seeds["digest"][indices],
    )
    order = np.lexsort((seeds["word"][indices], *keys[::-1]))
    indices, keys = indices[order], [key[order] for key in keys]
    group_start = _group_starts(keys[0])
    is_shared = (
        np.bincount(group_start, _group_starts(*keys) > group_start)[group_start] > 0
    )
    is_repeat = is_shared & (group_start < np.arange(len(indices)))
    output_idx = np.append(indices[is_repeat], np.flatnonzero(is_hot))
    first_idx = pa.concat_arrays(
        [pa.array(indices[group_start[is_repeat]]), pa.nulls(is_hot.sum(), pa.int64())]
    )
    occurrences = {name: pa.array(values) for name, values in seeds.items()} | {
        "doc_id": ids
    }
    columns = {
        prefix + name: values.take(rows)
        for prefix, rows in [("", output_idx), ("first_", first_idx)]
        for name, values in occurrences.items()
    }
    return pa.table({"seed": seed[output_idx], **columns})


def _pack_runs(
    batch: pa.RecordBatch, words: Words, part: int, buckets: int, rule: PassageRule
) -> pa.RecordBatch:
    """Pack one pass's runs into one row per bucket, far cheaper to shuffle than one row per run."""
    run_hashes = hash_ngrams(words.hashes(), rule.sure_words)
    in_pass = np.zeros(len(words.starts), bool)
    in_pass[: len(run_hashes)] = _fast_mod(run_hashes, NUM_PASSES) == part
    tail_lengths = np.minimum(words.counts, rule.sure_words - 1)
    in_pass[concat_ranges(words.bounds[1:] - tail_lengths, tail_lengths)] = False
    indices = np.flatnonzero(in_pass)
    seed = run_hashes[indices].view(np.int64)
    counts = np.diff(np.searchsorted(indices, words.bounds))
    order, bucket, offsets = _partition_by_hash(seed // NUM_PASSES, buckets)
    span_row, start, end = _flatten_struct_lists(batch["spans"])
    doc_offsets = words.bounds[span_row]
    columns = dict(
        seed=seed,
        number=np.repeat(batch["number"].to_numpy(), counts),
        word=(indices - np.repeat(words.bounds[:-1], counts)).astype(np.int32),
        open=~_span_coverage_mask(
            len(words.starts), doc_offsets + start, doc_offsets + end, rule.sure_words
        )[indices],
    )
    packed = {name: _pack(offsets, values[order]) for name, values in columns.items()}
    return pa.record_batch({"bucket": bucket * NUM_PASSES + part, **packed})


def _find_shared_in_bucket(bucket: pa.Table) -> dict:
    seed, doc_number, word, is_open = (
        _unpack(bucket[name], dtype) for name, dtype in _RUN_DTYPES.items()
    )
    order = np.flatnonzero(is_duplicated(seed))
    order = order[np.lexsort((doc_number[order], seed[order]))]
    seed = seed[order]
    doc_number = doc_number[order]
    word = word[order]
    group_start = _group_starts(seed)
    earlier = (_group_starts(seed, doc_number) - group_start) * is_open[order]
    count = np.bincount(group_start)[group_start]
    is_needed = np.bincount(group_start, earlier)[group_start] > 0
    runs = dict(seed=seed, number=doc_number, word=word, count=count, earlier=earlier)
    return {name: values[is_needed] for name, values in runs.items()}


def _select_source_runs(bucket: pa.Table, seeds: pa.Table) -> dict:
    """Select the bucket's runs that precede the ``last`` document with a probe for their seed."""
    runs = {
        name: _unpack(bucket[name], dtype) for name, dtype in _POSITION_DTYPES.items()
    }
    last_doc = seeds["last"].take(
        pc.index_in(runs["seed"], seeds["seed"].combine_chunks())
    )
    indices = np.flatnonzero(runs["number"] < last_doc.fill_null(0).to_numpy())
    zeros = np.zeros(len(indices), np.int64)
    return {name: values[indices] for name, values in runs.items()} | dict(
        earlier=zeros, tried=zeros
    )


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each row's group. Rows must be sorted by ``keys``."""
    starts = np.arange(len(keys[0]))
    starts[1:] *= np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.maximum.accumulate(starts)


def _select_batch_probes(batch: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    row, seed, word, count, earlier = _flatten_struct_lists(batch["runs"])
    span_row, start, end = _flatten_struct_lists(batch["spans"])
    lengths = np.zeros(len(batch), np.int32)
    np.maximum.at(lengths, np.append(row, span_row), np.append(word + 1, end))
    doc_offsets = counts_to_offsets(lengths + rule.reach) + rule.reach
    # Runs covered by a passage are never probes, so treat them as more frequent than all others.
    covered = _span_coverage_mask(
        doc_offsets[-1],
        doc_offsets[span_row] + start,
        doc_offsets[span_row] + end,
        rule.sure_words,
    )
    counts = covered * (count.max() + 1)
    counts[doc_offsets[row] + word] = count
    runs = dict(seed=seed, number=batch["number"].take(row), word=word, earlier=earlier)
    return pa.record_batch(runs).filter(
        may_be_rarest(counts, doc_offsets[row] + word, rule)
    )


def _encode_batch(
    batch: pa.RecordBatch, words: Words, rule: PassageRule
) -> pa.RecordBatch:
    hashes = words.hashes()
    codes = 2 + _fast_mod(hashes, 254)
    is_uniform = np.ones(max(len(codes) - rule.sure_words + 1, 0), bool)
    for shift in range(1, rule.sure_words):
        is_uniform &= codes[shift : shift + len(is_uniform)] == codes[: len(is_uniform)]
    has_uniform_run = (
        np.diff(np.searchsorted(np.flatnonzero(is_uniform), words.bounds)) > 0
    )
    counts = words.counts * has_uniform_run
    fine_codes = (hashes[concat_ranges(words.bounds[:-1], counts)] >> 56).astype(
        np.uint8
    )
    encoded = dict(
        codes=_pack(words.bounds, codes),
        fine=_pack(counts_to_offsets(counts), fine_codes),
    )
    return pa.record_batch({"number": batch["number"], **encoded})


def _needs_fine_code(codes: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Flag runs of one repeated code, which need a second byte as a collision counts many times."""
    run = codes[:, rule.reach : rule.reach + rule.sure_words]
    return (run == run[:, :1]).all(1)


def _windows(codes: pa.Array, rule: PassageRule) -> tuple[np.ndarray, np.ndarray]:
    """Return every run's zero-padded context window and the offset of each document's first run."""
    padding, separator = (
        pa.scalar(bytes(size), codes.type) for size in (rule.reach, 0)
    )
    doc_offsets, data = to_utf8_buffers(
        pc.binary_join_element_wise(padding, codes, separator)
    )
    padded = np.frombuffer(data + bytes(rule.sure_words + rule.reach), np.uint8)
    width = rule.sure_words + 2 * rule.reach
    return np.lib.stride_tricks.sliding_window_view(padded, width), doc_offsets


def _with_contexts(
    batch: pa.RecordBatch, buckets: int, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the documents' runs with their surrounding word codes, packed by bucket."""
    row, seed, word, earlier, tried = _flatten_struct_lists(batch["runs"])
    doc_number = batch["number"].to_numpy()[row]
    runs = dict(seed=seed, number=doc_number, word=word, earlier=earlier, tried=tried)
    # Deduplicate by position, keeping the probe when a run is both a probe and a source.
    positions = row << 32 | word
    sorted_idx = np.argsort(positions << 1 | (earlier == 0))
    unique_idx = sorted_idx[np.diff(positions[sorted_idx], prepend=-1) > 0]
    (coarse, coarse_offsets), (fine, fine_offsets) = (
        _windows(batch[name], rule) for name in ("codes", "fine")
    )
    for indices in (
        unique_idx[block]
        for block in iter_block_slices(len(unique_idx), BUCKET_CONTEXTS)
    ):
        order, bucket, offsets = _partition_by_hash(
            mix64(seed[indices].view(np.uint64)), buckets
        )
        indices = indices[order]
        codes = coarse[coarse_offsets[row[indices]] + word[indices]]
        fine_idx = np.flatnonzero(_needs_fine_code(codes, rule))
        fine_codes = fine[
            fine_offsets[row[indices[fine_idx]]] + word[indices[fine_idx]]
        ]
        packed = {
            name: _pack(offsets, values[indices]) for name, values in runs.items()
        }
        packed |= dict(
            codes=_pack(offsets, codes),
            fine=_pack(fine_idx.searchsorted(offsets), fine_codes),
        )
        yield pa.record_batch({"bucket": bucket, **packed})


def _unpack_contexts(
    bucket: pa.Table, order: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Unpack the bucket's contexts in the given ``order``, in chunks so they are copied only once."""
    width = rule.sure_words + 2 * rule.reach
    inverse_order = np.argsort(order)
    offset = 0
    contexts = np.empty((len(order), width), np.uint16)
    for batch, _ in _slice_batches(bucket.to_batches(), "codes"):
        packed = (
            np.frombuffer(to_utf8_buffers(batch[name])[1], np.uint8)
            for name in ("codes", "fine")
        )
        codes, fine_codes = (
            values.reshape(-1, width).astype(np.uint16) for values in packed
        )
        codes[_needs_fine_code(codes, rule)] |= fine_codes << 8
        contexts[inverse_order[offset : (offset := offset + len(codes))]] = codes
    return contexts


def _find_matches_in_bucket(
    bucket: pa.Table, max_matches: int, rule: PassageRule
) -> pa.Table:
    runs = {name: _unpack(bucket[name], dtype) for name, dtype in _PROBE_DTYPES.items()}
    order = np.lexsort((runs["word"], runs["number"], runs["seed"]))
    runs = {name: values[order] for name, values in runs.items()}
    seed, doc_number, word, earlier, tried = runs.values()
    group_start = _group_starts(seed)
    contexts = _unpack_contexts(bucket, order, rule)
    streak_starts = _group_starts(seed, doc_number, word - np.arange(len(word)))
    streak_ids = np.unique(streak_starts, return_inverse=True)[1]
    probe_idx, source_idx = find_partners(
        contexts,
        streak_ids,
        group_start + tried,
        group_start + earlier,
        max_matches,
        rule,
    )
    # A probe with fewer than max_matches matches has exhausted its earlier occurrences.
    end = np.searchsorted(probe_idx, probe_idx, "right")
    is_exhausted = end - np.searchsorted(probe_idx, probe_idx) < max_matches
    tried = np.where(
        is_exhausted,
        earlier[probe_idx],
        source_idx[end - 1] + 1 - group_start[probe_idx],
    )
    probes = {name: values[probe_idx] for name, values in runs.items()}
    return pa.table(
        probes
        | dict(tried=tried, origin=doc_number[source_idx], source_word=word[source_idx])
    )
