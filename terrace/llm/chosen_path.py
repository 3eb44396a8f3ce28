"""Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018) over MinHash tokens.

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` token positions on
average and partitions its sets by the token at each position. A pair at the threshold therefore
shares one path in expectation, while less similar pairs are quickly separated. Small buckets are
compared by brute force and large ones are split recursively. Enough runs execute in parallel to
reach the target recall.

Buckets are split with shuffles until they fit in a single task, where the recursion continues
locally. Splitting cannot separate near-duplicates, so dense buckets are compared by brute force
or, if too large, resolved around a pivot set.

Listing all pairs could produce quadratic output, so the result contains only enough edges to
connect every pair found.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.shingles import SKETCH_TOKENS, unpack_sketches
from terrace.llm.words import (
    counts_to_offsets,
    build_list_array,
    mix64,
    build_struct_array,
)
from terrace.llm.workspace import Store
from terrace.operators.skew import salted_join

# Number of splits between shuffles. Few sets remain after the first round, so later rounds can
# afford more splits and multiple paths, which preserves recall at any recursion depth.
_FIRST_SPLITS = 3
_LATER_SPLITS = 6

_DENSE_SHARE = 0.25


@dataclass(frozen=True)
class ChosenPath:
    """Similarity join that finds pairs at or above ``threshold`` with the target ``recall``.

    Buckets of at most ``bucket_limit`` sets are compared by brute force. ``task_limit`` is the
    maximum size of a bucket processed by a single task.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 256
    task_limit: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )

    def max_distance(self) -> int:
        """Return the Hamming distance cutoff that uses at most 10% of the false-negative budget."""
        tail_probs = 1 - np.cumsum(self._distance_odds())
        return int(np.argmax(tail_probs <= (1 - self.recall) / 10))

    def later_paths(self) -> int:
        """Return the paths per large bucket for a pair at ``max_distance`` to likely share one."""
        similarity = 1 - self.max_distance() / SKETCH_TOKENS
        return math.ceil(1.25 * (self.threshold / similarity) ** _LATER_SPLITS)

    def runs(self) -> int:
        """Return the fewest runs that reach the target recall, given path survival probability."""
        probs = self._distance_odds()[: self.max_distance() + 1]
        similarity = 1 - np.arange(len(probs)) / SKETCH_TOKENS
        frac, whole = math.modf(1 / self.threshold)

        def survival_prob(num_splits: int, prob: np.ndarray) -> np.ndarray:
            for _ in range(num_splits):
                prob = 1 - (1 - similarity * prob) ** whole * (
                    1 - frac * similarity * prob
                )
            return prob

        limit_prob = np.ones(len(probs))
        for _ in range(100):
            limit_prob = (
                1 - (1 - survival_prob(_LATER_SPLITS, limit_prob)) ** self.later_paths()
            )
        miss_prob = 1 - survival_prob(_FIRST_SPLITS, limit_prob)
        return next(
            n for n in itertools.count(1) if probs @ (1 - miss_prob**n) >= self.recall
        )

    def links(self, sketches: DataFrame, store: Store) -> DataFrame:
        """Return edges (``node``, ``to``) that connect similar ``sketches`` (node, sketch)."""
        small_buckets, pivot_links = [], []
        members = self._split(
            sketches, F.lit(self.seed).cast("long"), self.runs(), _FIRST_SPLITS
        )
        while True:
            bucket_sizes = store(members.groupBy("path").count().filter("count > 1"))
            with_sizes = store(
                salted_join(members, bucket_sizes, ["path"], "inner", hashed=True)
            )
            is_small = F.col("count") <= self.task_limit
            small_buckets.append(with_sizes.filter(is_small).select("path", "node"))
            if bucket_sizes.filter(~is_small).count() == 0:
                break
            large = self._around_pivots(
                with_sizes.filter(~is_small).join(sketches, "node"), store
            )
            pivot_links.append(
                large.filter("linked").select("node", F.col("pivot").alias("to"))
            )
            small_buckets.append(
                large.filter(~F.col("settled") & is_small).select("path", "node")
            )
            oversized = large.filter(~F.col("settled") & ~is_small)
            if oversized.count() == 0:
                break
            members = self._split(
                oversized, F.col("path"), self.later_paths(), _LATER_SPLITS
            )
        bucket_links = self._finish_in_tasks(
            reduce(DataFrame.union, small_buckets), sketches
        )
        return reduce(DataFrame.union, pivot_links, bucket_links)

    def _distance_odds(self) -> np.ndarray:
        """Return the binomial PMF of the sketch Hamming distance for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * (1 - p) ** k * p ** (n - k) for k in range(n + 1)]
        )

    def _split(
        self, sketches: DataFrame, bucket_id: Column, num_paths: int, num_splits: int
    ) -> DataFrame:
        """Assign sets to buckets by splitting ``num_splits`` times along ``num_paths`` paths."""

        @F.arrow_udf("array<long>")
        def assign_buckets(packed: pa.Array, bucket_ids: pa.Array) -> pa.Array:
            row_idx, path = self._descend(
                unpack_sketches(packed), bucket_ids.to_numpy(), num_paths, num_splits
            )
            return build_list_array(row_idx, len(packed), pa.array(path))

        return sketches.select(
            "node", F.explode(assign_buckets("sketch", bucket_id)).alias("path")
        )

    def _descend(
        self,
        tokens: np.ndarray,
        bucket_ids: np.ndarray,
        num_paths: int,
        num_splits: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and their new bucket IDs. Each bucket's ID seeds its sampling."""
        branching_factor = 1 / self.threshold
        row_idx, path_idx = np.divmod(np.arange(len(tokens) * num_paths), num_paths)
        path = mix64(
            mix64(bucket_ids.view(np.uint64))[row_idx] + path_idx.view(np.uint64) + 1
        )
        for _ in range(num_splits):
            fanout = np.floor(branching_factor + (path >> 11) / 2**53).astype(np.int64)
            parent, child = np.nonzero(
                np.arange(math.ceil(branching_factor)) < fanout[:, None]
            )
            row_idx = row_idx[parent]
            child_hash = mix64(path[parent] + child.astype(np.uint64))
            path = mix64(child_hash + tokens[row_idx, child_hash % SKETCH_TOKENS])
        return row_idx, path.view(np.int64)

    def _around_pivots(self, members: DataFrame, store: Store) -> DataFrame:
        """Pick a random ``pivot`` per large bucket and flag members as ``linked`` or ``settled``.

        If enough sets are close to the pivot, they are marked ``settled`` for removal from the
        bucket and subtracted from its ``count``. By the triangle inequality, any set close to a
        settled set is within their radius plus ``max_distance`` of the pivot, so linking all sets
        in that range loses no pairs.
        """

        @F.arrow_udf("short")
        def hamming_distance(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                _hamming_distances(unpack_sketches(left), unpack_sketches(right))
            )

        pivot = F.struct(
            F.col("node").alias("pivot"), F.col("sketch").alias("pivot_sketch")
        )
        sampled_pivot = F.min_by(pivot, F.xxhash64("path", "sketch")).alias("drawn")
        pivots = members.groupBy("path").agg(sampled_pivot).select("path", "drawn.*")
        distances = salted_join(members, store(pivots), ["path"], "inner")
        distances = distances.withColumn(
            "distance", hamming_distance("sketch", "pivot_sketch")
        )
        distances = store(distances.drop("pivot_sketch"))
        distance = F.col("distance")
        max_distance = self.max_distance()
        dense_buckets = (
            distances.filter(distance <= max_distance)
            .groupBy("path", "count")
            .agg(F.count("*").alias("close"), F.max(distance).alias("radius"))
            .filter(F.col("close") >= _DENSE_SHARE * F.col("count"))
            .drop("count")
        )
        return salted_join(distances, store(dense_buckets), ["path"]).withColumns(
            {
                "linked": F.isnotnull("radius")
                & (distance <= F.col("radius") + max_distance),
                "settled": F.isnotnull("radius") & (distance <= max_distance),
                "count": F.col("count") - F.coalesce("close", F.lit(0)),
            }
        )

    def _finish_in_tasks(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Compute the edges within buckets that fit in a single task."""
        max_distance = self.max_distance()
        num_paths = self.later_paths()

        @F.arrow_udf("array<struct<node: long, to: long>>")
        def find_links(buckets: pa.Array, bucket_ids: pa.Array) -> pa.Array:
            nodes, packed = buckets.flatten().flatten()
            tokens = unpack_sketches(packed)
            offsets = counts_to_offsets(buckets.value_lengths().to_numpy())
            edges = [
                start
                + self._recurse(tokens[start:end], bucket_id, max_distance, num_paths)
                for start, end, bucket_id in zip(
                    offsets, offsets[1:], bucket_ids.to_numpy()
                )
            ]
            src, dst = np.concatenate(edges, axis=1)
            bucket_idx = np.searchsorted(offsets, src, "right") - 1
            return build_list_array(
                bucket_idx,
                len(buckets),
                build_struct_array(node=nodes.take(src), to=nodes.take(dst)),
            )

        # Deduplicate small buckets with identical members. Larger ones each keep their own seed.
        buckets = members.groupBy("path").agg(
            F.sort_array(F.collect_set("node")).alias("nodes")
        )
        return (
            buckets.groupBy(
                "nodes", F.when(F.size("nodes") > self.bucket_limit, F.col("path"))
            )
            .agg(F.min("path").alias("path"))
            .select("path", F.explode("nodes").alias("node"))
            .join(sketches, "node")
            .groupBy("path")
            .agg(
                F.sort_array(F.collect_list(F.struct("node", "sketch"))).alias("bucket")
            )
            .select(F.inline(find_links("bucket", "path")))
        )

    def _recurse(
        self, tokens: np.ndarray, bucket_id: int, max_distance: int, num_paths: int
    ) -> np.ndarray:
        """Return index pairs connecting a bucket's rows that are at most ``max_distance`` apart."""
        if len(tokens) <= self.bucket_limit:
            return _cluster_brute_force(tokens, max_distance)
        hashes = mix64((tokens.sum(axis=1, dtype=np.int64) ^ bucket_id).view(np.uint64))
        if (
            _hamming_distances(tokens, tokens[np.argmin(hashes)]) <= max_distance
        ).mean() >= _DENSE_SHARE:
            return _cluster_brute_force(tokens, max_distance)
        row_idx, paths = self._descend(
            tokens, np.full(len(tokens), bucket_id), num_paths, _LATER_SPLITS
        )
        order = np.argsort(paths, kind="stable")
        edges = [np.zeros((2, 0), np.int64)]
        child_ids, starts, sizes = np.unique(
            paths[order], return_index=True, return_counts=True
        )
        for child_id, start, size in np.stack([child_ids, starts, sizes], axis=1)[
            sizes > 1
        ]:
            rows = row_idx[order[start : start + size]]
            edges.append(
                rows[self._recurse(tokens[rows], child_id, max_distance, num_paths)]
            )
        return np.unique(np.concatenate(edges, axis=1), axis=1)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).sum(axis=1, dtype=np.int16)


def _cluster_brute_force(tokens: np.ndarray, max_distance: int) -> np.ndarray:
    """Cluster by single linkage at ``max_distance`` and return (row, root) index pairs.

    The root is the first row of each cluster. Self-pairs are omitted.
    """
    rows = unvisited = np.arange(len(tokens))
    roots = rows.copy()
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            current = frontier.pop()
            is_close = (
                _hamming_distances(tokens[unvisited], tokens[current]) <= max_distance
            )
            roots[unvisited[is_close]] = roots[current]
            frontier.extend(unvisited[is_close])
            unvisited = unvisited[~is_close]
    return np.stack([rows, roots])[:, rows != roots]
