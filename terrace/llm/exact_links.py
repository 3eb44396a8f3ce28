"""Count exact Jaccard links within candidate groups without materializing every pair.

Small groups are compared in a single task. For a large group, a core is built from the shingles
shared by a majority of sampled members, and each text is represented by its symmetric difference
from that core. A similarity bound links all texts close to the core without comparing them, so a
large group of near-duplicates takes linear time. The remaining texts are compared against the
whole group in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.shingles import build_shingle_sets
from terrace.llm.words import counts_to_offsets, iter_text_batches, build_struct_array
from terrace.llm.workspace import Store
from terrace.operators.skew import salted_join

_CORE_SAMPLE_SIZE = 9
_COLUMN_BATCH_SIZE = 2048

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TilingConfig:
    """Approximate limits on the number of texts and shingles on each side of a tile."""

    texts: int = 1024
    shingles: int = 500_000


def compute_exact_links(
    members: DataFrame,
    shingle_size: int,
    threshold: float,
    tiling: TilingConfig,
    store: Store,
) -> DataFrame:
    """Return (``node``, ``to``, ``links``) rows for ``members`` (node, group, copies, text).

    Summing ``links`` by node gives the total copies of other texts with similarity of at least
    ``threshold``. The (``node``, ``to``) edges have the same connected components as those links.
    """
    core_diffs = store(
        _compute_core_differences(members, shingle_size, threshold, tiling, store)
    )
    is_inner = F.col("inner")

    def count_blocks(condition: Column) -> Column:
        num_shingles = F.sum(F.when(condition, F.size("difference")).otherwise(0))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / tiling.texts, num_shingles / tiling.shingles
            )
        )

    group_stats = core_diffs.groupBy("group").agg(
        count_blocks(~is_inner).alias("outer_blocks"),
        count_blocks(is_inner).alias("inner_blocks"),
        F.min(F.when(is_inner, F.col("node"))).alias("inner_node"),
        F.sum(F.when(is_inner, F.col("copies"))).alias("inner_copies"),
    )
    with_stats = salted_join(
        core_diffs, store(group_stats), ["group"], "inner", hashed=True
    )
    inner_links = with_stats.filter(is_inner).selectExpr(
        "node", "inner_node", "inner_copies - copies"
    )
    return _compare_in_tiles(with_stats.filter("outer_blocks > 0"), threshold).union(
        inner_links
    )


def _compute_core_differences(
    members: DataFrame,
    shingle_size: int,
    threshold: float,
    tiling: TilingConfig,
    store: Store,
) -> DataFrame:
    """Compute each text's ``size``, ``difference`` from its group's core, and ``inner`` flag.

    Two texts that lack m and m' of a core's c shingles and add e and e' have similarity of at least
    (c - m - m') / (c + e + e'). A text is inner if it uses at most half the slack in that bound.
    """

    @F.arrow_udf("array<long>")
    def build_cores(samples: pa.Array) -> pa.Array:
        cores = []
        for sample in samples:
            shingle_sets = build_shingle_sets(sample.values, shingle_size)
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            cores.append(shingles[2 * counts > len(shingle_sets)])
        return _to_list_array(cores)

    @F.arrow_udf("size long, difference array<long>, inner boolean")
    def diff_against_core(texts: pa.Array, cores: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for batch in iter_text_batches(texts)
            for shingles in build_shingle_sets(batch, shingle_size)
        )
        sizes, differences = [], []
        for shingles, core in zip(shingle_sets, cores):
            sizes.append(len(shingles))
            differences.append(
                np.setxor1d(shingles, core.values.to_numpy(), assume_unique=True)
            )
        size = np.array(sizes)
        core_size = cores.value_lengths().to_numpy()
        num_added = (
            np.array([len(diff) for diff in differences]) + size - core_size
        ) / 2
        num_missing = num_added + core_size - size
        is_inner = (
            num_missing + threshold * num_added <= (1 - threshold) * core_size / 2
        )
        return build_struct_array(
            size=size, difference=_to_list_array(differences), inner=is_inner
        )

    # Each shingle accounts for at least two bytes of text.
    is_large = (F.count("*") > tiling.texts) | (
        F.sum(F.octet_length("text")) > 2 * tiling.shingles
    )
    large_groups = (
        members.groupBy("group").agg(is_large.alias("is_large")).filter("is_large")
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("node")))
    sampled = members.select("node", "group", rank.alias("draw")).filter(
        f"draw <= {_CORE_SAMPLE_SIZE}"
    )
    sampled_nodes = store(
        sampled.join(large_groups, "group", "left_semi").select("node")
    )
    cores = (
        members.join(sampled_nodes, "node", "left_semi")
        .groupBy("group")
        .agg(F.collect_list("text").alias("sample"))
        .select("group", build_cores("sample").alias("core"))
    )
    core = F.coalesce("core", F.array().cast("array<long>"))
    return (
        salted_join(members, store(cores), ["group"])
        .select(
            "node", "group", "copies", diff_against_core("text", core).alias("reduced")
        )
        .select("node", "group", "copies", "reduced.*")
    )


def _compare_in_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Compare each outer block with itself and with every other block of its group."""

    @F.arrow_udf("array<struct<node: long, to: long, links: long>>")
    def compare_tiles(tiles: pa.Array, diagonal_flags: pa.Array) -> pa.Array:
        results = [
            _compare_tile(tile.values, is_diagonal, threshold)
            for tile, is_diagonal in zip(tiles, diagonal_flags.to_pylist())
        ]
        src, dst, link_counts = np.concatenate(results, axis=1)
        offsets = counts_to_offsets([result.shape[1] for result in results]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, build_struct_array(node=src, to=dst, links=link_counts)
        )

    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        F.col("inner"), num_outer + F.pmod(node_hash, num_inner)
    ).otherwise(F.pmod(node_hash, num_outer))
    num_tiles = F.when(F.col("inner"), num_outer).otherwise(num_outer + num_inner)
    side = (F.col("block") > F.col("partner")).alias("side")
    # A struct key forces a shuffle. With separate key columns, a group's tiles would share a task.
    tile_key = F.expr(
        "struct(group, least(block, partner) first, greatest(block, partner) second)"
    )
    return (
        members.withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .groupBy(tile_key.alias("tile"))
        .agg(
            F.collect_list(
                F.struct("node", "copies", "size", side, "difference")
            ).alias("sets")
        )
        .select(
            F.inline(compare_tiles("sets", F.col("tile.first") == F.col("tile.second")))
        )
    )


def _compare_tile(tile: pa.Array, is_diagonal: bool, threshold: float) -> np.ndarray:
    """Return each linked node in the tile, its component's smallest node, and its link count."""
    *columns, differences = tile.flatten()
    nodes, copies, sizes, side = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    lengths = differences.value_lengths().to_numpy()
    distances = (
        lengths[:, None]
        + lengths
        - 2 * _pairwise_intersection_sizes(differences.flatten().to_numpy(), lengths)
    )
    # Jaccard is (s - d) / (s + d) for two sets with total size s and symmetric difference size d.
    distance_budget = sizes * ((1 - threshold) / (1 + threshold) + _TOLERANCE)
    adjacency = distances <= distance_budget[:, None] + distance_budget
    adjacency &= (
        ~np.eye(len(nodes), dtype=bool) if is_diagonal else side[:, None] != side
    )

    roots = nodes.copy()
    link_counts = np.array([copies[row].sum() for row in adjacency])
    unvisited = link_counts > 0
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return np.stack([nodes, roots, link_counts])[:, link_counts > 0]


def _pairwise_intersection_sizes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets using binary matrix products."""
    _, first_idx, columns, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    # Sort by first occurrence so that adjacent columns span few rows when the sets are dissimilar.
    entries = np.flatnonzero(counts[columns] > 1)
    entries = entries[np.argsort(first_idx[columns[entries]])]
    rows = np.repeat(np.arange(len(lengths)), lengths)[entries]
    columns = np.cumsum(np.diff(columns[entries], prepend=-1) != 0) - 1
    split_points = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE)) + 1
    intersection_sizes = np.zeros((len(lengths), len(lengths)), np.int32)
    for row, column in zip(
        np.split(rows, split_points),
        np.split(columns % _COLUMN_BATCH_SIZE, split_points),
    ):
        active_rows, row = np.unique(row, return_inverse=True)
        matrix = np.zeros((len(active_rows), column.max(initial=0) + 1), np.float32)
        matrix[row, column] = 1
        intersection_sizes[np.ix_(active_rows, active_rows)] += (
            matrix @ matrix.T
        ).astype(np.int32)
    return intersection_sizes


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = counts_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
