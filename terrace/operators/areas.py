"""Contiguous areas on a map grid: the connected components of its occupied cells.

Label propagation needs as many shuffles as a component's diameter. Instead, the grid is partitioned
into square tiles with overlapping borders. Components are labelled within each tile, then only the
border cells are passed to a parent tile 16 times as wide, and so on. Three such levels cover the
globe at 64 cells per degree regardless of component shape, and the tile size bounds the memory
needed per task.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.sources.scratch import materialize

# Pickle the tile functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each cell is encoded as x * _STRIDE + y, so its neighbours are at fixed offsets from it.
_STRIDE = 1 << 32
_NEIGHBOUR_OFFSETS = (0, 1, _STRIDE - 1, _STRIDE, _STRIDE + 1)
_TILE_COLUMNS = ["tile_x", "tile_y"]
_TILE_SCHEMA = "tile_x bigint, tile_y bigint, cell bigint, label bigint, area bigint"


def label_areas(
    cells: DataFrame, x: str, y: str, reach: int, width: int = 128, growth: int = 16
) -> DataFrame:
    """Add an ``area`` column that identifies each cell's connected component.

    Cells are distinct pairs of integers ``x`` and ``y`` from ``-reach`` to ``reach``. Two cells are
    adjacent if both coordinates differ by at most 1, which includes diagonals (8-connectivity).
    """
    encoded = cells.withColumn(
        "cell", (F.col(x) + reach + 1) * _STRIDE + F.col(y) + reach + 1
    )
    axes = {"tile_x": f"(cell DIV {_STRIDE})", "tile_y": f"(cell % {_STRIDE})"}
    tiled = encoded.selectExpr("cell", "cell AS label")
    for name, axis in axes.items():
        tiles_sql = f"explode(sequence(({axis} - 1) DIV {width}, {axis} DIV {width}))"
        tiled = tiled.withColumn(name, F.expr(tiles_sql))
    components = _merge_components(tiled)
    areas = components.where(
        " AND ".join(f"{name} = {axis} DIV {width}" for name, axis in axes.items())
    )

    while width <= 2 * reach + 1:
        border_cells = components.where(
            " OR ".join(f"{axis} % {width} = 0" for axis in axes.values())
        )
        components = _merge_components(_coarsen_tiles(border_cells, growth))
        label_mapping = (
            components.where("area != label")
            .select(*_TILE_COLUMNS, "label", "area")
            .distinct()
        )
        areas = (
            _coarsen_tiles(areas, growth)
            .join(label_mapping, [*_TILE_COLUMNS, "label"], "left")
            .withColumn("area", F.coalesce("area", "label"))
        )
        width *= growth
    return encoded.join(areas.select("cell", "area"), "cell").drop("cell")


def _coarsen_tiles(rows: DataFrame, growth: int) -> DataFrame:
    return rows.selectExpr(
        *[f"{t} DIV {growth} AS {t}" for t in _TILE_COLUMNS], "cell", "area AS label"
    )


def _merge_components(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.groupBy(*_TILE_COLUMNS).applyInPandas(
            _merge_tile_components, _TILE_SCHEMA
        ),
        "tiles",
    )


def _merge_tile_components(rows: pd.DataFrame) -> pd.DataFrame:
    """Assign each row the smallest label reachable through shared labels and adjacent cells."""
    rows = rows.sort_values("cell")
    cells = rows["cell"].to_numpy()
    labels, nodes = np.unique(rows["label"].to_numpy(), return_inverse=True)
    edges = []
    for offset in _NEIGHBOUR_OFFSETS:
        positions = np.minimum(np.searchsorted(cells, cells + offset), len(cells) - 1)
        has_neighbour = cells[positions] == cells + offset
        edges.append(np.stack([nodes[has_neighbour], nodes[positions[has_neighbour]]]))
    return rows.assign(
        area=labels[_find_connected_components(len(labels), np.hstack(edges))[nodes]]
    )


def _find_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
