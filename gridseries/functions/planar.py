"""Exact areas inside several polygons at once, within one grid cell.

The cell is cut into strips at every height where an edge begins, ends, crosses another or leaves
the cell. Within a strip no edges cross, so the polygons are trapezoids that lie in one order from
left to right, and counting the polygons entered and left along it gives the stretches that are
covered. Their trapezoids add up to the exact area.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: A polygon's edge in units of the cell: x from its left side, y from its top.
EDGE = "struct<polygon: long, x1: double, y1: double, x2: double, y2: double>"
# Cells with more edges are halved, since pairs of edges are compared.
MOST_EDGES = 256
# Heights that differ by less are the same but for rounding.
THINNEST = 1e-12


def _heights(x1, y1, x2, y2, top: float, bottom: float) -> np.ndarray:
    """Where strips begin and end: ends of edges, crossings, and where edges leave the cell."""
    slope = (x2 - x1) / (y2 - y1)
    start = x1 - slope * y1
    with np.errstate(divide="ignore", invalid="ignore"):
        crossings = (start[:, None] - start) / (slope - slope[:, None])
        sides = np.concatenate([(side - start) / slope for side in (0.0, 1.0)])
    low, high = np.maximum(y1[:, None], y1), np.minimum(y2[:, None], y2)
    found = np.concatenate([y1, y2, crossings[(crossings > low) & (crossings < high)], sides[np.isfinite(sides)]])
    heights = np.unique(np.concatenate([[top, bottom], found[(found > top) & (found < bottom)]]))
    return heights[np.diff(heights, prepend=-1) > THINNEST]


def covered_area(edges: np.ndarray, layer: np.ndarray, layers: int, top: float = 0.0, bottom: float = 1.0) -> float:
    """Area, between two heights of the unit square, that lies inside a polygon of every layer.

    ``edges`` has rows for polygon, x1, y1, x2 and y2, and ``layer`` says which of ``layers`` each
    edge is in. Polygons are closed; a point is inside one if a line from it crosses its edges an
    odd number of times, so holes are left out.
    """
    polygon, x1, y1, x2, y2 = edges
    down = y1 > y2
    x1, y1, x2, y2 = np.where(down, x2, x1), np.minimum(y1, y2), np.where(down, x1, x2), np.maximum(y1, y2)
    near = (y1 < bottom) & (y2 > top) & (y1 < y2)
    if near.sum() > MOST_EDGES and bottom - top > 1e-6:
        middle = (top + bottom) / 2
        return sum(covered_area(edges[:, near], layer[near], layers, *part) for part in ((top, middle), (middle, bottom)))
    polygon, layer, x1, y1, x2, y2 = (x[near] for x in (polygon, layer, x1, y1, x2, y2))
    if not len(layer):
        return 0.0

    cuts = _heights(x1, y1, x2, y2, top, bottom)
    middle = (cuts[1:] + cuts[:-1]) / 2
    strip, edge = np.nonzero((y1 <= middle[:, None]) & (y2 > middle[:, None]))
    across = lambda y: x1[edge] + (y - y1[edge]) * (x2[edge] - x1[edge]) / (y2[edge] - y1[edge])
    at = across(middle[strip])
    order = np.lexsort((at, polygon[edge], strip))  # along each polygon, edges lead in and out in turn
    first = np.flatnonzero(np.diff(strip[order], prepend=-1) | (np.diff(polygon[edge][order], prepend=-1) != 0))
    turn = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    step = np.empty(len(order), np.int64)
    step[order] = 1 - 2 * (turn % 2)

    order = np.lexsort((-step, at, strip))
    inside = np.ones(len(order), bool)
    for k in range(layers):
        inside &= np.cumsum(np.where(layer[edge] == k, step, 0)[order]) > 0
    inside = np.flatnonzero(inside)
    ends = [np.clip(across(y[strip]), 0, 1)[order] for y in (cuts[:-1], cuts[1:])]
    widths = sum(x[inside + 1] - x[inside] for x in ends) / 2
    return float((widths * np.diff(cuts)[strip[order][inside]]).sum())


def _sides(columns: tuple[pa.Array, ...], row: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [column[row].values.flatten() for column in columns]
    edges = [np.array([x.to_numpy(zero_copy_only=False) for x in part], float) for part in parts]
    polygons = [np.unique(part[0].to_numpy(), return_inverse=True)[1] for part in parts]
    shift = 0
    for side, codes in zip(edges, polygons, strict=True):  # long ids don't fit a double
        side[0] = codes + shift
        shift += len(codes)
    return np.hstack(edges), np.repeat(np.arange(len(edges)), [side.shape[1] for side in edges])


def covered_share(*edges: Column) -> Column:
    """Share of a cell that is inside a polygon of each of the given arrays of ``EDGE``.

    With one array this is the area of the union of its polygons, with two the area that two such
    unions have in common. Arrays must hold all edges that their polygons have at the cell's height.
    """

    @arrow_udf("double")
    def share(*columns: pa.Array) -> pa.Array:
        return pa.array([covered_area(*_sides(columns, row), len(columns)) for row in range(len(columns[0]))], pa.float64())

    return share(*edges)
