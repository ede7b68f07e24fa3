"""Cells and polygons: centre membership, exact coverage weights and crop windows.

Both joins are built from polygon edges, never from cells x polygons pairs, so the work grows
with the polygons' perimeter (in cells), not with their area times their number.

* Centre membership is a scanline fill: every non-horizontal edge meets the centre line of
  each grid row it spans (half-open in y, so a shared vertex counts once); per polygon and
  row the sorted crossings pair up into inside intervals, whose cells are enumerated.
* Coverage weights integrate each edge, cut into grid columns, against every row it touches
  (the exact area under a line clipped to a cell); rows below an edge piece receive its full
  height, which a running sum down each column delivers; a run of rows that no sloped edge
  touches takes the running sum as its weight (1 inside, a fraction beside a vertical edge).
  Cells that several polygons of a zone share take the area of their union instead.

All geometry is planar in lon/lat degrees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.functions.planar import covered_share
from gridseries.operators.joins import join_null_safe


@dataclass(frozen=True)
class Grid:
    """A lon/lat raster grid; cell (cx, cy) spans [x0+cx*dx, x0+(cx+1)*dx] x
    [y0-(cy+1)*dy, y0-cy*dy]."""

    grid_id: str
    x0: float
    y0: float
    dx: float
    dy: float
    nx: int
    ny: int

    @property
    def cell_area(self) -> float:
        return self.dx * self.dy


def load_grids(grid_specs: DataFrame) -> dict[str, Grid]:
    """Grid definitions by id. The grid table is a handful of rows and does not grow."""
    rows = grid_specs.select("grid_id", "x0", "y0", "dx", "dy", "nx", "ny").collect()
    return {
        r["grid_id"]: Grid(r["grid_id"], r["x0"], r["y0"], r["dx"], r["dy"], r["nx"], r["ny"])
        for r in rows
    }


def _lit(v) -> Column:
    return F.lit(float(v)) if isinstance(v, float) else F.lit(v)


def _clamp(c: Column, lo, hi) -> Column:
    return F.least(F.greatest(c, _lit(lo)), _lit(hi))


def polygon_edges(regions: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per edge: key_cols, feature, poly, ring, x1, y1, x2, y2, ring_sign.

    ``feature`` numbers the rows of ``regions``, which may share a key.
    A ring is closed implicitly (the edge from its last vertex back to its first is zero
    length when the ring is already closed). ring_sign is +1 for an outer ring and -1 for a
    hole, times the orientation correction that makes the ring's own area positive.
    """
    numbered = regions.select(*key_cols, F.monotonically_increasing_id().alias("feature"), "geometry")
    polys = numbered.select(*key_cols, "feature", F.posexplode("geometry").alias("poly", "rings"))
    rings = polys.select(*key_cols, "feature", "poly", F.posexplode("rings").alias("ring", "v"))
    rings = rings.filter(F.size("v") >= 3)
    twice_area = F.expr(
        "aggregate(sequence(0, size(v) - 1), 0D, (acc, i) -> "
        "acc + v[i][0] * v[(i + 1) % size(v)][1] - v[(i + 1) % size(v)][0] * v[i][1])"
    )
    rings = rings.withColumn(
        "ring_sign",
        -F.signum(twice_area) * F.when(F.col("ring") == 0, 1.0).otherwise(-1.0),
    )
    edge = F.expr(
        "explode(transform(sequence(0, size(v) - 1), i -> named_struct("
        "'x1', v[i][0], 'y1', v[i][1], "
        "'x2', v[(i + 1) % size(v)][0], 'y2', v[(i + 1) % size(v)][1])))"
    ).alias("e")
    edges = rings.select(*key_cols, "feature", "poly", "ring", "ring_sign", edge)
    return edges.select(*key_cols, "feature", "poly", "ring", "ring_sign", "e.x1", "e.y1", "e.x2", "e.y2")


def centre_membership(regions: DataFrame, key_cols: list[str], grid: Grid) -> DataFrame:
    """Cells whose centre lies inside some polygon of the key (outer ring, not a hole).

    Returns key_cols, grid_id, cx, cy; one row per key and cell. Every cell whose centre is
    strictly inside is found; a centre exactly on an edge may go either way.
    """
    spans = centre_spans(regions, key_cols, grid)
    cx = F.explode(F.sequence("cx_lo", "cx_hi")).alias("cx")
    return spans.select(*key_cols, F.lit(grid.grid_id).alias("grid_id"), cx, "cy")


def centre_spans(regions: DataFrame, key_cols: list[str], grid: Grid) -> DataFrame:
    """The cells of ``centre_membership`` as runs: key_cols, cy and the first and last column,
    cx_lo and cx_hi. Runs of one key don't overlap."""
    g = grid
    edges = polygon_edges(regions, key_cols).filter(F.col("y1") != F.col("y2"))
    ymin, ymax = F.least("y1", "y2"), F.greatest("y1", "y2")
    # Rows whose centre y = y0 - (cy + 0.5) dy satisfies ymin <= y < ymax.
    cy_lo = F.floor((_lit(g.y0) - ymax) / g.dy - 0.5) + 1
    cy_hi = F.floor((_lit(g.y0) - ymin) / g.dy - 0.5)
    edges = edges.withColumn("cy_lo", F.greatest(cy_lo, F.lit(0)).cast("int")).withColumn(
        "cy_hi", F.least(cy_hi, F.lit(g.ny - 1)).cast("int")
    )
    edges = edges.filter(F.col("cy_lo") <= F.col("cy_hi"))
    rows = edges.select(
        *key_cols, "feature", "poly", "x1", "y1", "x2", "y2",
        F.explode(F.sequence("cy_lo", "cy_hi")).alias("cy"),
    )
    yc = _lit(g.y0) - (F.col("cy") + 0.5) * g.dy
    xcross = F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / (
        F.col("y2") - F.col("y1")
    )
    crossings = rows.select(*key_cols, "feature", "poly", "cy", xcross.alias("xc"))
    per_row = (
        crossings.groupBy(*key_cols, "feature", "poly", "cy")
        .agg(F.sort_array(F.collect_list("xc")).alias("xs"))
        .filter(F.size("xs") >= 2)
    )
    spans = per_row.select(
        *key_cols,
        "cy",
        F.expr(
            "explode(transform(sequence(0, CAST(size(xs) / 2 AS INT) - 1), "
            "k -> named_struct('xa', xs[2 * k], 'xb', xs[2 * k + 1])))"
        ).alias("s"),
    )
    cx_lo = F.ceil((F.col("s.xa") - g.x0) / g.dx - 0.5)
    cx_hi = F.ceil((F.col("s.xb") - g.x0) / g.dx - 0.5) - 1
    spans = spans.select(
        *key_cols,
        "cy",
        F.greatest(cx_lo, F.lit(0)).cast("int").alias("cx_lo"),
        F.least(cx_hi, F.lit(g.nx - 1)).cast("int").alias("cx_hi"),
    ).filter(F.col("cx_lo") <= F.col("cx_hi"))
    # Polygons of one key may overlap: each run begins where those before it have ended.
    before = Window.partitionBy(*key_cols, "cy").orderBy("cx_lo").rowsBetween(Window.unboundedPreceding, -1)
    free = F.greatest(F.col("cx_lo"), F.coalesce(F.max("cx_hi").over(before) + 1, F.col("cx_lo")))
    return spans.select(*key_cols, F.col("cy").cast("int").alias("cy"), free.alias("cx_lo"), "cx_hi").filter("cx_lo <= cx_hi")


def _strip_mean(v1: Column, v2: Column, h: float) -> Column:
    """Mean over a linear piece of clamp(v, 0, h), v running linearly from v1 to v2."""
    lo, hi = F.least(v1, v2), F.greatest(v1, v2)

    def big_g(v: Column) -> Column:
        return (
            F.when(v <= 0, F.lit(0.0))
            .when(v >= h, v * h - h * h / 2.0)
            .otherwise(v * v / 2.0)
        )

    return (
        F.when(lo >= h, F.lit(float(h)))
        .when(hi <= 0, F.lit(0.0))
        .when((lo >= 0) & (hi <= h), (v1 + v2) / 2.0)
        .when(F.abs(v2 - v1) < 1e-9 * h, _clamp((v1 + v2) / 2.0, 0.0, h))
        .otherwise((big_g(v2) - big_g(v1)) / (v2 - v1))
    )


def distinct_polygons(regions: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per key and different polygon: key_cols, ``polygon`` (an id made from its vertices)
    and ``geometry``, which holds that polygon alone."""
    each = regions.select(*key_cols, F.explode("geometry").alias("rings"))
    each = each.withColumn("polygon", F.xxhash64("rings")).dropDuplicates([*key_cols, "polygon"])
    return each.select(*key_cols, "polygon", F.array("rings").alias("geometry"))


def edges_in_cells(cells: DataFrame, polygons: DataFrame, key_cols: list[str], grid: Grid) -> DataFrame:
    """Add ``edges`` to ``cells`` (key_cols, cx, cy, polygons): all edges that the listed polygons
    have in the cell's row, in units of the cell (see ``covered_share``)."""
    g = grid
    edges = polygon_edges(polygons, [*key_cols, "polygon"]).filter(F.col("y1") != F.col("y2"))
    row = [F.floor((_lit(g.y0) - f("y1", "y2")) / g.dy).cast("int") for f in (F.greatest, F.least)]
    edges = edges.select(
        *key_cols, "polygon", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(_clamp(row[0], -1, g.ny), _clamp(row[1], -1, g.ny))).alias("cy"),
    )
    wanted = cells.select(*key_cols, "cx", "cy", F.explode("polygons").alias("polygon"))
    found = join_null_safe(wanted, edges, [*key_cols, "polygon", "cy"])
    x = [((F.col(c) - g.x0) / g.dx - F.col("cx")).alias(c) for c in ("x1", "x2")]
    y = [((_lit(g.y0) - F.col(c)) / g.dy - F.col("cy")).alias(c) for c in ("y1", "y2")]
    edge = F.struct("polygon", x[0], y[0], x[1], y[1])
    return found.groupBy(*key_cols, "cx", "cy").agg(F.collect_list(edge).alias("edges"))


def coverage_weights(regions: DataFrame, key_cols: list[str], grid: Grid) -> DataFrame:
    """Fraction of each cell's area inside any of the key's polygons, each without its own holes.

    Returns key_cols, grid_id, cx, cy, weight with 1e-9 < weight <= 1. Most cells belong to one
    polygon of a key, or are filled by one. Only where several polygons share a cell are their
    edges gathered to find the area of their union, so overlaps count once.
    """
    cells = covered_cells(regions, key_cols, grid)
    shared = (F.size("polygons") > 1) & (F.col("weight") < 1 - 1e-9)
    polygons = distinct_polygons(regions, key_cols)
    union = edges_in_cells(cells.filter(shared), polygons, key_cols, grid)
    union = union.select(*key_cols, "cx", "cy", covered_share(F.col("edges")).alias("weight"))
    weights = cells.filter(~shared).drop("polygons").unionByName(union.filter("weight > 1e-9"))
    return weights.select(*key_cols, F.lit(grid.grid_id).alias("grid_id"), "cx", "cy", F.least("weight", F.lit(1.0)).alias("weight"))


def covered_cells(regions: DataFrame, key_cols: list[str], grid: Grid) -> DataFrame:
    """Cells that the key's polygons touch: key_cols, cx, cy, ``polygons`` (ids) and ``weight``, the
    share of the cell that the largest of them covers."""
    polygons = distinct_polygons(regions, key_cols)
    each = _polygon_weights(polygons, [*key_cols, "polygon"], grid)
    return each.groupBy(*key_cols, "cx", "cy").agg(F.max("weight").alias("weight"), F.collect_list("polygon").alias("polygons"))


def _polygon_weights(regions: DataFrame, key_cols: list[str], grid: Grid) -> DataFrame:
    """Fraction of each cell's area inside each key's one polygon: key_cols, cx, cy, weight."""
    g = grid
    h = g.dy
    edges = polygon_edges(regions, key_cols).filter(
        (F.col("x1") != F.col("x2")) & (F.col("ring_sign") != 0)
    )
    xa, xb = F.least("x1", "x2"), F.greatest("x1", "x2")
    c_lo = F.floor((xa - g.x0) / g.dx)
    c_hi = F.floor((xb - g.x0) / g.dx)
    edges = edges.select(
        *key_cols, "x1", "y1", "x2", "y2",
        (F.col("ring_sign") * F.signum(F.col("x2") - F.col("x1"))).alias("w"),
        F.greatest(c_lo, F.lit(0)).cast("int").alias("c_lo"),
        F.least(c_hi, F.lit(g.nx - 1)).cast("int").alias("c_hi"),
    ).filter(F.col("c_lo") <= F.col("c_hi"))
    pieces = edges.select(
        *key_cols, "x1", "y1", "x2", "y2", "w",
        F.explode(F.sequence("c_lo", "c_hi")).alias("c"),
    )
    slope = (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))
    u1 = F.greatest(F.least("x1", "x2"), _lit(g.x0) + F.col("c") * g.dx)
    u2 = F.least(F.greatest("x1", "x2"), _lit(g.x0) + (F.col("c") + 1) * g.dx)
    pieces = pieces.select(*key_cols, "c", "w", "x1", "y1", u1.alias("u1"), u2.alias("u2"), slope.alias("m"))
    pieces = pieces.filter(F.col("u2") > F.col("u1")).select(
        *key_cols, "c", "w",
        (F.col("u2") - F.col("u1")).alias("du"),
        (F.col("y1") + (F.col("u1") - F.col("x1")) * F.col("m")).alias("ya"),
        (F.col("y1") + (F.col("u2") - F.col("x1")) * F.col("m")).alias("yb"),
    )
    r_top = F.floor((_lit(g.y0) - F.greatest("ya", "yb")) / h).cast("int")
    r_bot = F.floor((_lit(g.y0) - F.least("ya", "yb")) / h).cast("int")
    pieces = pieces.withColumn("r_top", r_top).withColumn("r_bot", r_bot)

    # Exact contribution to each row the piece touches.
    touched = pieces.select(
        *key_cols, "c", "w", "du", "ya", "yb",
        F.greatest("r_top", F.lit(0)).alias("r_lo"),
        F.least("r_bot", F.lit(g.ny - 1)).alias("r_hi"),
    ).filter(F.col("r_lo") <= F.col("r_hi"))
    touched = touched.select(
        *key_cols, "c", "w", "du", "ya", "yb", F.explode(F.sequence("r_lo", "r_hi")).alias("r")
    )
    bottom = _lit(g.y0) - (F.col("r") + 1) * h
    local = touched.select(
        *key_cols, "c", "r",
        (F.col("w") * F.col("du") * _strip_mean(F.col("ya") - bottom, F.col("yb") - bottom, h)).alias("local"),
        F.lit(0.0).alias("below"),
    )
    # Full-height contribution handed to every row under the piece.
    full = pieces.filter(F.col("r_bot") < g.ny - 1).select(
        *key_cols, "c",
        F.greatest("r_bot", F.lit(-1)).alias("r"),
        F.lit(0.0).alias("local"),
        (F.col("w") * F.col("du") * h).alias("below"),
    )
    parts = local.unionByName(full).groupBy(*key_cols, "c", "r").agg(
        F.sum("local").alias("local"), F.sum("below").alias("below")
    )
    col_win = Window.partitionBy(*key_cols, "c").orderBy("r")
    above = F.coalesce(
        F.sum("below").over(col_win.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    parts = parts.select(
        *key_cols, "c", "r", "local", "below",
        above.alias("above"),
        F.coalesce(F.lead("r").over(col_win), F.lit(g.ny)).alias("next_r"),
    )
    boundary = parts.filter(F.col("r") >= 0).select(
        *key_cols,
        F.col("c").alias("cx"),
        F.col("r").alias("cy"),
        ((F.col("local") + F.col("above")) / g.cell_area).alias("weight"),
    )
    fill_w = (F.col("above") + F.col("below")) / g.cell_area
    runs = parts.filter(fill_w > 1e-9).select(
        *key_cols, "c", fill_w.alias("weight"),
        F.greatest(F.col("r") + 1, F.lit(0)).alias("f_lo"),
        F.least(F.col("next_r") - 1, F.lit(g.ny - 1)).alias("f_hi"),
    ).filter(F.col("f_lo") <= F.col("f_hi"))
    interior = runs.select(
        *key_cols,
        F.col("c").alias("cx"),
        F.explode(F.sequence("f_lo", "f_hi")).alias("cy"),
        "weight",
    )
    out = boundary.unionByName(interior).filter(F.col("weight") > 1e-9)
    return out.select(
        *key_cols,
        F.col("cx").cast("int").alias("cx"),
        F.col("cy").cast("int").alias("cy"),
        F.least(F.col("weight"), F.lit(1.0)).alias("weight"),
    )


def crop_window(regions: DataFrame, grid: Grid, key_cols: list[str]) -> DataFrame:
    """Block of cells covering the bounding box of all regions of each key, clamped to the grid.

    ``regions`` must carry xmin, ymin, xmax, ymax (see ``regions_lonlat``).
    """
    g = grid
    box = regions.groupBy(*key_cols).agg(
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
        F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"),
    )
    return box.select(
        *key_cols,
        F.lit(g.grid_id).alias("grid_id"),
        _clamp(F.floor((F.col("xmin") - g.x0) / g.dx), 0, g.nx - 1).cast("int").alias("cx_min"),
        _clamp(F.ceil((F.col("xmax") - g.x0) / g.dx) - 1, 0, g.nx - 1).cast("int").alias("cx_max"),
        _clamp(F.floor((_lit(g.y0) - F.col("ymax")) / g.dy), 0, g.ny - 1).cast("int").alias("cy_min"),
        _clamp(F.ceil((_lit(g.y0) - F.col("ymin")) / g.dy) - 1, 0, g.ny - 1).cast("int").alias("cy_max"),
    )
