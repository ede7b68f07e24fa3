"""Region polygons: reprojection to lon/lat, bounding boxes and zone keys.

Geometry is ``array<array<array<array<double>>>>``: polygons -> rings (outer first, then
holes) -> vertices ``[x, y]``. Everything here is built from Spark's higher-order functions
(``transform``, ``aggregate``, ``flatten``), so it runs in the JVM without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.names import (
    slug_all_apostrophes,
    slug_first_apostrophe,
    tribal_token_id,
)

LONLAT = "EPSG:4326"
# Spherical Lambert azimuthal equal-area system of the county layer (US National Atlas):
# centre 45N 100W, sphere radius 6370997 m.
LAEA_US = "EPSG:2163"
LAEA_LAT0_DEG = 45.0
LAEA_LON0_DEG = -100.0
LAEA_RADIUS_M = 6370997.0


def _laea_inverse_vertex_sql(v: str) -> str:
    """SQL for the inverse spherical Lambert azimuthal equal-area projection (Snyder 1987)."""
    x, y = f"{v}[0]", f"{v}[1]"
    rho = f"sqrt({x} * {x} + {y} * {y})"
    c = f"(2D * asin({rho} / (2D * {LAEA_RADIUS_M}D)))"
    lat0 = f"radians({LAEA_LAT0_DEG}D)"
    lat = (
        f"degrees(asin(cos({c}) * sin({lat0}) + {y} * sin({c}) * cos({lat0}) / {rho}))"
    )
    lon = (
        f"{LAEA_LON0_DEG}D + degrees(atan2({x} * sin({c}), "
        f"{rho} * cos({lat0}) * cos({c}) - {y} * sin({lat0}) * sin({c})))"
    )
    return (
        f"CASE WHEN {rho} = 0D THEN array({LAEA_LON0_DEG}D, {LAEA_LAT0_DEG}D) "
        f"ELSE array({lon}, {lat}) END"
    )


def lonlat_geometry_sql(geometry: str = "geometry", crs: str = "crs") -> str:
    """Geometry in lon/lat: equal-area county vertices are converted, lon/lat kept as is."""
    convert = (
        f"transform({geometry}, p -> transform(p, r -> transform(r, v -> "
        f"{_laea_inverse_vertex_sql('v')})))"
    )
    return f"CASE WHEN {crs} = '{LAEA_US}' THEN {convert} ELSE {geometry} END"


def regions_lonlat(region_shapes: DataFrame) -> DataFrame:
    """All region layers in lon/lat with bounding boxes.

    Columns: region_type, feature_id, name, state_name, geometry, xmin, ymin, xmax, ymax.
    Coordinate systems other than lon/lat and the equal-area county system are passed
    through unchanged; ``region_shape_checks`` reports them.
    """
    geo = region_shapes.select(
        F.col("layer").alias("region_type"),
        "feature_id",
        "name",
        "state_name",
        F.expr(lonlat_geometry_sql()).alias("geometry"),
    )
    verts = "flatten(flatten(geometry))"
    return geo.select(
        "*",
        F.expr(f"array_min(transform({verts}, v -> v[0]))").alias("xmin"),
        F.expr(f"array_min(transform({verts}, v -> v[1]))").alias("ymin"),
        F.expr(f"array_max(transform({verts}, v -> v[0]))").alias("xmax"),
        F.expr(f"array_max(transform({verts}, v -> v[1]))").alias("ymax"),
    )


def county_vertices_lonlat(region_shapes: DataFrame) -> DataFrame:
    """One row per vertex of every county feature, in lon/lat, with 0-based positions."""
    counties = region_shapes.filter(F.col("layer") == "county")
    geo = counties.select("feature_id", F.expr(lonlat_geometry_sql()).alias("geometry"))
    polys = geo.select("feature_id", F.posexplode("geometry").alias("polygon", "rings"))
    rings = polys.select("feature_id", "polygon", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select(
        "feature_id", "polygon", "ring", F.posexplode("verts").alias("vertex", "xy")
    )
    return verts.select(
        "feature_id",
        F.col("polygon").cast("int"),
        F.col("ring").cast("int"),
        F.col("vertex").cast("int"),
        F.col("xy")[0].alias("lon"),
        F.col("xy")[1].alias("lat"),
    )


# How a job names its zones. Each maps a region row to the zone id it pools under.
ZONE_ID_RULES = ("feature_id", "history", "projection", "satellite")


def zone_id(rule: str):
    """Zone id of a region row under one of the id rules.

    feature_id  the raw feature id for every layer.
    history     tribes: name lower-cased, spaces to '-', every apostrophe removed.
    projection  tribes: the same, but only the first apostrophe removed.
    satellite   tribes: the second '_' token of the feature id.
    """
    tribes = F.col("region_type") == "tribes"
    fid = F.col("feature_id")
    if rule == "feature_id":
        return fid
    if rule == "history":
        return F.when(tribes, slug_all_apostrophes("name")).otherwise(fid)
    if rule == "projection":
        return F.when(tribes, slug_first_apostrophe("name")).otherwise(fid)
    if rule == "satellite":
        return F.when(tribes, tribal_token_id(fid)).otherwise(fid)
    raise ValueError(f"unknown zone id rule {rule!r}; expected one of {ZONE_ID_RULES}")


def home_state(region_shapes: DataFrame) -> str | None:
    """The state of the county with the smallest id.

    Used as the default county filter of the projection and satellite jobs, which serve one
    state's counties. Counties added elsewhere never change it unless their id is smaller.
    Returns one value through the driver.
    """
    row = (
        region_shapes.filter((F.col("layer") == "county") & F.col("state_name").isNotNull())
        .orderBy(F.asc_nulls_last("feature_id"), "state_name")
        .select("state_name")
        .first()
    )
    return None if row is None else row[0]


def keep_state_counties(regions: DataFrame, state: str | None) -> DataFrame:
    """Drop counties of other states; other layers are untouched."""
    if state is None:
        return regions
    return regions.filter(
        (F.col("region_type") != "county") | (F.col("state_name") == F.lit(state))
    )
