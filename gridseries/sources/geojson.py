"""Region files: whole GeoJSON FeatureCollections read into features with polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Coordinates stay text at first, since their depth depends on the kind of geometry.
COLLECTION = (
    "type string, broken string, features array<struct<type: string, "
    "properties: struct<id: string, name: string>, geometry: struct<type: string, coordinates: string>>>"
)
POLYGON = "array<array<array<double>>>"


def parse_region_files(files: DataFrame) -> DataFrame:
    """Add ``parsed`` to files (file_name, content): their features, or NULL if a file is not a
    readable FeatureCollection."""
    parsed = F.from_json("content", COLLECTION, {"columnNameOfCorruptRecord": "broken"})
    files = files.withColumn("file", parsed)
    readable = F.col("file.broken").isNull() & (F.col("file.type") == "FeatureCollection")
    return files.withColumn("parsed", F.when(readable, F.col("file.features"))).drop("file")


def region_features(parsed: DataFrame) -> DataFrame:
    """One row per feature: region_type (the file name without its ending), id, name and geometry.

    Ids and names stay as they are; an id that is a number becomes its digits. Geometry is an array
    of polygons, and NULL for features without one.
    """
    each = parsed.select(
        F.regexp_replace("file_name", r"\.geojson$", "").alias("region_type"), F.explode("parsed").alias("x")
    )
    kind, coordinates = F.col("x.geometry.type"), F.col("x.geometry.coordinates")
    geometry = F.when(kind == "Polygon", F.array(F.from_json(coordinates, POLYGON))).when(
        kind == "MultiPolygon", F.from_json(coordinates, f"array<{POLYGON}>")
    )
    return each.select("region_type", F.col("x.properties.id").alias("id"), F.col("x.properties.name").alias("name"), geometry.alias("geometry"))
