"""gridseries: gridded climate and satellite data to monthly regional series on Spark.

The package turns raster tiles, satellite pixels and region polygons into one value per
region, variable and month, and keeps those series in tables with checked unique keys.

Subpackages
-----------
functions  Column -> Column helpers: file-name parsing, dates, QA bits, unit harmonisation,
           CSV field splitting.
sources    Readers that turn stored tables into the canonical DataFrames (cells, scenes,
           regions, manifests).
operators  DataFrame -> DataFrame building blocks: spatial membership and coverage weights,
           temporal rollups, zonal reductions, satellite masking, validation, series store.
plans      End-to-end jobs that take ``(spark, tables_dir)`` and return a DataFrame.
streaming  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
