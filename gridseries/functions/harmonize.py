"""Variable names, unit factors and reducer choice for the stored series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily gridded variables rolled up to months by sum; every other variable by mean.
GRIDDED_SUM_VARIABLES = ("pr", "etr", "pet")

# Satellite variables rolled up to months by mean; every other variable by sum.
SATELLITE_MEAN_VARIABLES = ("afg", "bgr", "evi", "ltr", "ndvi", "pfg", "shr", "tre")

# Stored state variables averaged over a year; every other variable is summed.
ANNUAL_MEAN_VARIABLES = SATELLITE_MEAN_VARIABLES + ("tmmx", "tmmn", "rmax", "vs", "srad")

# Satellite band renames applied before lower-casing (case-sensitive).
BAND_RENAMES = {"mean": "gpp", "ET": "et_m16", "PET": "pet_m16"}

# Unit factors on the recoded name; names containing 'npp' also take the first factor.
SCALE_0001_VARIABLES = ("ndvi", "evi", "gpp")
SCALE_01_VARIABLES = ("et_m16", "pet_m16")

# The satellite variables stored in the tribal history table.
SATELLITE_VARIABLES = (
    "afg", "bgr", "evi", "ltr", "pet_m16", "pfgnpp", "shrnpp", "trenpp",
    "afgnpp", "et_m16", "gpp", "ndvi", "pfg", "shr", "tre",
)

# Projection variable -> matching historical variable.
PROJECTION_TO_HISTORICAL = {"pr": "pr", "tasmax": "tmmx", "tasmin": "tmmn"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_variable(variable) -> Column:
    """'mean' -> 'gpp', 'ET' -> 'et_m16', 'PET' -> 'pet_m16', then lower case."""
    v = _col(variable)
    expr = None
    for src, dst in BAND_RENAMES.items():
        expr = F.when(v == src, F.lit(dst)) if expr is None else expr.when(v == src, F.lit(dst))
    return F.lower(expr.otherwise(v))


def unit_factor(recoded) -> Column:
    """Raw-to-physical factor of a recoded satellite variable."""
    v = _col(recoded)
    return (
        F.when(v.isin(list(SCALE_0001_VARIABLES)) | v.contains("npp"), F.lit(0.0001))
        .when(v.isin(list(SCALE_01_VARIABLES)), F.lit(0.1))
        .otherwise(F.lit(1.0))
    )


def nan_to_null(value) -> Column:
    v = _col(value)
    return F.when(~F.isnan(v), v)


def gridded_reducer(variable) -> Column:
    """'sum' for daily fluxes (pr, etr, pet), 'mean' otherwise."""
    return F.when(_col(variable).isin(list(GRIDDED_SUM_VARIABLES)), F.lit("sum")).otherwise(
        F.lit("mean")
    )


def satellite_is_mean(variable) -> Column:
    return _col(variable).isin(list(SATELLITE_MEAN_VARIABLES))
