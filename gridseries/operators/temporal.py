"""Rollups in time: daily cells to months, staged regional rows to months."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions.dates import month_start
from gridseries.functions.harmonize import GRIDDED_SUM_VARIABLES, satellite_is_mean
from gridseries.sources.tiles import BLOCK_MONTH, gather_cells

# Reducers a caller may name; each maps a value column to an aggregate.
REDUCERS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
}


def reducer(name_or_fn) -> Callable[[Column], Column]:
    """A reducer by name ('sum', 'mean', 'min', 'max') or a ``Column -> Column`` aggregate."""
    if callable(name_or_fn):
        return name_or_fn
    try:
        return REDUCERS[name_or_fn]
    except KeyError:
        raise ValueError(f"unknown reducer {name_or_fn!r}; expected one of {sorted(REDUCERS)}")


def day_bits(day: str = "day") -> Column:
    """The days of a month among the rows of a group; each day sets one bit, of which the 31st stays
    below the sign."""
    return F.bit_or(F.expr(f"shiftleft(1, {day} - 1)"))


def distinct_days(day: str = "day") -> Column:
    """Number of distinct days of a month among the rows of a group."""
    return F.bit_count(day_bits(day))


def cell_monthly(
    cells: DataFrame,
    time_reducer=None,
    keys: tuple[str, ...] = ("variable", "grid_id", "cx", "cy"),
    daily_tiles: DataFrame | None = None,
) -> DataFrame:
    """Daily cells -> one row per key and calendar month with any day present.

    ``cells`` has the key columns, ``date`` and ``value`` (NULL = missing). ``days`` counts
    the distinct days present; where several layers carry a day, each of their values enters the
    result. The month's value is NULL when any of its values is missing. With ``time_reducer=None`` fluxes
    (pr, pet, etr) are summed and other variables averaged; otherwise the named reducer applies
    to every variable. Map-side partial aggregation runs before the shuffle.

    ``daily_tiles`` are the tiles that ``cells`` were taken from by ``daily_cells``. With them, months are
    rolled up where their tiles lie and merged in tasks whose number grows with the tiles. A reducer given
    as a function needs all values of a month at once, so it runs without that step.
    """
    averages = time_reducer in (None, "mean")
    fn = F.sum if averages else reducer(time_reducer)
    month = cells.withColumns({"day": F.dayofmonth("date"), "date": month_start("date")})
    blocks = daily_tiles is not None and not callable(time_reducer)
    agg = month.groupBy(*dict.fromkeys([*keys, "date", *(BLOCK_MONTH if blocks else [])])).agg(
        day_bits().alias("days"),
        F.count("*").alias("values"),
        F.count("value").alias("valid"),
        fn(F.col("value")).alias("total"),
    )
    if blocks:
        agg = gather_cells(agg, daily_tiles, *keys).groupBy(*keys, "date").agg(
            F.bit_or("days").alias("days"),
            F.sum("values").alias("values"),
            F.sum("valid").alias("valid"),
            fn(F.col("total")).alias("total"),
        )
    rolled = F.col("total")
    if averages:
        summed = F.col("variable").isin(list(GRIDDED_SUM_VARIABLES)) if time_reducer is None else F.lit(False)
        rolled = F.when(summed, rolled).otherwise(rolled / F.col("valid"))
    return agg.select(
        *keys,
        "date",
        F.bit_count("days").cast("int").alias("days"),
        F.when(F.col("valid") == F.col("values"), rolled).alias("value"),
    )


def satellite_monthly_rollup(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Harmonised satellite rows -> one row per key and month.

    Mean variables (cover fractions, vegetation indices) average their non-missing values
    (NULL if none); every other variable sums them (0 if none). ``rows`` carry ``date``,
    ``variable`` and ``value``; NULL keys group together.
    """
    month = rows.withColumn("date", month_start("date"))
    agg = month.groupBy(*keys, "variable", "date").agg(
        F.sum("value").alias("total"), F.avg("value").alias("mean")
    )
    value = F.when(satellite_is_mean("variable"), F.col("mean")).otherwise(
        F.coalesce(F.col("total"), F.lit(0.0))
    )
    return agg.select(*keys, "variable", "date", value.alias("value"))
