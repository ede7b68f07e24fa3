"""Indicators drawn from long series: trends, drought and growing seasons.

Values are first reduced to one per series and month, or per pixel and day, before rows of a series
meet. What then comes together in one array or window is bounded by the calendar, even where one id
holds a large share of all rows.
"""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.session import read_table

REGION = ["table_name", "id"]
SERIES = [*REGION, "variable"]
# A trend with a larger |z| stands out from chance at the 5 % level.
SIGNIFICANT_Z = 1.96


def _history(stored: DataFrame) -> DataFrame:
    """Stored history with complete keys and a value, and the year and month of each row."""
    rows = stored.filter("schema_name = 'historical' AND NOT isnan(value)").dropna(subset=["id", "variable", "date", "value"])
    return rows.select(*SERIES, F.year("date").alias("year"), F.month("date").alias("month"), "value")


def series_trends(stored: DataFrame) -> DataFrame:
    """Seasonal trend of every stored series: the median slope over all pairs of years of the same
    calendar month, and the test whether more pairs rise or fall than chance explains.

    Series without such a pair are left out. Of several values for a month the smallest counts.
    """
    months = _history(stored).groupBy(*SERIES, "month", "year").agg(F.min("value").alias("value"))
    # Hashed by series only, so that both groupings below find their rows in place.
    months = months.repartition(*SERIES).groupBy(*SERIES, "month").agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("v"))

    def later(first, position):
        rest = F.slice("v", position + 2, F.size("v"))
        return F.transform(rest, lambda x: (x["value"] - first["value"]) / (x["year"] - first["year"]))

    n = F.size("v").cast("long")
    equal = lambda x: F.size(F.filter("v", lambda y: y["value"] == x["value"])).cast("long")
    # Summed over the members of a group of t equal values, this gives t (t - 1) (2 t + 5).
    ties = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + (equal(x) - 1) * (2 * equal(x) + 5))
    months = months.select(
        *SERIES, F.flatten(F.transform("v", later)).alias("slopes"), (n * (n - 1) * (2 * n + 5) - ties).alias("spread")
    )
    out = months.groupBy(*SERIES).agg(F.array_sort(F.flatten(F.collect_list("slopes"))).alias("s"), F.sum("spread").alias("spread"))
    pairs, score = F.size("s").cast("long"), F.aggregate("s", F.lit(0).cast("long"), lambda total, x: total + F.signum(x).cast("long"))
    median = (F.get("s", F.expr("(size(s) - 1) div 2").cast("int")) + F.get("s", F.expr("size(s) div 2").cast("int"))) / 2
    out = out.select(*SERIES, pairs.alias("pairs"), F.round(median, 9).alias("slope"), score.alias("score"), "spread").filter("pairs > 0")
    z = F.when(F.col("score") == 0, 0.0).otherwise((F.col("score") - F.signum("score")) / F.sqrt(F.col("spread") / 18))
    return out.withColumn("z", z).select(*SERIES, "pairs", "slope", "score", "z", (F.abs("z") > SIGNIFICANT_Z).alias("significant"))


def climate_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term trend of every stored regional series, and whether it stands out from chance."""
    return series_trends(read_table(spark, tables_dir, "stored_series"))


CLIMATE_TRENDS_SQL = """
WITH months AS (
    SELECT table_name, id, variable, month(date) AS month, year(date) AS year, min(value) AS value
    FROM stored_series
    WHERE schema_name = 'historical' AND id IS NOT NULL AND variable IS NOT NULL AND date IS NOT NULL
      AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
), pairs AS (
    SELECT a.table_name, a.id, a.variable, count(*) AS pairs,
           round(median((b.value - a.value) / (b.year - a.year)), 9) AS slope,
           count(*) FILTER (b.value > a.value) - count(*) FILTER (b.value < a.value) AS score
    FROM months a JOIN months b ON (a.table_name, a.id, a.variable, a.month) = (b.table_name, b.id, b.variable, b.month) AND a.year < b.year
    GROUP BY ALL
), ties AS (
    SELECT table_name, id, variable, month, value, count(*) AS t FROM months GROUP BY ALL
), spreads AS (
    SELECT table_name, id, variable, month, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM ties GROUP BY ALL
), variances AS (
    SELECT table_name, id, variable, sum(n * (n - 1) * (2 * n + 5) - tied) / 18 AS v FROM spreads GROUP BY ALL
), tested AS (
    SELECT table_name, id, variable, pairs, slope, score,
           CASE WHEN score = 0 THEN 0 ELSE (score - sign(score)) / sqrt(v) END AS z
    FROM pairs JOIN variances USING (table_name, id, variable)
)
SELECT *, abs(z) > 1.96 AS significant FROM tested
"""


@F.pandas_udf(T.DoubleType())
def normal_quantile(share: pd.Series) -> pd.Series:
    """The value below which a standard normal variable stays with the given probability."""
    known = {p: NormalDist().inv_cdf(p) for p in share.unique()}
    return share.map(known)


def water_balance(stored: DataFrame, months: int) -> DataFrame:
    """Rain minus evaporative demand over each month and those before it, ``months`` in all.

    Months without both values, or following a gap, have no balance.
    """
    part = lambda v: F.avg(F.when(F.col("variable") == v, F.col("value")))
    rows = _history(stored).filter(F.col("variable").isin("pr", "pet")).groupBy(*REGION, "year", "month")
    both = rows.agg((part("pr") - part("pet")).alias("net")).dropna(subset=["net"])
    number = F.col("year") * 12 + F.col("month")
    past = Window.partitionBy(*REGION).orderBy(number).rangeBetween(1 - months, 0)
    sums = both.select("*", F.count("*").over(past).alias("n"), F.round(F.sum("net").over(past), 6).alias("balance"))
    return sums.filter(F.col("n") == months).select(*REGION, "year", "month", "balance")


def drought_scores(stored: DataFrame, months: int = 3) -> DataFrame:
    """Each month's water balance and how unusual it is among those of its calendar month.

    The rank among all years becomes a quantile of the standard normal distribution: negative values
    are drier than usual. Equal balances share their mean rank.
    """
    season = Window.partitionBy(*REGION, "month")
    equal = F.count("*").over(Window.partitionBy(*REGION, "month", "balance"))
    rank = F.rank().over(season.orderBy("balance")) + (equal - 1) / 2
    ranked = water_balance(stored, months).select("*", F.count("*").over(season).alias("years"), rank.alias("rank"))
    score = F.round(normal_quantile((F.col("rank") - 0.44) / (F.col("years") + 0.12)), 4)
    return ranked.select(*REGION, F.make_date("year", "month", F.lit(1)).alias("date"), "balance", "years", score.alias("drought_index"))


def drought_index(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    """Monthly drought index of every region, from the stored history of rain and evaporative demand."""
    return drought_scores(read_table(spark, tables_dir, "stored_series"), months)


PIXEL = ["grid_id", "cx", "cy"]


def _crossing(low: Column, high: Column, middle: Column) -> Column:
    """The day on which the line from ``low`` to ``high`` (day, value) reaches ``middle``."""
    return low["day"] + (middle - low["value"]) / (high["value"] - low["value"]) * (high["day"] - low["day"])


def pixel_seasons(scene_pixels: DataFrame) -> DataFrame:
    """When each pixel's vegetation index rises above and falls below its yearly middle.

    Only good pixels of both vegetation sensors count. A year that starts or ends above the middle
    has no such day on that side.
    """
    good = scene_pixels.filter("band = 'NDVI' AND product IN ('mod13', 'myd13') AND qa & 3 = 0 AND NOT isnan(value)")
    # One shuffle serves all groupings below: each has the pixel among its keys.
    good = good.select(*PIXEL, "scene_id", F.to_date("ts").alias("date"), "value").dropna(subset=["value"]).repartition(*PIXEL)
    once = good.groupBy(*PIXEL, "date", "scene_id").agg(F.min("value").alias("value"))
    daily = once.groupBy(*PIXEL, "date").agg(F.avg("value").alias("value"))
    point = F.struct(F.dayofyear("date").alias("day"), "value")
    years = daily.groupBy(*PIXEL, F.year("date").alias("year")).agg(F.array_sort(F.collect_list(point)).alias("v"), F.max("value").alias("top"), F.min("value").alias("least"))
    years = years.withColumn("middle", (F.col("top") + F.col("least")) / 2)
    years = years.withColumn("peak", F.get(F.filter("v", lambda x: x["value"] == F.col("top")), F.lit(0))["day"])
    below = lambda side: F.filter("v", lambda x: side(x["day"]) & (x["value"] < F.col("middle")))
    years = years.withColumn("rise", F.try_element_at(below(lambda day: day < F.col("peak")), F.lit(-1)))
    years = years.withColumn("fall", F.get(below(lambda day: day > F.col("peak")), F.lit(0)))
    after = F.get(F.filter("v", lambda x: x["day"] > F.col("rise.day")), F.lit(0))
    before = F.try_element_at(F.filter("v", lambda x: x["day"] < F.col("fall.day")), F.lit(-1))
    return years.select(
        *PIXEL, "year", F.size("v").cast("long").alias("dates"), F.col("peak").alias("peak_day"),
        _crossing(F.col("rise"), after, F.col("middle")).alias("green_up_day"),
        _crossing(F.col("fall"), before, F.col("middle")).alias("fade_day"),
    )


def growing_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-up, peak and fade of every pixel and year, from clean vegetation-index scenes."""
    return pixel_seasons(read_table(spark, tables_dir, "scene_pixels"))
