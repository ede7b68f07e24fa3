import datetime as dt

from pyspark.sql import functions as F
from gridseries.functions.dates import layer_name_date, month_label_date, strict_date
from gridseries.functions.harmonize import recode_variable, unit_factor
from gridseries.functions.names import file_stem, slug_all_apostrophes, slug_first_apostrophe, tribal_token_id, underscore_token
from gridseries.functions.qa import pixel_kept, qa_bits
from gridseries.operators.temporal import cell_monthly, satellite_monthly_rollup


def test_modis_et_mask(spark):
    df = spark.createDataFrame([(q,) for q in (0, 1, 2, 4, 8, 16, 32, None)], "qa bigint")
    kept = [r.qa for r in df.filter(pixel_kept(F.lit("mod16"), "qa")).collect()]
    assert sorted(kept) == [0, 2, 4, 32]
    assert spark.range(1).select(qa_bits(F.lit(24), 3, 4)).first()[0] == 3


def test_vegetation_mask(spark):
    df = spark.createDataFrame([(q,) for q in (0, 1, 2, 3, 4, None)], "qa bigint")
    kept = [r.qa for r in df.filter(pixel_kept(F.lit("myd13"), "qa")).collect()]
    assert sorted(kept) == [0, 4]
    assert df.filter(pixel_kept(F.lit("cover"), "qa")).count() == 6


def test_recode_and_scale(spark):
    rows = [("mean", 5000.0), ("ET", 120.0), ("NDVI", 6500.0), ("afgNPP", 300.0), ("TRE", 12.0), ("pet", 7.0)]
    df = spark.createDataFrame(rows, "variable string, value double")
    out = df.select(recode_variable("variable").alias("v"), (F.col("value") * unit_factor(recode_variable("variable"))).alias("x"))
    got = {r.v: round(r.x, 9) for r in out.collect()}
    assert got == {"gpp": 0.5, "et_m16": 12.0, "ndvi": 0.65, "afgnpp": 0.03, "tre": 12.0, "pet": 7.0}


def test_dates(spark):
    df = spark.createDataFrame(
        [("precipitation_amount_day=43829", "ym_202001", "2020-02-30"), ("x_day=43829.5", "ym_202013", "2020-02-29"), ("no number", None, "2020-2-01")],
        "n string, m string, d string",
    )
    got = df.select(layer_name_date("n"), month_label_date("m"), strict_date("d")).collect()
    assert got[0][0] == dt.date(2020, 1, 1) and got[0][1] == dt.date(2020, 1, 1) and got[0][2] is None
    assert got[1][0] == dt.date(2020, 1, 1) and got[1][2] == dt.date(2020, 2, 29)
    assert got[2][0] is None and got[2][2] is None


def test_names(spark):
    df = spark.createDataFrame(
        [("/m/MODEL-A_ssp245_r1_tas.tif", "Bear's Paw's Edge", "t_north-fork_2"), ("/m/MODEL-A_ssp245.tif", "A B", "x")],
        "p string, name string, fid string",
    )
    stem = file_stem("p")
    r = df.select(
        underscore_token(stem, 1), underscore_token(stem, 2), underscore_token(stem, 4),
        slug_first_apostrophe("name"), slug_all_apostrophes("name"), tribal_token_id("fid"),
    ).collect()
    assert tuple(r[0]) == ("MODEL-A", "ssp245", "tas", "bears-paw's-edge", "bears-paws-edge", "north-fork")
    assert r[1][2] is None and r[1][5] is None
    assert df.select(file_stem(F.lit("/a/pr_2021.nc.part"))).first()[0] == "pr_2021.nc"


def test_cell_month_missing_day_voids_month(spark):
    d = dt.date(2020, 1, 1)
    rows = [("pr", 1.0), ("pr", 2.0), ("pr", 3.0)]
    cells = spark.createDataFrame(
        [("pr", "g", 0, 0, d + dt.timedelta(days=i), v) for i, (_, v) in enumerate(rows)]
        + [("tmmx", "g", 0, 0, d + dt.timedelta(days=i), float(i + 1)) for i in range(3)]
        + [("pr", "g", 1, 0, d, 1.0), ("pr", "g", 1, 0, d + dt.timedelta(days=1), None), ("pr", "g", 1, 0, d + dt.timedelta(days=2), 3.0)],
        "variable string, grid_id string, cx int, cy int, date date, value double",
    )
    got = {(r.variable, r.cx): (r.days, r.value) for r in cell_monthly(cells).collect()}
    assert got == {("pr", 0): (3, 6.0), ("tmmx", 0): (3, 2.0), ("pr", 1): (3, None)}


def test_region_month_rollup(spark):
    d = dt.date(2020, 5, 3)
    rows = [("a", "gpp", 1.0), ("a", "gpp", None), ("a", "gpp", 3.0), ("b", "gpp", None),
            ("a", "ndvi", 0.2), ("a", "ndvi", None), ("a", "ndvi", 0.4), ("b", "ndvi", None)]
    df = spark.createDataFrame([(i, v, d, x) for i, v, x in rows], "id string, variable string, date date, value double")
    got = {(r.id, r.variable): r.value for r in satellite_monthly_rollup(df, ["id"]).collect()}
    assert got[("a", "gpp")] == 4.0 and got[("b", "gpp")] == 0.0
    assert abs(got[("a", "ndvi")] - 0.3) < 1e-12 and got[("b", "ndvi")] is None
