import datetime

import pytest
from gridseries.operators.temporal import cell_monthly
from gridseries.plans.store_jobs import export_series
from gridseries.sources.regions import home_state

DAY = datetime.date(2020, 1, 1)
SERIES = "schema_name string, table_name string, name string, id string, model string, scenario string, variable string, date date, value double"


def history(*rows):
    return [("historical", "blm", name, id_, None, None, variable, DAY, value) for name, id_, variable, value in rows]


def test_export_is_lossless_and_named_as_promised(spark, tmp_path):
    names = [" Raven Park  ", 'The "Old" Mill', "a, b", "", None, "two\nlines\r\n", "\\"]
    rows = spark.createDataFrame(history(*((n, str(k), "pr", float(k)) for k, n in enumerate(names))), SERIES)
    back = export_series(rows, str(tmp_path / "out")).collect()
    assert {r["id"]: r["name"] for r in back} == {str(k): n for k, n in enumerate(names)}
    assert {r["file_name"] for r in back} == {"blm_historical.csv"}
    assert (tmp_path / "out/historical/blm_historical.csv").is_dir()


def test_a_day_in_two_layers_counts_once(spark):
    cells = spark.createDataFrame([("pr", "g", 0, 0, DAY, 1.0), ("pr", "g", 0, 0, DAY, 2.0)], "variable string, grid_id string, cx int, cy int, date date, value double")
    row = cell_monthly(cells).first()
    assert (row["days"], row["value"]) == (1, 3.0)


def test_home_state_does_not_hang_on_counts(spark):
    rows = [("county", "08001", "Here")] + [("county", f"5600{k}", "Neighbour") for k in range(5)]
    assert home_state(spark.createDataFrame(rows, "layer string, feature_id string, state_name string")) == "Here"
