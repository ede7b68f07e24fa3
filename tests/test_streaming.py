"""Streaming jobs end equal to their batch counterparts once all input has arrived."""

import math
import os

from gridseries.plans.history import cell_monthly_series
from gridseries.plans.staged import monthly_from_staged
from gridseries.session import read_table
from gridseries.streaming.jobs import streaming_cell_monthly, streaming_satellite_monthly


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_stream_cell_monthly_equals_batch(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    got = streaming_cell_monthly(spark, tables, str(tmp_path / "cells"))
    assert _rows(got) == _rows(cell_monthly_series(spark, tables))
    # A restart over the same checkpoint finds nothing new and leaves the result unchanged.
    again = streaming_cell_monthly(spark, tables, str(tmp_path / "cells"))
    assert _rows(again) == _rows(got)


def test_stream_satellite_monthly_equals_batch(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    got = streaming_satellite_monthly(spark, tables, str(tmp_path / "sat"))
    exp = monthly_from_staged(read_table(spark, tables, "extract_rows"))
    assert _rows(got) == _rows(exp)
