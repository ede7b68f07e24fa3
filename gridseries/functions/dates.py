"""Dates encoded in layer names, layer times and scene timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day offsets in daily layer names count from this date.
DAY_ZERO = _dt.date(1900, 1, 1)

_NUMBER_AFTER_EQUALS = r"^[^=]*=([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def layer_name_offset(layer_name) -> Column:
    """The number after the first '=' of a layer name, as a double; NULL if there is none."""
    txt = F.regexp_extract(_col(layer_name), _NUMBER_AFTER_EQUALS, 1)
    return F.when(txt != "", txt).try_cast("double")


def layer_name_date(layer_name) -> Column:
    """'..._day=43829' -> 2020-01-01: DAY_ZERO plus the floor of the number after '='."""
    days = F.floor(layer_name_offset(layer_name)).cast("int")
    return F.date_add(F.lit(DAY_ZERO), days)


def strict_date(text) -> Column:
    """Text read as yyyy-MM-dd; NULL unless it is a valid proleptic Gregorian date."""
    t = _col(text)
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(t, "yyyy-MM-dd"))


def iso_text_date(text) -> Column:
    """Calendar date of 'yyyy-MM-dd' optionally followed by 'T' and a time; else NULL."""
    t = _col(text)
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$")
    return F.when(shaped, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def month_label_date(label) -> Column:
    """'ym_202001' -> 2020-01-01."""
    return F.try_to_date(F.concat(_col(label), F.lit("01")), "'ym_'yyyyMMdd")


def scene_date_text(ts) -> Column:
    """Scene start as 'yyyy-MM-ddTHH:mm:ss'."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")
