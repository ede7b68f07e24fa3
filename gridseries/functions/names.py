"""File names, name tokens and region ids, parsed with built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ALNUM_RUN = r"[^A-Za-z0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_stem(path) -> Column:
    """Base name without its last extension: '/a/pr_2021.nc.part' -> 'pr_2021.nc'."""
    return F.regexp_replace(base_name(path), r"\.[^.]*$", "")


def token(s, sep: str, n: int) -> Column:
    """The n-th (1-based) token of ``s`` split on regex ``sep``; NULL when absent."""
    return F.get(F.split(_col(s), sep), n - 1)


def underscore_token(s, n: int) -> Column:
    """The n-th (1-based) '_' token."""
    return token(s, "_", n)


def alnum_token(s, n: int) -> Column:
    """The n-th (1-based) token split on runs of characters other than ASCII letters/digits."""
    return token(s, NON_ALNUM_RUN, n)


def daily_variable(path) -> Column:
    """Variable of a daily file: first token of the base name split on non-alphanumerics."""
    return alnum_token(base_name(path), 1)


def slug_first_apostrophe(name) -> Column:
    """Region id from a name: lower case, each space to '-', the first apostrophe removed."""
    s = F.replace(F.lower(_col(name)), F.lit(" "), F.lit("-"))
    return F.regexp_replace(s, r"^([^']*)'", "$1")


def slug_all_apostrophes(name) -> Column:
    """Region id from a name: lower case, each space to '-', every apostrophe removed."""
    s = F.replace(F.lower(_col(name)), F.lit(" "), F.lit("-"))
    return F.replace(s, F.lit("'"), F.lit(""))


def tribal_token_id(feature_id) -> Column:
    """Tribal id used by satellite rows: the second '_' token of the feature id."""
    return underscore_token(feature_id, 2)


def region_table(first_token) -> Column:
    """Target series table of a staged file's first token ('tribe' is stored as 'tribes')."""
    t = _col(first_token)
    return F.when(t == "tribe", F.lit("tribes")).otherwise(t)


def region_loc(layer) -> Column:
    """File-name prefix of a region layer ('tribes' files are named 'tribe_*')."""
    t = _col(layer)
    return F.when(t == "tribes", F.lit("tribe")).otherwise(t)
