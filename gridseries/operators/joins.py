"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL (pooled zones may have a NULL id).

    The key columns appear once in the result, as in ``DataFrame.join(other, on)``.
    """
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        t = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = t if cond is None else cond & t
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    keys = [
        (F.coalesce(left[c], r[f"__r_{c}"]) if how in ("right", "full", "outer") else left[c]).alias(c)
        for c in on
    ]
    rest_left = [left[c] for c in left.columns if c not in on]
    rest_right = [r[c] for c in right.columns if c not in on]
    return joined.select(*keys, *rest_left, *rest_right)
