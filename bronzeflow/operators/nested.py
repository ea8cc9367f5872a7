"""Unnesting arrays into rows without duplicating the work that built them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, array: str, keep: list[str], as_name: str, pos: str | None = None) -> DataFrame:
    """One row per element of ``array``, with the ``keep`` columns.

    An inner ``explode`` makes the optimizer infer a ``size(array) > 0``
    filter and push it, with the whole expression that computes the array,
    below shuffles and into the scan, where it runs a second time.  The outer
    form infers nothing; the single placeholder row of an empty or NULL
    array (position NULL) is dropped after the generator, so each array is
    computed once and NULL elements are kept like any other.
    """
    pos_name = pos or "_pos"
    out = df.select(*keep, F.posexplode_outer(array).alias(pos_name, as_name)).where(F.col(pos_name).isNotNull())
    return out if pos else out.drop(pos_name)
