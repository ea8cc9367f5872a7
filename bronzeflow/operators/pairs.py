"""Exact co-occurrence counts of item pairs over baskets.

Pairs are only formed among items that are themselves in at least ``m``
baskets (a pair can never be more frequent than either item), which is the
first pruning step of Apriori.  The pairs of one basket are formed by a
self-join of the (basket, item) incidence on the basket, not by collecting a
basket into one task, so adaptive execution can split an oversized basket
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(incidence: DataFrame, m: int) -> DataFrame:
    """Items in at least ``m`` baskets: columns ``item, baskets``."""
    return incidence.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= m)


def frequent_pairs(incidence: DataFrame, m: int) -> DataFrame:
    """Pairs ``item_a < item_b`` in at least ``m`` baskets, with their count.

    ``incidence`` holds distinct ``basket, item`` rows.
    """
    keep = frequent_items(incidence, m).select("item")
    pruned = incidence.join(keep, "item", "left_semi")
    a = pruned.select("basket", F.col("item").alias("item_a"))
    b = pruned.select("basket", F.col("item").alias("item_b"))
    return (
        a.join(b, "basket")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= m)
    )
