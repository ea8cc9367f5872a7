"""Pick the latest row per key without shuffling wide rows more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_latest(df: DataFrame, key: str, order: list[str], id_col: str, flag: str = "used") -> DataFrame:
    """Add a boolean ``flag`` that is true on the greatest row of each key.

    Rows are ordered by the ``order`` columns (the last should be unique).
    The winner per key is found by a map-side-combined aggregation over the
    narrow columns only; the wide rows meet it in one join, which adaptive
    execution turns into a broadcast when the winner list is small.
    """
    winners = df.groupBy(key).agg(F.max(F.struct(*order)).alias("_w")).select(
        F.col(key).alias("_wkey"), F.col(f"_w.{id_col}").alias("_wid")
    )
    joined = df.join(winners, (df[key] == F.col("_wkey")) & (df[id_col] == F.col("_wid")), "left")
    return joined.withColumn(flag, F.col("_wid").isNotNull()).drop("_wkey", "_wid")
