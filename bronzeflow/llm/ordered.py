"""Documents dealt out in the order of their ids, one range a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_id_order(docs: DataFrame, task_bytes: int) -> DataFrame:
    """``doc_id, text`` range-partitioned and sorted by id, with about ``task_bytes`` of text a partition.

    NULL ids come first; rows that share an id are ordered by their text.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select("doc_id", "text").repartitionByRange(int(total // task_bytes) + 1, "doc_id").sortWithinPartitions("doc_id", "text")
