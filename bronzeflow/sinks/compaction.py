"""Merging the many small files that frequent loads leave behind.

The rows of small batches are written again as few large files, and one log
row makes readers change over from the old batches to the new one. Until then
the new files are invisible, so a compaction may stop at any point. Each row
keeps the id of the batch it was loaded with: reading single batches, and
recognising that a batch has been loaded, work as before.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import store

TARGET_BYTES = 256 << 20


def compact_table(spark: SparkSession, root: str, table: str, schema: T.StructType, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the published batches of a table whose files are small; returns how many were merged.

    Batches whose files have half of ``target_bytes`` or more on average stay
    as they are, so large files are not written again and again. Loads may go
    on meanwhile, but only one compaction of a table may run at a time.
    """
    if not store.path_exists(spark, f"{root}/{table}"):
        return 0
    published = store.published_batches(spark, root, table)
    rows = store.scan_batches(spark, root, table, schema)
    files = rows.select(store.BATCH_COLUMN, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    sizes = files.groupBy(store.BATCH_COLUMN).agg(F.count("path").alias("files"), F.sum("size").alias("bytes"))
    found = published.join(sizes, store.BATCH_COLUMN, "left").fillna(0).collect()  # one row for each batch
    small = [b for b in found if b.bytes < b.files * target_bytes / 2 or not b.files]
    needed = max(1, -(-sum(b.bytes for b in small) // target_bytes))
    if sum(max(1, b.files) for b in small) <= needed:
        return 0
    merged = store.new_batch_id(store.MERGED_PREFIX + table)
    old = [b.batch_id for b in small]
    origin = F.coalesce(store.ORIGIN_COLUMN, store.BATCH_COLUMN).alias(store.ORIGIN_COLUMN)
    kept = rows.where(F.col(store.BATCH_COLUMN).isin(old)).select(*schema.names, origin).coalesce(needed)
    full = T.StructType([*schema.fields, T.StructField(store.ORIGIN_COLUMN, T.StringType())])
    store.load_source(spark, root, "compaction", {table: (kept, full)}, merged, replaces={table: old})
    return len(old)
