"""Silver tables merged by key, kept in buckets of keys.

A merge keeps, per key, the row with the greatest ordering tuple. Because that
pick is associative, commutative and idempotent, merging in any split into
batches, in any order, or twice, gives the same table.

Rows lie in buckets by the hash of their key. A merge reads and writes only the
buckets that its rows fall into, under a new batch id, and publishes them
through the store's load log in one step: readers see a merge whole or not at
all, and the files of all other buckets stay as they are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import store

BUCKET = "_bucket"
#: Buckets of a new table; a table keeps the number that it began with.
BUCKETS = 32


def _held(spark: SparkSession, root: str, table: str) -> tuple[int | None, dict[int, str]]:
    """The number of buckets of a table, and the batch that holds each of them now."""
    log = store.load_log(spark, root).where(F.col("source") == table)
    number = F.split("table_name", "/")
    named = log.select(number[1].cast("int").alias("buckets"), number[2].cast("int").alias("bucket"), "batch_id", "published_at")
    rows = named.groupBy("buckets", "bucket").agg(F.max_by("batch_id", F.struct("published_at", "batch_id")).alias("batch_id")).collect()
    return (rows[0].buckets if rows else None), {r.bucket: r.batch_id for r in rows}


def _read(spark: SparkSession, root: str, table: str, schema: T.StructType, held: dict[int, str]) -> DataFrame:
    """The rows of some buckets. Only their folders are listed."""
    if not held:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{table}/{store.BATCH_COLUMN}={batch}/{BUCKET}={bucket}" for bucket, batch in held.items()]
    return spark.read.schema(schema).parquet(*paths)


def current(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """The published rows of a silver table (none if it was never merged into)."""
    return _read(spark, root, table, schema, _held(spark, root, table)[1])


def pick_latest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs
    one small partial row per task instead of all of its rows.
    """
    payload = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_row")
    ).select(*key, "_row.*")


def _bucket(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def merge(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType,
    candidates: DataFrame,
    key: list[str],
    order: list[str],
    buckets: int = BUCKETS,
) -> list[int]:
    """Merge candidates into a silver table; returns the buckets that were written.

    ``schema`` must include the ordering columns, which stay in the table so
    that later merges can compare against them. One merge of a table may run at
    a time.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    known, held = _held(spark, root, table)
    bucket = _bucket(key, known or buckets)
    fresh = pick_latest(candidates.select(*cols), key, order).select(*schema.names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = sorted(r[0] for r in fresh.select(bucket).distinct().collect())
        if not touched:
            return []
        old = _read(spark, root, table, schema, {b: held[b] for b in touched if b in held})
        merged = pick_latest(old.unionByName(fresh), key, order).select(*schema.names, bucket.alias(BUCKET))
        batch_id = store.new_batch_id(table)
        path = f"{root}/{table}/{store.BATCH_COLUMN}={batch_id}"
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
    finally:
        fresh.unpersist()
    counts = spark.read.schema(f"{BUCKET} int").parquet(path).groupBy(BUCKET).count().collect()
    store.publish_batches(spark, root, table, [(batch_id, f"{table}/{known or buckets}/{b}", n, None) for b, n in counts])
    return touched
