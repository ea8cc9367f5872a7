"""Streaming jobs over landed cart API responses and user files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.clock import instant_to_wall, wall_to_instant
from ..plans import carts, users
from ..sinks import store
from .common import INGEST_FILES_PER_BATCH, epoch_batch_id, file_stream, run, write_epoch

STREAM_CARTS = T.StructType(list(schemas.CARTS.fields) + [T.StructField("response_id", T.LongType())])

#: What each micro-batch held: when its responses were requested, and how many were loaded and set aside.
EPOCH_REPORT = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("first_requested_at", T.TimestampNTZType()),
    T.StructField("last_requested_at", T.TimestampNTZType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("quarantined", T.LongType()),
])

#: State partitions of the fetch monitor; each batch writes them all.
STATUS_PARTITIONS = 8

FETCH_STATUS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("responses", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def ingest_cart_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int = INGEST_FILES_PER_BATCH,
):
    """Append each valid response's carts and lines; quarantine the others.

    A report of the batch is published together with its rows, so after a
    restart each response is still counted once.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        pages = carts.judge_responses(batch).persist(StorageLevel.MEMORY_AND_DISK)  # one parse feeds all tables
        rows = carts.cart_rows(pages.where(F.size("problems") == 0))
        report = pages.agg(
            F.min("requested_at").alias("first_requested_at"), F.max("requested_at").alias("last_requested_at"),
            F.count_if(F.size("problems") == 0).alias("loaded"), F.count_if(F.size("problems") > 0).alias("quarantined"),
        ).where("first_requested_at IS NOT NULL")
        tables = carts.sorted_pages(pages) | {
            "carts": (rows.select(*carts.CART_HEADER, "response_id"), STREAM_CARTS),
            "cart_batches": (report.select(F.lit(epoch).alias("epoch"), "*"), EPOCH_REPORT),
        }
        try:
            store.load_source(spark, root, "carts", tables, epoch_batch_id("carts", epoch))
        finally:
            pages.unpersist()

    stream = file_stream(spark, landing, schemas.CART_RESPONSES, files_per_batch)
    return run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def cart_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and quarantined responses of each micro-batch of the cart stream."""
    return store.read_table(spark, root, "cart_batches", EPOCH_REPORT).withColumnRenamed("epoch", "batch_id")


def fetch_status_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int = INGEST_FILES_PER_BATCH,
):
    """Responses per hour and status code; nothing is dropped as late."""
    stream = file_stream(spark, landing, schemas.CART_RESPONSES, files_per_batch)
    agg = stream.groupBy(F.window(wall_to_instant(F.col("requested_at")), "1 hour").alias("w"), "status_code").agg(
        F.count(F.lit(1)).alias("responses")
    )

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            instant_to_wall(F.col("w.start")).alias("window_start"), "status_code", "responses",
        )
        write_epoch(rows, f"{root}/fetch_status", epoch)

    # One small row of state for each hour and status code.
    return run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now, STATUS_PARTITIONS)


def fetch_status_table(spark: SparkSession, root: str) -> DataFrame:
    rows = spark.read.schema(FETCH_STATUS).parquet(f"{root}/fetch_status")
    return rows.groupBy("window_start", "status_code").agg(F.max_by("responses", "epoch").alias("responses"))


def user_upsert_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int = INGEST_FILES_PER_BATCH,
):
    """Merge each landed user file into silver users; quarantine invalid files.

    The merge keeps the latest element per id by (modified_at, doc_id,
    position), so replaying a batch or re-delivering a file changes nothing.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        files = users.check_documents(batch).persist(StorageLevel.MEMORY_AND_DISK)  # one parse feeds both
        bad = files.where(F.size("problems") > 0).select("doc_id", "path", "content", "problems")
        try:
            store.load_source(spark, root, "user_quarantine", {"user_quarantine": (bad, schemas.USER_QUARANTINE)},
                              epoch_batch_id("user_quarantine", epoch))
            users.merge_checked_users(spark, root, files)
        finally:
            files.unpersist()

    stream = file_stream(spark, landing, schemas.USER_DOCUMENTS, files_per_batch)
    return run(stream.writeStream.foreachBatch(write), checkpoint, available_now)
