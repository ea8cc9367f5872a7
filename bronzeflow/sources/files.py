"""Whole-file scans of JSON documents and CSV exports on a file system.

Both produce the same shapes as the landing tables, so the parsing operators
apply unchanged: a JSON document is one row of text, a CSV export one row of
bytes. A single file is read by one task; scale comes from many files.

Spark's reader passes over files of no bytes. The scans compare what was read
with the listing and add such files as empty rows, so that none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _scan(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``path, landed_at, bytes, content`` of every file. Only the columns in use are read."""
    files = spark.read.format("binaryFile").load(paths)
    path = F.col("_metadata.file_path")
    read = files.select(path.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), F.col("length").alias("bytes"), "content")
    # Listings write an absent host as three slashes, scans as one.
    listed = spark.createDataFrame([(p.replace(":///", ":/", 1),) for p in files.inputFiles()], "path string")
    empty = listed.join(files.select(path.alias("path")), "path", "left_anti")
    return read.union(empty.select("path", F.lit(None).cast("timestamp_ntz"), F.lit(0).cast("long"), F.lit(b"")))


def scan_json_document(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read each UTF-8 file as one JSON document: columns ``doc_id, path, modified_at, bytes, content``.

    ``doc_id`` is a hash of the path, so it does not depend on the other files.
    The content of a file that is not valid UTF-8 is NULL.
    """
    return _scan(spark, paths).select(
        F.xxhash64("path").alias("doc_id"), "path", F.col("landed_at").alias("modified_at"), "bytes",
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def scan_csv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read each CSV export as raw bytes: columns ``path, landed_at, bytes, content``.

    Decoding and splitting happen in :mod:`bronzeflow.functions.csvtext`, so
    every file binds its columns by its own header.
    """
    return _scan(spark, paths)
