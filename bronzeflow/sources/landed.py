"""Readers for the landing tables the ingestion jobs receive.

Each reader takes the folder holding the landing tables and reads one Parquet
table with its declared schema, so that columns are pruned and filters pushed
to the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cart_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per HTTP request made to the cart API."""
    return _read(spark, folder, "cart_responses", schemas.CART_RESPONSES)


def user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed user JSON file, with its whole text."""
    return _read(spark, folder, "user_documents", schemas.USER_DOCUMENTS)


def retail_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of an online-retail CSV export, fields as raw text."""
    return _read(spark, folder, "retail_records", schemas.RETAIL_RECORDS)


def retail_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw online-retail CSV export file, content as bytes."""
    return _read(spark, folder, "retail_files", schemas.RETAIL_FILES)

