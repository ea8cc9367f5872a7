"""Fetching pages over several runs, each asking only for what is still missing.

The landed responses are the ledger: every answer is kept, failed ones too, and
a URL counts as done once a usable one is there. Requests go out in waves. Each
wave lands as a whole, so a run that stops repeats at most one wave.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import jsonspec as J
from ..sinks.store import path_exists
from .http import fetch_pages


def is_cart_page() -> Column:
    """Whether a landed response holds a readable page of carts, broken carts or not."""
    carts = J.elements(J.member(J.parse_document(F.col("body")), "carts"))
    return F.coalesce((F.col("status_code") == 200) & carts.isNotNull(), F.lit(False))


def landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """All answers so far, with the usable ones marked in ``usable``."""
    schema = f"{schemas.ddl(schemas.CART_RESPONSES)}, usable boolean"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def fetch_missing(
    urls: DataFrame, path: str, fetch: Callable[[DataFrame], DataFrame] = fetch_pages, usable: Callable[[], Column] = is_cart_page, waves: int = 1,
) -> int:
    """Request each distinct URL of ``urls.url`` that has no usable response in ``path``; returns the number of answers.

    ``fetch`` turns the URLs into landed rows, one for each that it gets an
    answer for. Call again to retry those whose answer was of no use.
    """
    spark, answers = urls.sparkSession, 0
    for wave in range(waves):
        done = landed_responses(spark, path).where("usable").select("url")
        missing = urls.select("url").distinct().where(F.pmod(F.xxhash64("url"), F.lit(waves)) == wave).join(done, "url", "left_anti")
        found = fetch(missing)
        if "response_id" not in found.columns:
            found = found.withColumn("response_id", F.xxhash64("url", "requested_at"))
        before = landed_responses(spark, path).count()
        found.select(*schemas.CART_RESPONSES.names, usable().alias("usable")).write.mode("append").parquet(path)
        answers += landed_responses(spark, path).count() - before
    return answers


def fetch_summary(spark: SparkSession, path: str) -> DataFrame:
    """``url, requests, last_status, response_id``: how each URL was fetched, and its usable response if there is one."""
    order = F.struct("requested_at", "response_id")
    return landed_responses(spark, path).groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"), F.max_by("status_code", order).alias("last_status"), F.max(F.when(F.col("usable"), F.col("response_id"))).alias("response_id"),
    )
