"""Daily loads: what landed on each day becomes one published batch per source.

The load log says which days are done, so a run takes only the days that are
missing, and a run that stopped is simply started again. Days that wait
together are written in one pass, each under its own batch id, which keeps a
long catch-up as fast as one load over all of its days.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sinks import store
from ..sources import landed
from . import carts, sales, users

#: Days that are published together. A stopped run repeats at most these.
DAYS_AT_ONCE = 128
#: For each source, its bronze tables and its quarantine.
TABLES = {
    "carts": (["carts", "cart_products"], "cart_quarantine"),
    "users": (["users", "user_address"], "user_quarantine"),
    "sales": (["online_retail"], "sales_quarantine"),
}


def _loaded_days(spark: SparkSession, root: str) -> DataFrame:
    """The load log's rows of daily batches, with their ``day``."""
    day = F.regexp_extract("batch_id", r"^daily-[a-z]+-([0-9]{4}-[0-9]{2}-[0-9]{2})-", 1)
    return store.load_log(spark, root).withColumn("day", F.when(day != "", day).cast("date")).where("day IS NOT NULL")


def _missing_days(spark: SparkSession, root: str, source: str, landings: DataFrame, at: str) -> Iterator[tuple[list[str], DataFrame]]:
    """The days of ``landings`` that are not in the load log, oldest first: their batch ids and their rows."""
    rows = landings.withColumn("day", F.col(at).cast("date"))
    done = _loaded_days(spark, root).where(F.col("source") == source).select("day")
    days = [r[0] for r in rows.select("day").distinct().join(done, "day", "left_anti").where("day IS NOT NULL").sort("day").collect()]
    for first in range(0, len(days), DAYS_AT_ONCE):
        some = days[first : first + DAYS_AT_ONCE]
        # A new id for each try: what a stopped run left behind is never read.
        start, end = f"daily-{source}-", f"-{uuid.uuid4().hex[:8]}"
        low, high = F.lit(some[0]).cast("timestamp_ntz"), F.date_add(F.lit(some[-1]), 1).cast("timestamp_ntz")
        # The range reaches the scan; the list then leaves out days in between that are done.
        waiting = rows.where((F.col(at) >= low) & (F.col(at) < high) & F.col("day").isin(some))
        yield [f"{start}{day}{end}" for day in some], waiting.withColumn(store.BATCH_COLUMN, F.concat(F.lit(start), F.col("day").cast("string"), F.lit(end))).drop("day")


def load_days(spark: SparkSession, root: str, cart_responses: DataFrame, user_documents: DataFrame, retail_records: DataFrame) -> None:
    """Load every day of the three landing tables that the store does not hold yet.

    Each day is loaded as if it were the whole table: the last response of a
    URL on that day is used. Bad input is set aside with its reasons.
    """
    keep = [store.BATCH_COLUMN]

    def pages(rows: DataFrame) -> DataFrame:
        return carts.check_responses(rows.withColumn("_page", F.struct(store.BATCH_COLUMN, "url")), "_page").where("used")

    sources = {
        "carts": (cart_responses, "requested_at", pages, carts.sorted_pages),
        "users": (user_documents, "modified_at", users.check_documents, users.sorted_files),
        "sales": (retail_records, "landed_at", sales.classify, sales.sorted_records),
    }
    for source, (landings, at, check, sort) in sources.items():
        for batch_ids, rows in _missing_days(spark, root, source, landings, at):
            checked = check(rows).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                store.load_batches(spark, root, source, sort(checked, keep), batch_ids)
            finally:
                checked.unpersist()


def daily_log(spark: SparkSession, root: str) -> DataFrame:
    """``run_date, table_name, loaded, quarantined``: what each day brought to each bronze table."""
    log = _loaded_days(spark, root)
    rows = F.create_map(*[x for tables, aside in TABLES.values() for t in tables for x in (F.lit(t), F.lit(aside))])
    aside = log.select("batch_id", F.col("table_name").alias("aside"), F.col("row_count").alias("quarantined"))
    return (
        log.where(F.col("table_name").isin([t for tables, _ in TABLES.values() for t in tables]))
        .withColumn("aside", rows[F.col("table_name")])
        .join(aside, ["batch_id", "aside"])
        .select(F.col("day").alias("run_date"), "table_name", F.col("row_count").alias("loaded"), "quarantined")
    )


def run_daily_loads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all days of the landing folder that are missing; returns the log of all daily loads."""
    root = root or scratch_dir(spark, "bronze")
    load_days(spark, root, landed.cart_responses(spark, folder), landed.user_documents(spark, folder), landed.retail_records(spark, folder))
    return daily_log(spark, root)
