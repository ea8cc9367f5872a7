"""The shop's warehouse: silver tables and daily figures, brought up to date with what has landed.

A refresh takes the landings since the last one. It merges the valid ones into
silver tables by key, then publishes the daily figures, the bad input with its
reasons and the record of what was taken in a single step. Merging twice
changes nothing, so a refresh that stopped anywhere is simply started again.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import scratch_dir
from ..sinks import silver, store
from ..sources import landed
from . import cart_reports, carts, sales, users

SILVER_SALES = T.StructType([*schemas.ONLINE_RETAIL.fields, T.StructField("record_id", T.LongType())])
# The greatest ``age`` is that of the file in which a user was seen first.
SILVER_FIRST_SEEN = T.StructType([T.StructField("id", T.LongType()), T.StructField("first_seen", T.TimestampNTZType()), T.StructField("age", T.LongType())])
DAILY_FIGURES = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("revenue", T.DoubleType()), T.StructField("invoices", T.LongType()),
    T.StructField("carts", T.LongType()), T.StructField("cart_value", T.DoubleType()), T.StructField("new_users", T.LongType()),
])
TAKEN_INPUT = T.StructType([T.StructField("landing", T.StringType()), T.StructField("up_to", T.TimestampNTZType())])


def taken_input(spark: SparkSession, root: str) -> DataFrame:
    """``landing, up_to``: the landing time up to which each landing table has been taken."""
    return store.read_table(spark, root, "taken_input", TAKEN_INPUT).groupBy("landing").agg(F.max("up_to").alias("up_to"))


def daily_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row for each day with a sale, a cart or a new user, as of the last refresh."""
    return store.read_table(spark, root, "daily_figures", DAILY_FIGURES)


def _merge_carts(spark: SparkSession, root: str, checked: DataFrame) -> None:
    rows = carts.cart_rows(checked.where(F.size("problems") == 0)).where("id IS NOT NULL")
    silver.merge(spark, root, "silver_carts", cart_reports.SILVER_CARTS, rows, ["id"], ["requested_at", "response_id", "pos"])


def _merge_users(spark: SparkSession, root: str, checked: DataFrame) -> None:
    age = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.lit("2000-01-01").cast("timestamp_ntz"))
    rows = users.user_rows(checked.where(F.size("problems") == 0)).where("id IS NOT NULL")
    # A file without a time comes before all others.
    seen = rows.select("id", F.col("modified_at").alias("first_seen"), F.coalesce(age, F.lit(2**63 - 1)).alias("age"))
    silver.merge(spark, root, "silver_first_seen", SILVER_FIRST_SEEN, seen, ["id"], ["age"])


def _merge_sales(spark: SparkSession, root: str, checked: DataFrame) -> None:
    rows = sales.converted(checked.where(F.size("problems") == 0), ["record_id"])
    silver.merge(spark, root, "silver_sales", SILVER_SALES, rows, schemas.ONLINE_RETAIL.names, ["record_id"])


def _figures(spark: SparkSession, root: str) -> DataFrame:
    """The daily figures of the silver tables. Only the few columns that they need are read."""

    def per_day(table: str, schema: T.StructType, at: str, **figures: Column) -> DataFrame:
        rows = silver.current(spark, root, table, schema).withColumn("day", F.col(at).cast("date")).where("day IS NOT NULL")
        return rows.groupBy("day").agg(*[f.alias(name) for name, f in figures.items()])

    parts = [
        per_day("silver_sales", SILVER_SALES, "InvoiceDate", revenue=F.sum(F.col("Quantity") * F.col("UnitPrice")), invoices=F.count_distinct("InvoiceNo")),
        per_day("silver_carts", cart_reports.SILVER_CARTS, "requested_at", carts=F.count("id"), cart_value=F.sum("discountedTotal")),
        per_day("silver_first_seen", SILVER_FIRST_SEEN, "first_seen", new_users=F.count("id")),
    ]
    return reduce(lambda a, b: a.join(b, "day", "full"), parts).fillna(0)


def refresh(spark: SparkSession, root: str, cart_responses: DataFrame, user_documents: DataFrame, retail_records: DataFrame) -> None:
    """Take what landed since the last refresh into the silver tables and the daily figures.

    Rows without a landing time have no place in that order: every refresh
    with other new input merges them again, which changes nothing, and only
    the first sets bad ones aside. One refresh of a warehouse may run at a time.
    """
    sources = {
        "cart_responses": (cart_responses, "requested_at", carts.check_responses, _merge_carts, carts.sorted_pages, "cart_quarantine"),
        "user_documents": (user_documents, "modified_at", users.check_documents, _merge_users, users.sorted_files, "user_quarantine"),
        "retail_records": (retail_records, "landed_at", sales.classify, _merge_sales, sales.sorted_records, "sales_quarantine"),
    }
    before = {r.landing: r.up_to for r in taken_input(spark, root).collect()}
    # A fixed end: what lands while this runs is left to the next refresh.
    ends = {name: rows.agg(F.max(at)).first()[0] for name, (rows, at, *_) in sources.items()}
    new = {name: end for name, end in ends.items() if end is not None and (name not in before or end > before[name])}
    if before and not new:
        return
    tables, held = {}, []
    try:
        for name, (rows, at, check, merge, sort, aside) in sources.items():
            if before and name not in new:
                continue
            waiting = F.col(at) <= F.lit(ends[name])
            if name in before:
                waiting &= F.col(at) > F.lit(before[name])
            checked = check(rows.where(F.col(at).isNull() | waiting)).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(checked)
            merge(spark, root, checked)
            tables[aside] = sort(checked.where(F.col(at).isNotNull() | F.lit(name not in before)))[aside]
        tables["daily_figures"] = (_figures(spark, root), DAILY_FIGURES)
        tables["taken_input"] = (spark.createDataFrame(list(new.items()), TAKEN_INPUT), TAKEN_INPUT)
        old = [r[0] for r in store.published_batches(spark, root, "daily_figures").collect()]
        store.load_source(spark, root, "warehouse", tables, replaces={"daily_figures": old})
    finally:
        for checked in held:
            checked.unpersist()


def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring a warehouse up to date with a landing folder; returns its daily figures."""
    root = root or scratch_dir(spark, "warehouse")
    refresh(spark, root, landed.cart_responses(spark, folder), landed.user_documents(spark, folder), landed.retail_records(spark, folder))
    return daily_figures(spark, root)
