"""Reports over the good online-retail sales: revenue, customers, products.

Every report starts from the good records of the landed exports, converted
by the strict rules, repeats counted each time.  A line's revenue is
Quantity times UnitPrice, negative for negative quantities; a NULL price adds
nothing.  A *purchase* is a line of an invoice whose number does not start
with ``C``; such invoices are cancellations.

All reports are aggregations with map-side partial aggregation, so a hot
customer or country costs one partial row per task.  Top-k reports use a
ranking window over already aggregated rows, which Spark limits per group
before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .sales import good_sales, summarize_invoices



def revenue() -> Column:
    """Line revenue: Quantity times UnitPrice, 0 when the price is NULL."""
    return F.coalesce(F.col("Quantity") * F.col("UnitPrice"), F.lit(0.0))


def is_cancel() -> Column:
    return F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))


def day() -> Column:
    return F.col("InvoiceDate").cast("date")


def month() -> Column:
    return F.trunc(F.col("InvoiceDate").cast("date"), "month")


def identified(good: DataFrame) -> DataFrame:
    """Sales with a customer and an invoice time."""
    return good.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())


def purchases(good: DataFrame) -> DataFrame:
    return good.where(~is_cancel())


def _scalar(df: DataFrame, expr: Column):
    """One aggregate value (a bound, not data) for use as a literal."""
    return df.agg(expr.alias("v")).first()["v"]


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


# Customers --------------------------------------------------------------------


def rfm(good: DataFrame) -> DataFrame:
    s = identified(good)
    ref = _scalar(s, F.date_add(F.max(day()), 1))
    last = F.max(F.when(~is_cancel(), F.col("InvoiceDate")))
    return s.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        last.alias("last_purchase"),
        F.count_distinct(F.when(~is_cancel(), F.col("InvoiceNo"))).alias("frequency"),
        F.sum(revenue()).alias("monetary"),
    ).select(
        "customer_id", "last_purchase",
        F.datediff(F.lit(ref), F.col("last_purchase").cast("date")).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value of every identified customer."""
    return rfm(good_sales(spark, folder))


def _purchase_months(good: DataFrame) -> DataFrame:
    """Distinct (customer, month) of purchases, with the customer's first month."""
    p = purchases(identified(good)).select("CustomerID", month().alias("month")).distinct()
    first = Window.partitionBy("CustomerID")
    return p.withColumn("first_month", F.min("month").over(first))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of customers grouped by their first purchase month."""
    pm = _purchase_months(good_sales(spark, folder))
    offset = (F.months_between("month", "first_month")).cast("int")
    active = pm.groupBy(F.col("first_month").alias("cohort"), offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active")
    )
    size = pm.where(F.col("month") == F.col("first_month")).groupBy(F.col("first_month").alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return active.join(size, "cohort").select(
        "cohort", "month_offset", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, purchasing customers that were new and that had bought before."""
    pm = _purchase_months(good_sales(spark, folder))
    return pm.groupBy("month").agg(
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new"),
        F.count(F.when(F.col("month") > F.col("first_month"), 1)).alias("returning"),
    )


def customer_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Number of purchase days per customer and the gaps between them."""
    days = purchases(identified(good_sales(spark, folder))).select("CustomerID", day().alias("day")).distinct()
    w = Window.partitionBy("CustomerID").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers recorded under more than one country."""
    s = identified(good_sales(spark, folder))
    per = s.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.array_sort(F.collect_set("Country")).alias("countries"), F.count(F.lit(1)).alias("lines")
    )
    return per.where(F.size("countries") >= 2)


def distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Identified customers, guest invoices and invoices per trading day."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull())
    return g.groupBy(day().alias("day")).agg(
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct(F.when(F.col("CustomerID").isNull(), F.col("InvoiceNo"))).alias("guest_invoices"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )


def top_customers_by_country(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k customers with the highest net spend in each country."""
    g = good_sales(spark, folder).where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull())
    spend = g.groupBy("Country", F.col("CustomerID").alias("customer_id")).agg(F.sum(revenue()).alias("net_spend"))
    ranked = top_k(spend, ["Country"], [F.col("net_spend").desc(), F.col("customer_id").asc()], k)
    return ranked.select("Country", F.col("rank").cast("int"), "customer_id", "net_spend")


def guest_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sales lines and revenue without a customer id, per country."""
    g = good_sales(spark, folder)
    guest = F.col("CustomerID").isNull()
    return g.groupBy("Country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(guest, 1)).alias("guest_lines"),
        F.sum(F.when(guest, revenue()).otherwise(0.0)).alias("guest_revenue"),
    ).select("Country", "lines", "guest_lines", (F.col("guest_lines") / F.col("lines")).alias("guest_line_share"), "guest_revenue")


# Revenue ----------------------------------------------------------------------


def daily_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, invoices and lines per calendar day and country."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull())
    return g.groupBy(day().alias("day"), "Country").agg(
        F.sum(revenue()).alias("revenue"), F.count_distinct("InvoiceNo").alias("invoices"), F.count(F.lit(1)).alias("lines")
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gross, cancelled and net revenue with invoice and customer counts."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull())
    return g.groupBy(month().alias("month")).agg(
        F.sum(F.when(F.col("Quantity") > 0, revenue()).otherwise(0.0)).alias("gross"),
        F.sum(F.when(F.col("Quantity") < 0, revenue()).otherwise(0.0)).alias("cancelled"),
        F.sum(revenue()).alias("net"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k stock codes with the highest net revenue in each month."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull() & F.col("StockCode").isNotNull())
    per = g.groupBy(month().alias("month"), "StockCode").agg(
        F.sum(revenue()).alias("revenue"), F.sum("Quantity").cast("bigint").alias("quantity")
    )
    ranked = top_k(per, ["month"], [F.col("revenue").desc(), F.col("StockCode").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "StockCode", "revenue", "quantity")


def country_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of total net revenue, with customers and invoices."""
    g = good_sales(spark, folder)
    per = g.groupBy("Country").agg(
        F.sum(revenue()).alias("revenue"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )
    # The total is taken over the per-country rows: one row per country.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return per.select(
        "Country", "revenue", F.when(total != 0, F.col("revenue") / total).alias("share"), "customers", "invoices"
    )


def rolling_revenue_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net revenue and its trailing seven-day sum over every calendar day."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull())
    daily = g.groupBy(day().alias("day")).agg(F.sum(revenue()).alias("revenue"))
    days = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 day"))).alias("day")
    )
    # One row per calendar day of the period: a small, bounded table.
    w = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    full = days.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    return full.select("day", "revenue", F.sum("revenue").over(w).alias("revenue_7d"))


def sales_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, invoices and net revenue by weekday (1 = Monday) and hour."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull())
    return g.groupBy(
        (F.weekday(day()) + 1).cast("int").alias("weekday"), F.hour("InvoiceDate").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("InvoiceNo").alias("invoices"), F.sum(revenue()).alias("revenue"))


# Products ---------------------------------------------------------------------


def stock_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit price of each stock code, with first and last time seen."""
    g = good_sales(spark, folder).where(
        F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull() & F.col("InvoiceDate").isNotNull()
    )
    per = g.groupBy("StockCode", "UnitPrice").agg(
        F.min("InvoiceDate").alias("first_seen"), F.max("InvoiceDate").alias("last_seen"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("StockCode").orderBy("first_seen", "UnitPrice")
    return per.withColumn("price_rank", F.row_number().over(w).cast("int"))


def stock_code_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct descriptions per stock code, most frequent first."""
    g = good_sales(spark, folder).where(F.col("StockCode").isNotNull())
    per = g.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("n"))
    ranked = per.groupBy("StockCode").agg(
        F.sort_array(F.collect_list(F.when(F.col("Description").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("Description").alias("d"))))).alias("ds"),
        F.sum(F.when(F.col("Description").isNull(), F.col("n")).otherwise(0)).alias("null_lines"),
    )
    descs = F.transform("ds", lambda x: x["d"])
    return ranked.select(
        "StockCode", F.size("ds").cast("bigint").alias("variants"), F.try_element_at(descs, F.lit(1)).alias("top_description"),
        descs.alias("descriptions"), F.col("null_lines").cast("bigint"),
    ).withColumn("top_description", F.when(F.col("variants") > 0, F.col("top_description")))


def returns_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold, units returned through cancellations, and the return rate."""
    g = good_sales(spark, folder).where(F.col("StockCode").isNotNull())
    sold = F.sum(F.when(~is_cancel() & (F.col("Quantity") > 0), F.col("Quantity")).otherwise(0)).cast("bigint")
    returned = F.sum(F.when(is_cancel() & (F.col("Quantity") < 0), -F.col("Quantity")).otherwise(0)).cast("bigint")
    per = g.groupBy("StockCode").agg(sold.alias("sold"), returned.alias("returned"))
    return per.withColumn("return_rate", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")))


def match_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Match each cancellation line to the purchase it most likely reverses.

    An as-of join: cancellations and purchases of one (customer, stock code)
    are ordered by time, purchases before cancellations at the same minute
    and, within a minute, by invoice number then descending record id; each
    cancellation takes the last purchase before it.  The window is keyed by
    customer and stock code, so a hot customer is split across its codes.
    """
    g = good_sales(spark, folder)
    cancels = g.where(is_cancel())
    keyed = g.where(F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
    events = keyed.select(
        "record_id", "InvoiceNo", "StockCode", "CustomerID", "Quantity", "InvoiceDate",
        is_cancel().alias("is_cancel"),
    )
    w = (
        Window.partitionBy("CustomerID", "StockCode")
        .orderBy("InvoiceDate", F.col("is_cancel").cast("int"), "InvoiceNo", F.col("record_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    purchase = F.when(~F.col("is_cancel"), F.struct(
        F.col("record_id").alias("matched_record_id"), F.col("InvoiceNo").alias("matched_invoice"),
        F.col("InvoiceDate").alias("matched_date"),
    ))
    matched = events.withColumn("m", F.last(purchase, ignorenulls=True).over(w)).where("is_cancel").select(
        "record_id", "m.*"
    )
    return cancels.select("record_id", "InvoiceNo", "StockCode", "CustomerID", "Quantity").join(
        matched, "record_id", "left"
    )


def invoice_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of purchase invoices by their number of lines."""
    sizes = purchases(good_sales(spark, folder)).groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("lines"))
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("invoices"))


# Approximate and sampled ------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per (Country, month), HyperLogLog++."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull())
    return g.groupBy("Country", month().alias("month")).agg(
        F.approx_count_distinct("CustomerID", rsd=0.01).alias("customers")
    )


def approx_median_invoice_value(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of purchase invoice value per country."""
    inv = summarize_invoices(good_sales(spark, folder)).where(~F.col("is_cancellation") & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], 10000)
    return inv.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "country", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unit price per stock code."""
    g = good_sales(spark, folder).where(F.col("UnitPrice").isNotNull() & F.col("StockCode").isNotNull())
    q = F.percentile_approx("UnitPrice", [0.5, 0.9, 0.99], 10000)
    return g.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "StockCode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_stock_codes(spark: SparkSession, folder: str, phi: float = 0.001) -> DataFrame:
    """Stock codes with at least a share ``phi`` of all sales lines.

    Counts are exact (a partially aggregated group-by), which is within any
    approximation bound.
    """
    g = good_sales(spark, folder)
    n = _scalar(g, F.count(F.lit(1)))
    counts = g.where(F.col("StockCode").isNotNull()).groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(phi * n))


def sample_sales_records(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each good record kept independently with probability ``fraction``.

    The draw is a hash of the record id and the seed, so the sample does not
    depend on partitioning or task order and is the same on every run.
    """
    g = good_sales(spark, folder)
    buckets = 1 << 40
    u = F.pmod(F.xxhash64(F.col("record_id"), F.lit(seed)), F.lit(buckets))
    return g.where(u < F.lit(int(math.floor(fraction * buckets)))).select(
        "record_id", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"
    )
