"""Reports and silver tables over the cart pages.

Unless stated otherwise, carts and cart lines are those the quarantine load
takes from valid used responses.  Profiles are the latest merged user
profiles with the address of their winning element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import pairs
from ..session import scratch_dir
from ..sinks import silver
from ..sources import landed
from . import carts, users

def cart_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """How many carts hold each product, in what quantity and value."""
    _, lines = carts.valid_carts(spark, folder)
    lines = lines.where(F.col("product_id").isNotNull())
    per = lines.groupBy("product_id").agg(
        F.count_distinct("cart_id").alias("carts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("total").alias("value"),
    )
    titles = lines.where(F.col("title").isNotNull()).groupBy("product_id", "title").agg(F.count(F.lit(1)).alias("n"))
    top = titles.groupBy("product_id").agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("title").alias("t"))).alias("best")
    ).select("product_id", F.col("best.t").alias("title"))
    return per.join(top, "product_id", "left")


def cart_discount_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Discount levels applied to each product across cart lines."""
    _, lines = carts.valid_carts(spark, folder)
    both = F.col("total").isNotNull() & F.col("discountedTotal").isNotNull()
    return lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.avg("discountPercentage").alias("avg_discount"),
        F.min("discountPercentage").alias("min_discount"),
        F.max("discountPercentage").alias("max_discount"),
        F.sum(F.when(both, F.col("total") - F.col("discountedTotal")).otherwise(0.0)).alias("saved"),
    )


def cart_product_pairs(spark: SparkSession, folder: str, m: int = 2) -> DataFrame:
    """Unordered product pairs found together in at least ``m`` carts."""
    _, lines = carts.valid_carts(spark, folder)
    # A cart listed twice (two valid used pages) is still one cart.
    incidence = lines.where(F.col("product_id").isNotNull()).select(
        F.col("cart_id").alias("basket"), F.col("product_id").alias("item")
    ).distinct()
    counted = pairs.frequent_pairs(incidence, m)
    return counted.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("carts")
    )


def top_cart_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k users owning the most carts."""
    c, _ = carts.valid_carts(spark, folder)
    per = c.where(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.count(F.lit(1)).alias("carts"), F.sum("total").alias("value")
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("carts").desc(), F.col("userId").asc())
    # Each task keeps its first k users; only those are sorted and numbered together.
    top = per.orderBy(F.col("carts").desc(), F.col("userId").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "userId", "carts", "value"
    )


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return users.profiles_with_address(spark, folder)


def cart_value_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cart count and value per country of the cart owner's latest address."""
    c, _ = carts.valid_carts(spark, folder)
    p = _profiles(spark, folder).select(F.col("id").alias("userId"), "country")
    joined = c.join(p, "userId", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("carts"), F.sum("total").alias("value"), F.avg("total").alias("avg_value")
    )


def enrich_cart_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cart lines with the owner id and the owner's latest city, state, country.

    Lines keep their cart's position so the owner is attached per cart
    occurrence even when a cart id appears on two pages.
    """
    rows = carts.valid_used_rows(landed.cart_responses(spark, folder))
    lines = rows.select(
        F.col("id").alias("cart_id"), "userId", F.explode("products").alias("p")
    ).select(
        "cart_id", F.col("p.id").alias("product_id"), *[F.col(f"p.{c}").alias(c) for c in carts.LINE_FIELDS], "userId"
    )
    p = _profiles(spark, folder).select(F.col("id").alias("userId"), "city", "state", "country")
    return lines.join(p, "userId", "left").select(
        "cart_id", "product_id", *carts.LINE_FIELDS, "userId", "city", "state", "country"
    )


def cart_user_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Carts whose owner id matches no user in any parseable user file."""
    c, _ = carts.valid_carts(spark, folder)
    known = users.user_ids_in_parseable_files(landed.user_documents(spark, folder))
    return c.where(F.col("userId").isNotNull()).join(
        known, c.userId == known.id, "left_anti"
    ).select(F.col("id").alias("cart_id"), "userId")


def product_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose title or price differs between lines of valid responses."""
    rows = carts.valid_rows_all(landed.cart_responses(spark, folder))
    lines = rows.select(F.explode("products").alias("p")).select(
        F.col("p.id").alias("product_id"), F.col("p.title").alias("title"), F.col("p.price").alias("price")
    ).where(F.col("product_id").isNotNull())
    per = lines.groupBy("product_id").agg(
        F.array_sort(F.collect_set("title")).alias("titles"), F.array_sort(F.collect_set("price")).alias("prices")
    )
    return per.where((F.size("titles") >= 2) | (F.size("prices") >= 2))


def _line_multiset(products):
    """A cart's lines as a sorted array, so equal multisets compare equal."""
    return F.array_sort(F.transform(products, lambda p: F.struct(*[p[c] for c in ["id"] + carts.LINE_FIELDS])))


def cart_refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cart versions whose header or lines differ from the previous valid fetch."""
    rows = carts.valid_rows_all(landed.cart_responses(spark, folder))
    v = rows.select(
        F.col("id").alias("cart_id"), "response_id", "requested_at", "pos",
        F.struct(*[F.col(c) for c in carts.CART_HEADER[1:]], _line_multiset(F.col("products")).alias("lines")).alias("content"),
        F.col("total"),
    ).where(F.col("cart_id").isNotNull())
    w = Window.partitionBy("cart_id").orderBy("requested_at", "response_id", "pos")
    with_prev = v.select(
        "*",
        F.lag("content").over(w).alias("prev_content"),
        F.lag("response_id").over(w).alias("prev_response_id"),
        F.lag("total").over(w).alias("old_total"),
    )
    changed = with_prev.where(
        F.col("prev_response_id").isNotNull() & ~F.col("content").eqNullSafe(F.col("prev_content"))
    )
    return changed.select(
        "cart_id", "prev_response_id", "response_id", "old_total", F.col("total").alias("new_total")
    )


SILVER_CARTS = T.StructType(
    list(schemas.CARTS.fields)
    + [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("products", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
            T.StructField("price", T.DoubleType()), T.StructField("quantity", T.LongType()),
            T.StructField("total", T.DoubleType()), T.StructField("discountPercentage", T.DoubleType()),
            T.StructField("discountedTotal", T.DoubleType()),
        ]))),
    ]
)


def merge_carts(spark: SparkSession, root: str, responses: DataFrame) -> None:
    """Upsert the carts of valid responses into silver carts keyed by id.

    The winning version of each cart carries its own lines, so silver
    cart_products is derived from the same row and a changed cart's lines
    are replaced as a whole.
    """
    rows = carts.valid_rows_all(responses).where(F.col("id").isNotNull())
    silver.merge(spark, root, "silver_carts", SILVER_CARTS, rows, ["id"], ["requested_at", "response_id", "pos"])


def merged_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver carts with their lines, after merging every valid response of a folder into a new table."""
    root = scratch_dir(spark, "silver")
    merge_carts(spark, root, landed.cart_responses(spark, folder))
    return silver.current(spark, root, "silver_carts", SILVER_CARTS)


def silver_cart_products(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each cart's latest valid version."""
    return carts.cart_products_of(merged_carts(spark, folder))


def merge_carts_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every valid response into silver carts; returns the merged carts."""
    return merged_carts(spark, folder).select(*carts.CART_HEADER, "response_id", "requested_at")


def with_owner_as_of(silver_carts: DataFrame, history: DataFrame) -> DataFrame:
    """Carts with the version of their owner's profile that held when the cart was fetched.

    Versions of a user follow one another without overlap, so a cart finds one
    at most, and profiles that land later start later: they change no earlier
    cart. Owners without a version at that time leave the profile columns NULL.
    """
    owner = history.select(F.col("id").alias("userId"), F.col("version").alias("owner_version"), "valid_from", "valid_to", "email", "city", "state")
    carts_ = silver_carts.select("id", "userId", "requested_at", "total")
    held = (owner["valid_from"] <= carts_["requested_at"]) & (owner["valid_to"].isNull() | (owner["valid_to"] > carts_["requested_at"]))
    return carts_.join(owner, (carts_["userId"] == owner["userId"]) & held, "left").select(
        carts_["id"], carts_["userId"], "requested_at", "total", "owner_version", "email", "city", "state"
    )


def carts_with_owner_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver cart with its owner's email, city and state at the time of the cart."""
    return with_owner_as_of(merged_carts(spark, folder), users.user_profile_history(spark, folder))
