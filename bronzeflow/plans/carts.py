"""Cart API pages: strict bronze load, quarantine, validation and silver merge.

A landed response is *used* when it is the latest for its URL (greatest
``requested_at``, then greatest ``response_id``).  A response is *valid* when
it breaks none of the rules of the strict load: status 200, a body that is one
strict JSON object, and the declared cart shape with every key present and
every value of its JSON type.  Explicit nulls in scalar fields are allowed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import jsonspec as J
from ..operators.latest import mark_latest
from ..operators.nested import explode_rows
from ..session import scratch_dir
from ..sinks import store
from ..sources import landed

PRODUCT_SPEC = J.Obj((
    ("id", "bigint"),
    ("title", "string"),
    ("price", "double"),
    ("quantity", "bigint"),
    ("total", "double"),
    ("discountPercentage", "double"),
    ("discountedTotal", "double"),
))

CART_SPEC = J.Obj((
    ("id", "bigint"),
    ("userId", "bigint"),
    ("total", "double"),
    ("discountedTotal", "double"),
    ("totalProducts", "bigint"),
    ("totalQuantity", "bigint"),
    ("products", J.Arr(PRODUCT_SPEC)),
))

CART_PAGE_SPEC = J.Obj((("carts", J.Arr(CART_SPEC)),))

CART_HEADER = ["id", "userId", "total", "discountedTotal", "totalProducts", "totalQuantity"]
LINE_FIELDS = ["title", "price", "quantity", "total", "discountPercentage", "discountedTotal"]


def judge_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body) and ``problems`` to landed responses."""
    doc = J.parse_document(F.col("body"))
    problems = F.when(
        F.col("status_code") != 200,
        F.array(F.struct(F.lit("status").alias("problem"), F.lit(None).cast("string").alias("field"))),
    ).otherwise(J.document_problems(F.col("doc"), CART_PAGE_SPEC))
    return responses.withColumn("doc", doc).withColumn("problems", problems.cast(schemas.PROBLEMS))


def check_responses(responses: DataFrame, key: str = "url") -> DataFrame:
    """Add ``doc``, ``problems`` and ``used``, which marks the latest response of each ``key``."""
    return mark_latest(judge_responses(responses), key, ["requested_at", "response_id"], "response_id")


def problem_report(checked: DataFrame) -> DataFrame:
    """One row per (response, problem, field) over all checked responses."""
    return explode_rows(checked, "problems", ["response_id", "url", "used"], "p").select(
        "response_id", "url", "used", "p.problem", "p.field"
    )


def require_valid(checked: DataFrame) -> DataFrame:
    """The used rows, failing the job on the first used row with a problem.

    The check is folded into the parsed document that the cart rows are
    exploded from, so it runs under every action that produces rows, cannot
    be pruned as an unused column, and cannot be moved by the optimizer to
    rows that are not used (a filter naming the join-derived ``used`` flag
    could be rewritten onto the raw responses through the join equality).
    """
    message = F.concat(
        F.lit("invalid cart response "), F.col("response_id").cast("string"), F.lit(": "),
        F.to_json(F.col("problems")),
    )
    checked_doc = F.when(F.size("problems") == 0, F.col("doc")).otherwise(F.raise_error(message))
    return checked.where("used").withColumn("doc", checked_doc)


def cart_rows(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per cart element of valid responses, typed, with its position.

    Columns: ``response_id, requested_at, pos``, those to ``keep`` and the cart
    struct fields, ``products`` kept as an array of typed structs.
    """
    carts = J.typed(F.col("doc"), J.Arr(CART_SPEC), "$.carts")
    own = ["response_id", "requested_at", *(keep or [])]
    return explode_rows(valid.withColumn("_carts", carts), "_carts", own, "cart", "pos").select(*own, "pos", "cart.*")


def carts_of(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The bronze carts columns: header fields copied, never recomputed."""
    return rows.select(*CART_HEADER, *(keep or []))


def cart_products_of(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The bronze cart_products columns: one row per product element."""
    return explode_rows(rows.withColumnRenamed("id", "cart_id"), "products", ["cart_id", *(keep or [])], "p").select(
        "cart_id", F.col("p.id").alias("product_id"), *[F.col(f"p.{c}").alias(c) for c in LINE_FIELDS], *(keep or [])
    )


def sorted_pages(pages: DataFrame, keep: list[str] | None = None) -> dict:
    """The bronze tables of checked pages: valid ones unnested, the others in ``cart_quarantine`` with their problems."""
    rows = cart_rows(pages.where(F.size("problems") == 0), keep)
    bad = pages.where(F.size("problems") > 0).select("response_id", "url", "body", "problems", *(keep or []))
    return {
        "carts": (carts_of(rows, keep), schemas.CARTS),
        "cart_products": (cart_products_of(rows, keep), schemas.CART_PRODUCTS),
        "cart_quarantine": (bad, schemas.CART_QUARANTINE),
    }


def load_carts(spark: SparkSession, responses: DataFrame, root: str, strict: bool = True, before_write=None) -> dict:
    """Load carts and cart_products from the used responses as one batch.

    ``strict`` fails the source on any invalid used response; otherwise the
    invalid used responses go, with their problems, to ``cart_quarantine``,
    published in the same batch.  Returns the batch id and row counts.
    """
    checked = check_responses(responses)
    # One parse feeds all tables.
    pages = (require_valid(checked) if strict else checked.where("used")).persist(StorageLevel.MEMORY_AND_DISK)
    tables = sorted_pages(pages)
    if strict:
        del tables["cart_quarantine"]
    batch_id = store.new_batch_id("carts")
    try:
        counts = store.load_source(spark, root, "carts", tables, batch_id, before_write)
    finally:
        pages.unpersist()
    return {"batch_id": batch_id, "counts": counts}


def valid_used_rows(responses: DataFrame) -> DataFrame:
    """Cart rows of valid used responses, as the quarantine load takes them."""
    checked = check_responses(responses)
    return cart_rows(checked.where(F.col("used") & (F.size("problems") == 0)))


def valid_rows_all(responses: DataFrame) -> DataFrame:
    """Cart rows of every valid response, used or not."""
    return cart_rows(check_responses(responses).where(F.size("problems") == 0))


# Jobs over the landing folder -------------------------------------------------


def _load(spark: SparkSession, folder: str, strict: bool) -> tuple[str, dict]:
    root = scratch_dir(spark, "bronze")
    result = load_carts(spark, landed.cart_responses(spark, folder), root, strict=strict)
    return root, result


def ingest_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of carts with cart_products; returns the published carts."""
    root, result = _load(spark, folder, strict=True)
    return store.read_table(spark, root, "carts", schemas.CARTS, [result["batch_id"]])


def unnest_cart_products(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of carts with cart_products; returns the published lines."""
    root, result = _load(spark, folder, strict=True)
    return store.read_table(spark, root, "cart_products", schemas.CART_PRODUCTS, [result["batch_id"]])


def ingest_carts_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid used pages, quarantine invalid ones; returns the carts."""
    root, result = _load(spark, folder, strict=False)
    return store.read_table(spark, root, "carts", schemas.CARTS, [result["batch_id"]])


def validate_cart_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of the strict cart load that each landed response breaks."""
    return problem_report(check_responses(landed.cart_responses(spark, folder)))


def latest_cart_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: latest response, latest usable response, and attempt count."""
    r = landed.cart_responses(spark, folder)
    doc = J.parse_document(F.col("body"))
    usable = (F.col("status_code") == 200) & J.elements(J.member(doc, "carts")).isNotNull()
    return (
        r.withColumn("usable", F.coalesce(usable, F.lit(False)))
        .groupBy("url")
        .agg(
            F.max(F.struct("requested_at", "response_id", "status_code")).alias("latest"),
            F.max(F.when(F.col("usable"), F.struct("requested_at", "response_id"))).alias("ok"),
            F.count(F.lit(1)).alias("attempts"),
        )
        .select(
            "url",
            F.col("latest.response_id").alias("latest_id"),
            F.col("latest.status_code").alias("latest_status"),
            F.col("ok.response_id").alias("ok_id"),
            F.col("ok.requested_at").alias("ok_at"),
            "attempts",
        )
    )


def valid_carts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(carts, cart_products) as the quarantine load produces them, lazily."""
    rows = valid_used_rows(landed.cart_responses(spark, folder))
    return carts_of(rows), cart_products_of(rows)


def cart_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Carts whose copied header totals or counts disagree with their lines.

    Line sums are folded over each cart's own products array, so no shuffle
    is needed.
    """
    rows = valid_used_rows(landed.cart_responses(spark, folder))

    def fold(field: str, zero_type: str):
        zero = F.lit(0).cast(zero_type)
        return F.aggregate("products", zero, lambda acc, p: acc + F.coalesce(p[field], zero))

    sums = rows.select(
        F.col("id").alias("cart_id"),
        "total",
        fold("total", "double").alias("lines_total"),
        "discountedTotal",
        fold("discountedTotal", "double").alias("lines_discounted_total"),
        "totalProducts",
        F.size("products").cast("bigint").alias("lines"),
        "totalQuantity",
        fold("quantity", "bigint").alias("lines_quantity"),
    )
    differs = (
        (F.abs(F.col("total") - F.col("lines_total")) > 0.005)
        | (F.abs(F.col("discountedTotal") - F.col("lines_discounted_total")) > 0.005)
        | (F.col("totalProducts") != F.col("lines"))
        | (F.col("totalQuantity") != F.col("lines_quantity"))
    )
    return sums.where(F.coalesce(differs, F.lit(False)))


def _of_shard(df: DataFrame) -> DataFrame:
    """``df`` with its shard renamed for a join in which URLs without one form a shard too."""
    return df.withColumnRenamed("shard", "_shard")


def cart_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed shard, whether the used readable pages cover the declared carts."""
    def qparam(name: str):
        return F.regexp_extract("url", rf"[?&]{name}=([0-9]+)", 1).try_cast("bigint")

    r = check_responses(landed.cart_responses(spark, folder)).where("used")
    readable = (F.col("status_code") == 200) & J.elements(J.member(F.col("doc"), "carts")).isNotNull()
    pages = r.select(
        qparam("shard").alias("shard"),
        qparam("skip").alias("skip"),
        qparam("limit").alias("limit"),
        F.coalesce(readable, F.lit(False)).alias("readable"),
        F.when(readable, F.try_variant_get("doc", "$.total", "bigint")).alias("envelope_total"),
        F.when(readable, F.try_variant_get("doc", "$.carts", "array<struct<id:bigint>>")).alias("ids"),
    )
    per_shard = pages.groupBy("shard").agg(
        F.max(F.when(F.col("readable"), F.col("envelope_total"))).alias("declared_total"),
        F.max(F.when(F.col("readable"), F.col("limit"))).alias("page_limit"),
    )
    in_range = (
        pages.where("readable")
        .join(_of_shard(per_shard), F.col("shard").eqNullSafe(F.col("_shard")))
        .drop("_shard")
        .where(
            (F.when(F.col("page_limit") > 0, F.col("skip") % F.col("page_limit")) == 0)
            & (F.col("skip") >= 0)
            & (F.col("skip") < F.col("declared_total"))
        )
        .groupBy("shard")
        .agg(F.countDistinct("skip").alias("pages_readable"))
    )
    seen = (
        pages.where("readable")
        .select("shard", F.explode("ids.id").alias("cart_id"))
        .where(F.col("cart_id").isNotNull())
        .groupBy("shard")
        .agg(F.countDistinct("cart_id").alias("carts_seen"))
    )
    expected = F.when(
        F.col("declared_total").isNotNull() & (F.col("page_limit") > 0),
        F.greatest(F.lit(0), F.ceil(F.col("declared_total") / F.col("page_limit"))).cast("bigint"),
    )
    return (
        per_shard.join(_of_shard(in_range), F.col("shard").eqNullSafe(F.col("_shard")), "left").drop("_shard")
        .join(_of_shard(seen), F.col("shard").eqNullSafe(F.col("_shard")), "left")
        .select(
            "shard",
            "declared_total",
            expected.alias("pages_expected"),
            F.when(expected.isNotNull(), F.coalesce("pages_readable", F.lit(0))).cast("bigint").alias("pages_readable"),
            (expected - F.coalesce("pages_readable", F.lit(0))).cast("bigint").alias("pages_missing"),
            F.coalesce("carts_seen", F.lit(0)).cast("bigint").alias("carts_seen"),
        )
    )
