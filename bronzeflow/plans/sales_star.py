"""The gold sales star: dimensions with lasting keys around one fact table.

Each dimension is also its own key table. A run gives keys only to values that
the published dimension does not hold yet, so keys never change. NULL is a
member of its dimension like any other value, and no fact is lost. All tables
of a run are published together and replace those of the run before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import scratch_dir
from ..sinks import store
from . import sales

LONG, TEXT = T.LongType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(*f) for f in fields])


DIMENSIONS = {
    "product": _schema(("product_key", LONG), ("StockCode", TEXT), ("product_name", TEXT)),
    "customer": _schema(("customer_key", LONG), ("CustomerID", LONG)),
    "country": _schema(("country_key", LONG), ("Country", TEXT)),
    "date": _schema(("date_key", LONG), ("day", T.DateType()), ("year", LONG), ("month", LONG), ("weekday", LONG)),
}
KEYS = [schema.names[0] for schema in DIMENSIONS.values()]
FACTS = T.StructType([
    *schemas.ONLINE_RETAIL.fields, T.StructField("amount", T.DoubleType()), *[T.StructField(k, LONG) for k in KEYS],
])


def _attributes(name: str, members: DataFrame, good: DataFrame) -> DataFrame:
    """What a dimension tells about its members, beside their key and value."""
    if name == "product":
        counts = good.where("StockCode IS NOT NULL AND Description IS NOT NULL").groupBy("StockCode", "Description").count()
        names = counts.groupBy("StockCode").agg(F.min(F.struct((-F.col("count")).alias("n"), "Description"))["Description"].alias("product_name"))
        return members.join(names, "StockCode", "left")
    if name == "date":
        return members.select("*", F.year("day").alias("year"), F.month("day").alias("month"), F.weekday("day").alias("weekday"))
    return members


def _values(name: str) -> Column:
    """The value of a fact that its member in a dimension stands for."""
    return F.col("InvoiceDate").cast("date") if name == "date" else F.col(DIMENSIONS[name].names[1])


def build_star(spark: SparkSession, root: str, good: DataFrame) -> str:
    """Publish the star of the converted records ``good``; returns its batch id.

    A fact is a distinct record. Members whose records are gone keep their key.
    One run may build a star at a time.
    """
    batch_id = store.new_batch_id("sales_star")
    counts, replaces = {}, {}
    good = good.select(*sales.FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        facts = good.distinct().withColumn("amount", F.col("Quantity") * F.col("UnitPrice"))
        for name, schema in DIMENSIONS.items():
            table, (key, value) = f"dim_{name}", schema.names[:2]
            replaces[table] = [r.batch_id for r in store.published_batches(spark, root, table).collect()]
            known = store.read_table(spark, root, table, schema).select(key, value)
            found = good.select(_values(name).alias(value)).distinct()
            new = found.join(known.select(F.col(value).alias("_known"), F.lit(True).alias("_held")), F.col(value).eqNullSafe(F.col("_known")), "left").where("_held IS NULL")
            last = known.agg(F.max(key)).first()[0] or 0
            # Unique in all tasks, but not gapless. Facts take their keys from what has been written.
            members = known.union(new.select((F.monotonically_increasing_id() + last + 1).alias(key), value))
            counts[table] = store.write_batch(_attributes(name, members, good), root, table, batch_id, schema)
            written = store.scan_batches(spark, root, table, schema).where(F.col(store.BATCH_COLUMN) == batch_id)
            facts = facts.join(written.select(key, F.col(value).alias("_value")), _values(name).eqNullSafe(F.col("_value"))).drop("_value")
        replaces["fact_sales"] = [r.batch_id for r in store.published_batches(spark, root, "fact_sales").collect()]
        counts["fact_sales"] = store.write_batch(facts, root, "fact_sales", batch_id, FACTS)
    finally:
        good.unpersist()
    store.publish_batch(spark, root, "sales_star", batch_id, counts, replaces)
    return batch_id


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with its keys and the name of its product."""
    names = store.read_table(spark, root, "dim_product", DIMENSIONS["product"]).select("product_key", "product_name")
    return store.read_table(spark, root, "fact_sales", FACTS).join(names, "product_key").select(*sales.FIELDS, "amount", "product_name", *KEYS)


def build_sales_star(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the star from the good sales records of a folder; returns its facts."""
    root = root or scratch_dir(spark, "gold")
    build_star(spark, root, sales.good_sales(spark, folder))
    return read_star(spark, root)
