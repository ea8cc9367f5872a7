"""Recovering the sound elements of quarantined documents.

A page or file goes to the quarantine whole if one of its elements breaks a
rule. Recovery checks each element by itself. Sound ones are appended to the
bronze tables, broken ones are kept with their own problems, and documents that
cannot be read stay as they are. All of this is published in one step, which
also takes the documents out of the quarantine, so nothing is recovered twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import jsonspec as J
from ..operators.nested import explode_rows
from ..session import scratch_dir
from ..sinks import store
from ..sources import landed
from . import carts, users

RECOVERED_CARTS = T.StructType([*schemas.CARTS.fields, T.StructField("response_id", T.LongType())])
RECOVERED_USERS = T.StructType([*schemas.USERS.fields, T.StructField("doc_id", T.LongType())])


def broken_elements_schema(key: str) -> T.StructType:
    """An element that stays in quarantine: its document, its place there, its JSON text and its own problems."""
    fields = [(key, T.LongType()), ("pos", T.IntegerType()), ("element", T.StringType()), ("problems", schemas.PROBLEMS)]
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


def _recover(spark: SparkSession, root: str, source: str, quarantine: str, schema: T.StructType, text: str, array: str, spec: J.Obj, tables) -> str | None:
    """Empty a quarantine of its readable documents; returns the batch id, or None if it holds none."""
    waiting = [r.batch_id for r in store.published_batches(spark, root, quarantine).collect()]
    if not waiting:
        return None
    key = schema.names[0]
    documents = store.read_table(spark, root, quarantine, schema, waiting)
    refused = F.exists("problems", lambda p: p["problem"] == "status")
    parsed = documents.withColumn("elements", F.when(~refused, J.elements(J.member(J.parse_document(F.col(text)), array)))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if parsed.where("elements IS NOT NULL").isEmpty():
            return None
        elements = explode_rows(parsed, "elements", [key], "element", "pos").withColumn(
            "problems", F.array_distinct(J.value_problems(F.col("element"), spec, array)).cast(schemas.PROBLEMS)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        sound = elements.where(F.size("problems") == 0).select(key, J.typed(F.col("element"), spec).alias("row")).select(F.col(key).alias("_document"), "row.*")
        broken = elements.where(F.size("problems") > 0).withColumn("element", F.to_json("element"))
        written = tables(sound) | {
            quarantine: (parsed.where("elements IS NULL").select(*schema.names), schema),
            f"{quarantine}_elements": (broken, broken_elements_schema(key)),
        }
        batch_id = store.new_batch_id(f"recovered-{source}")
        store.load_source(spark, root, source, written, batch_id, replaces={quarantine: waiting})
        elements.unpersist()
        return batch_id
    finally:
        parsed.unpersist()


def recover_carts(spark: SparkSession, root: str) -> str | None:
    """Append the sound carts of quarantined pages, and their lines, to the bronze tables; returns the batch id."""
    def tables(sound: DataFrame) -> dict:
        return {
            "carts": (sound.withColumn("response_id", F.col("_document")), RECOVERED_CARTS),
            "cart_products": (carts.cart_products_of(sound), schemas.CART_PRODUCTS),
        }

    return _recover(spark, root, "carts", "cart_quarantine", schemas.CART_QUARANTINE, "body", "carts", carts.CART_SPEC, tables)


def recover_users(spark: SparkSession, root: str) -> str | None:
    """Append the sound profiles of quarantined files, and their addresses, to the bronze tables; returns the batch id."""
    def tables(sound: DataFrame) -> dict:
        return {
            "users": (sound.withColumn("doc_id", F.col("_document")), RECOVERED_USERS),
            "user_address": (users.user_address_of(sound), schemas.USER_ADDRESS),
        }

    return _recover(spark, root, "users", "user_quarantine", schemas.USER_QUARANTINE, "content", "users", users.USER_SPEC, tables)


def recover_quarantined_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cart pages of a folder, then recover the sound carts of those set aside; returns these."""
    root = scratch_dir(spark, "bronze")
    carts.load_carts(spark, landed.cart_responses(spark, folder), root, strict=False)
    batch_id = recover_carts(spark, root)
    return store.read_table(spark, root, "carts", RECOVERED_CARTS, [batch_id or ""]).select("response_id", *carts.CART_HEADER)


def recover_quarantined_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user files of a folder, then recover the sound profiles of those set aside; returns these."""
    root = scratch_dir(spark, "bronze")
    users.load_users(spark, landed.user_documents(spark, folder), root, strict=False)
    batch_id = recover_users(spark, root)
    return store.read_table(spark, root, "users", RECOVERED_USERS, [batch_id or ""]).select("doc_id", *users.PROFILE_FIELDS)
