"""Declared schemas of the landed inputs and of the five bronze tables.

Column names and order of the bronze tables are fixed by the loaders they
replace; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

CARTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("discountedTotal", T.DoubleType()),
    T.StructField("totalProducts", T.LongType()),
    T.StructField("totalQuantity", T.LongType()),
])

CART_PRODUCTS = T.StructType([
    T.StructField("cart_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("discountPercentage", T.DoubleType()),
    T.StructField("discountedTotal", T.DoubleType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("maidenName", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("birthDate", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("bloodGroup", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("eyeColor", T.StringType()),
])

USER_ADDRESS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("stateCode", T.StringType()),
    T.StructField("postalCode", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

ONLINE_RETAIL = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])

BRONZE_TABLES = {
    "carts": CARTS,
    "cart_products": CART_PRODUCTS,
    "users": USERS,
    "user_address": USER_ADDRESS,
    "online_retail": ONLINE_RETAIL,
}

# The eight CSV columns of an online-retail export, in their expected order.
SALES_FIELDS = [f.name for f in ONLINE_RETAIL.fields]

CART_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

USER_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

RETAIL_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in SALES_FIELDS]
)

RETAIL_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])


def ddl(schema: T.StructType) -> str:
    """A schema as a DDL string, for from_json and variant casts."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

PROBLEMS = T.ArrayType(T.StructType([
    T.StructField("problem", T.StringType()),
    T.StructField("field", T.StringType()),
]))

CART_QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("problems", PROBLEMS),
])

SALES_QUARANTINE = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
    ]
    + [T.StructField(name, T.StringType()) for name in SALES_FIELDS]
    + [T.StructField("failing_fields", T.ArrayType(T.StringType()))]
)

USER_QUARANTINE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("problems", PROBLEMS),
])

ALL_TABLES = dict(BRONZE_TABLES)
ALL_TABLES.update({
    "cart_quarantine": CART_QUARANTINE,
    "sales_quarantine": SALES_QUARANTINE,
    "user_quarantine": USER_QUARANTINE,
})

SALES_FILE_QUARANTINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("reason", T.StringType()),
])

#: What became of each file of a load by path.
FILE_ACCOUNTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("bad_records", T.LongType()),
    T.StructField("status", T.StringType()),
])
