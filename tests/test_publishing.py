"""Batch publishing: all-or-nothing sources, run order, appends and reads."""

import datetime as dt
import json

import pytest

from bronzeflow import schemas
from bronzeflow.plans import sales
from bronzeflow.sinks import silver, store

T0 = dt.datetime(2026, 1, 1, 8, 0)


def landing(spark, user_content='{"users": []}', unit_price="2.55"):
    body = json.dumps({"carts": [{"id": 1, "userId": 2, "total": 1.0, "discountedTotal": 1.0, "totalProducts": 1,
                                  "totalQuantity": 1, "products": [{"id": 3, "title": "t", "price": 1.0, "quantity": 1,
                                                                    "total": 1.0, "discountPercentage": 0.0,
                                                                    "discountedTotal": 1.0}]}]})
    responses = spark.createDataFrame([(1, "u", T0, 200, "application/json", body)], schemas.CART_RESPONSES)
    docs = spark.createDataFrame([(1, "p.json", T0, user_content)], schemas.USER_DOCUMENTS)
    records = spark.createDataFrame(
        [(1, "f.csv", 1, T0, "1", "A", "d", "2", "01-01-2026 10:00", unit_price, "", "UK")], schemas.RETAIL_RECORDS)
    return responses, docs, records


def test_unpublished_batch_is_invisible(spark, tmp_path):
    root = str(tmp_path)
    _, _, records = landing(spark)
    sales.load_sales(spark, records, root, strict=True)
    good = sales.converted(sales.classify(records))
    store.write_batch(good, root, "online_retail", store.new_batch_id("sales"), schemas.ONLINE_RETAIL)
    assert store.read_table(spark, root, "online_retail", schemas.ONLINE_RETAIL).count() == 1


def test_silver_merge_is_order_free_and_idempotent(spark, tmp_path):
    schema = "id bigint, v string, ts timestamp_ntz, n bigint"
    rows = [(1, "a", T0, 1), (1, "b", T0 + dt.timedelta(1), 2), (2, "c", T0, 3), (2, "d", T0, 4)]
    from pyspark.sql import types as T

    st = T._parse_datatype_string(schema)

    def table(root):
        return sorted(tuple(r) for r in silver.current(spark, root, "t", st).collect())

    one = str(tmp_path / "one")
    silver.merge(spark, one, "t", st, spark.createDataFrame(rows, schema), ["id"], ["ts", "n"])
    two = str(tmp_path / "two")
    for chunk in (rows[3:], rows[:1], rows[1:3], rows):
        silver.merge(spark, two, "t", st, spark.createDataFrame(chunk, schema), ["id"], ["ts", "n"])
    assert table(one) == table(two) == [(1, "b", T0 + dt.timedelta(1), 2), (2, "d", T0, 4)]
