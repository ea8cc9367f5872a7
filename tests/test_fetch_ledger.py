"""Fetches over several runs against an API that the test makes up."""

import datetime as dt

from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.sources import fetch_ledger

T0 = dt.datetime(2026, 1, 1)
#: The answers of each URL, one after another.
ANSWERS = {"a": ["{}", '{"carts": [1]}'], "b": ['{"carts": []}', "never asked for"], "c": ["{", "'"], "d": ['{"carts": []}']}


def test_only_missing_pages_are_requested(spark, tmp_path):
    path, asked = str(tmp_path / "landed"), []

    def api(urls):
        rows = []
        for url in sorted(r.url for r in urls.collect()):
            turn = asked.count(url)
            asked.append(url)
            if turn < len(ANSWERS[url]):
                rows.append((len(asked), url, T0 + dt.timedelta(minutes=len(asked)), 200, None, ANSWERS[url][turn]))
        return spark.createDataFrame(rows, schemas.CART_RESPONSES)

    urls = spark.createDataFrame([(u,) for u in "abca"], "url string")
    assert [fetch_ledger.fetch_missing(urls, path, api) for _ in range(3)] == [3, 2, 0]
    assert asked == ["a", "b", "c", "a", "c", "c"]
    assert fetch_ledger.fetch_missing(urls.union(spark.createDataFrame([("d",)], "url string")), path, api, waves=3) == 1
    assert asked[6:].count("d") == 1 and "a" not in asked[6:] and "b" not in asked[6:]
    rows = {r.url: (r.requests, r.last_status, r.response_id is not None) for r in fetch_ledger.fetch_summary(spark, path).collect()}
    assert rows == {"a": (2, 200, True), "b": (1, 200, True), "c": (2, 200, False), "d": (1, 200, True)}


def test_a_stop_loses_one_wave_at_most(spark, tmp_path):
    path, calls = str(tmp_path / "landed"), []
    urls = spark.range(20).select(F.col("id").cast("string").alias("url"))

    def api(some):
        calls.append(some.count())
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return some.select(
            F.xxhash64("url").alias("response_id"), "url", F.lit(T0).cast("timestamp_ntz").alias("requested_at"), F.lit(200).alias("status_code"),
            F.lit(None).cast("string").alias("content_type"), F.lit('{"carts": []}').alias("body"),
        )

    try:
        fetch_ledger.fetch_missing(urls, path, api, waves=4)
    except RuntimeError:
        pass
    assert fetch_ledger.landed_responses(spark, path).count() == sum(calls[:2]) < 20
    assert fetch_ledger.fetch_missing(urls, path, api) == 20 - sum(calls[:2])
    assert fetch_ledger.fetch_missing(urls, path, api) == 0
