"""Fetch pages over HTTP on the executors and land them before parsing.

Each URL is fetched once by the task that holds it, with a timeout. An error
status, a refused connection and a body that is not UTF-8 are recorded, not
raised: the first keeps its body, the others have none, so a load rejects them.
The landed rows have the cart_responses layout, and both bronze tables are
derived from the landed copy, so no page is fetched twice for two tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDED = "url string, requested_at timestamp_ntz, status_code int, content_type string, body string"


def _text(body: bytes) -> str | None:
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    import http.client
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            status = getattr(r, "status", None) or 200
            return status, r.headers.get("Content-Type"), _text(r.read())
    except urllib.error.HTTPError as e:
        return e.code, e.headers.get("Content-Type") if e.headers else None, _text(e.read())
    except (OSError, ValueError, http.client.HTTPException):
        return None, None, None


def fetch_pages(urls: DataFrame, timeout: float = 30.0, parallelism: int | None = None) -> DataFrame:
    """GET every distinct URL of ``urls.url``; one landed row per URL.

    ``parallelism`` spreads the URLs over that many tasks (default: the
    session's default parallelism), so pages are fetched concurrently.
    """
    spark = urls.sparkSession
    n = parallelism or spark.sparkContext.defaultParallelism

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                status, ctype, body = _fetch(url, timeout)
                out.append((url, at, status, ctype, body))
            yield pd.DataFrame(out, columns=["url", "requested_at", "status_code", "content_type", "body"]).astype({"status_code": "Int32"})

    distinct = urls.select("url").distinct().repartition(n, "url")
    return distinct.mapInPandas(fetch, LANDED)


def land_pages(urls: DataFrame, path: str, timeout: float = 30.0) -> DataFrame:
    """Fetch the pages, write them to ``path`` and return the landed table."""
    fetched = fetch_pages(urls, timeout).withColumn("response_id", F.xxhash64("url", "requested_at"))
    fetched.select("response_id", "url", "requested_at", "status_code", "content_type", "body").write.mode(
        "append"
    ).parquet(path)
    return urls.sparkSession.read.parquet(path)
