"""Jobs without exact SQL, checked against brute force or their stated laws."""

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest

from bronzeflow.plans import  sales, sales_reports

from .compare import duck_for


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def good_rows(spark, folder):
    return sales.good_sales(spark, folder).collect()


def purchase_baskets(rows):
    b = defaultdict(set)
    for r in rows:
        if not r.InvoiceNo.startswith("C"):
            b[r.InvoiceNo]
            if r.StockCode is not None:
                b[r.InvoiceNo].add(r.StockCode)
    return b


def test_approximate_counts_and_quantiles_within_bounds(spark, folder, good_rows):
    exact = defaultdict(set)
    for r in good_rows:
        if r.InvoiceDate is not None:
            key = (r.Country, r.InvoiceDate.date().replace(day=1))
            exact[key]
            if r.CustomerID is not None:
                exact[key].add(r.CustomerID)
    for r in sales_reports.approx_distinct_customers(spark, folder).collect():
        true = len(exact[(r.Country, r.month)])
        assert abs(r.customers - true) <= (2 if true < 40 else 0.05 * true)
    prices = defaultdict(list)
    for r in good_rows:
        if r.UnitPrice is not None and r.StockCode is not None:
            prices[r.StockCode].append(r.UnitPrice)
    for r in sales_reports.approx_price_quantiles(spark, folder).collect():
        v = sorted(prices[r.StockCode])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            tol = max(1, 0.01 * len(v))
            assert ranks and min(abs(k - q * len(v)) for k in ranks) <= tol + 1


def test_heavy_hitters_and_sample(spark, folder, good_rows):
    n = len(good_rows)
    counts = Counter(r.StockCode for r in good_rows if r.StockCode is not None)
    got = {r.StockCode: r.lines for r in sales_reports.heavy_hitter_stock_codes(spark, folder).collect()}
    assert {c for c, k in counts.items() if k >= 0.001 * n} <= set(got)
    assert all(counts[c] >= 0.0005 * n and abs(got[c] - counts[c]) <= 0.0005 * n for c in got)
    s1 = sorted(r.record_id for r in sales_reports.sample_sales_records(spark, folder).collect())
    s2 = sorted(r.record_id for r in sales_reports.sample_sales_records(spark, folder).collect())
    assert s1 == s2 and len(set(s1)) == len(s1)
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(s1) - 0.01 * n) <= 4 * sd


def test_duck_sees_the_same_good_rows(folder, good_rows):
    from bronzeflow.plans import sql

    n = duck_for(folder).execute(sql.load("ingest_sales_quarantine")).fetchall()
    assert len(n) == len(good_rows)
