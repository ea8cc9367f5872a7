"""Loads that go on for long: daily batches, compaction, recovery, lasting keys and buckets. All rows are made up for the tests."""

import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest

from bronzeflow import schemas
from bronzeflow.plans import cart_reports, carts, daily, recovery, sales, sales_star, users
from bronzeflow.sinks import compaction, silver, store
from bronzeflow.streaming import cart_stream

T0 = dt.datetime(2026, 1, 1, 8, 0)
DAY = dt.timedelta(1)


def cart(i, user=2, **changes):
    line = {"id": 3, "title": "t", "price": 1.0, "quantity": 1, "total": 1.0, "discountPercentage": 0.0, "discountedTotal": 1.0}
    return {"id": i, "userId": user, "total": 1.0, "discountedTotal": 1.0, "totalProducts": 1, "totalQuantity": 1, "products": [line, line]} | changes


def user(i, **changes):
    address = {"address": "1 Way", "city": "Ulm", "state": "B", "stateCode": "B", "postalCode": "1", "coordinates": {"lat": 1.0, "lng": 2.0}, "country": "D"}
    numbers = {"id": i, "age": 30, "height": 1.5, "weight": 60.0}
    return {f.name: f"{f.name}{i}" for f in schemas.USERS.fields} | numbers | {"address": address} | changes


def responses(spark, rows):
    """(url, time, carts or raw body) as landed responses."""
    bodies = [(u, at, b if isinstance(b, str) else json.dumps({"carts": b})) for u, at, b in rows]
    return spark.createDataFrame([(i, u, at, 200, "application/json", b) for i, (u, at, b) in enumerate(bodies)], schemas.CART_RESPONSES)


def documents(spark, rows):
    contents = [(at, c if isinstance(c, str) else json.dumps({"users": c})) for at, c in rows]
    return spark.createDataFrame([(i, f"{i}.json", at, c) for i, (at, c) in enumerate(contents)], schemas.USER_DOCUMENTS)


def records(spark, rows):
    """(time, stock code, price) as landed sales records."""
    return spark.createDataFrame(
        [(i, "f.csv", i, at, str(i), code, f"about {code}", "2", "01-01-2026 10:00", price, "", "UK") for i, (at, code, price) in enumerate(rows)], schemas.RETAIL_RECORDS,
    )


def bag(df):
    return Counter(map(repr, df.collect()))


def retail(spark, root, **options):
    return store.read_table(spark, root, "online_retail", schemas.ONLINE_RETAIL, **options)


def test_compaction_changes_nothing_for_readers(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    batches = [sales.load_sales(spark, records(spark, [(T0, f"{i}{k}", "1.5") for k in range(3)]), root)["batch_id"] for i in range(4)]
    store.write_batch(sales.good_records(records(spark, [(T0, "never", "1")])), root, "online_retail", "sales-unpublished", schemas.ONLINE_RETAIL)
    before = bag(retail(spark, root, with_batch=True))

    def stop(*_):
        raise RuntimeError("stopped before readers were switched over")

    with monkeypatch.context() as m:
        m.setattr(store, "publish_batches", stop)
        with pytest.raises(RuntimeError):
            compaction.compact_table(spark, root, "online_retail", schemas.ONLINE_RETAIL)
    assert bag(retail(spark, root, with_batch=True)) == before

    assert compaction.compact_table(spark, root, "online_retail", schemas.ONLINE_RETAIL) == 4
    [merged] = [r.batch_id for r in store.published_batches(spark, root, "online_retail").collect()]
    assert len(glob.glob(f"{root}/online_retail/batch_id={merged}/*.parquet")) == 1
    assert bag(retail(spark, root, with_batch=True)) == before and sum(before.values()) == 12
    assert retail(spark, root, batch_ids=batches[:1]).count() == 3
    assert compaction.compact_table(spark, root, "online_retail", schemas.ONLINE_RETAIL) == 0

    again = {"online_retail": (sales.good_records(records(spark, [(T0, "x", "1")])), schemas.ONLINE_RETAIL)}
    assert store.load_source(spark, root, "sales", again, batches[0]) == {"online_retail": 3}
    sales.load_sales(spark, records(spark, [(T0, "later", "1")]), root)
    assert retail(spark, root).count() == 13
    assert compaction.compact_table(spark, root, "online_retail", schemas.ONLINE_RETAIL) == 2
    assert compaction.compact_table(spark, root, "online_retail", schemas.ONLINE_RETAIL, target_bytes=1) == 0
    assert retail(spark, root).count() == 13 and compaction.compact_table(spark, root, "missing", schemas.CARTS) == 0


def test_daily_loads_after_any_stop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily, "DAYS_AT_ONCE", 2)
    pages = [("a", T0, [cart(1)]), ("a", T0 + dt.timedelta(hours=1), [cart(1), cart(2)]), ("a", T0 + DAY, [cart(1, total="x")]), ("b", T0 + 3 * DAY, [])]
    files = [(T0, [user(1), user(2)]), (T0 + DAY, "{"), (T0 + DAY, [user(1)])]
    lines = [(T0 + i * DAY, "c", p) for i, p in ((0, "1"), (0, "1,25"), (2, "2"), (5, "3"), (5, "3"))]
    tables = responses(spark, pages), documents(spark, files), records(spark, lines)
    day = T0.date()
    expected = {
        (day, "carts", 2, 0), (day, "cart_products", 4, 0), (day + DAY, "carts", 0, 1), (day + DAY, "cart_products", 0, 1),
        (day + 3 * DAY, "carts", 0, 0), (day + 3 * DAY, "cart_products", 0, 0),
        (day, "users", 2, 0), (day, "user_address", 2, 0), (day + DAY, "users", 1, 1), (day + DAY, "user_address", 1, 1),
        (day, "online_retail", 1, 1), (day + 2 * DAY, "online_retail", 1, 0), (day + 5 * DAY, "online_retail", 2, 0),
    }
    publish = store.publish_batches
    for stop_at in (0, 1, 3, 5):
        root, calls = str(tmp_path / str(stop_at)), []

        def stop(*args):
            calls.append(args)
            if len(calls) == stop_at:
                raise RuntimeError("stopped while publishing")
            publish(*args)

        with monkeypatch.context() as m:
            m.setattr(store, "publish_batches", stop)
            if stop_at:
                with pytest.raises(RuntimeError):
                    daily.load_days(spark, root, *tables)
            for _ in range(2):
                daily.load_days(spark, root, *tables)
        rows = [tuple(r) for r in daily.daily_log(spark, root).collect()]
        assert len(rows) == len(expected) and set(rows) == expected
        for name, n in {"carts": 2, "cart_products": 4, "users": 3, "user_address": 3, "online_retail": 4}.items():
            assert store.read_table(spark, root, name, schemas.BRONZE_TABLES[name]).count() == n


def test_recovery_sorts_each_element_once(spark, tmp_path):
    root = str(tmp_path)
    broken = cart(5, totalQuantity="4")
    pages = [("a", T0, [cart(1)]), ("b", T0, [cart(2), broken, cart(2), cart(3, products=[{"id": 1}]), 7]), ("c", T0, "{'carts': []}"), ("d", T0, '{"carts": 1}')]
    carts.load_carts(spark, responses(spark, pages), root, strict=False)
    batch = recovery.recover_carts(spark, root)
    got = store.read_table(spark, root, "carts", recovery.RECOVERED_CARTS, [batch]).select("response_id", "id").collect()
    assert sorted(map(tuple, got)) == [(1, 2), (1, 2)]
    assert store.read_table(spark, root, "carts", schemas.CARTS).count() == 3
    assert store.read_table(spark, root, "cart_products", schemas.CART_PRODUCTS).count() == 6
    left = store.read_table(spark, root, "cart_quarantine_elements", recovery.broken_elements_schema("response_id")).collect()
    assert sorted((r.pos, r.problems[0].problem) for r in left) == [(1, "type"), (3, "missing"), (4, "type")]
    assert json.loads(next(r.element for r in left if r.pos == 1)) == broken
    assert {r.response_id for r in store.read_table(spark, root, "cart_quarantine", schemas.CART_QUARANTINE).collect()} == {2, 3}
    assert recovery.recover_carts(spark, root) is None

    users.load_users(spark, documents(spark, [(T0, [user(1), user(2, age="9"), user(3, address={})]), (T0, [user(4)]), (T0, "x")]), root, strict=False)
    batch = recovery.recover_users(spark, root)
    assert [tuple(r) for r in store.read_table(spark, root, "users", recovery.RECOVERED_USERS, [batch]).select("doc_id", "id", "email").collect()] == [(0, 1, "email1")]
    assert store.read_table(spark, root, "user_address", schemas.USER_ADDRESS).count() == 2
    assert recovery.recover_users(spark, root) is None
    assert recovery.recover_users(spark, str(tmp_path / "nothing")) is None


def test_every_element_of_readable_pages_is_accounted_for(spark, sf01, tmp_path):
    root = str(tmp_path)
    landed_ = spark.read.parquet(f"{sf01}/cart_responses.parquet")
    carts.load_carts(spark, landed_, root, strict=False)
    recovery.recover_carts(spark, root)
    used = {}
    for r in sorted(landed_.collect(), key=lambda r: (r.requested_at, r.response_id)):
        used[r.url] = r
    elements = 0
    for r in used.values():
        try:
            elements += len(json.loads(r.body)["carts"]) if r.status_code == 200 else 0
        except (ValueError, KeyError, TypeError):
            pass
    kept = store.read_table(spark, root, "cart_quarantine_elements", recovery.broken_elements_schema("response_id")).count()
    assert kept > 0 and store.read_table(spark, root, "carts", schemas.CARTS).count() + kept == elements


def test_star_keys_last(spark, tmp_path):
    root = str(tmp_path)
    table = records(spark, [(T0, "a", "1"), (T0, "NA", "2"), (T0, "b", "NA")])

    def members(rows):
        return {(f, getattr(r, k)): getattr(r, key) for r in rows for f, k, key in (("p", "StockCode", "product_key"), ("c", "CustomerID", "customer_key"), ("l", "Country", "country_key"), ("d", "InvoiceDate", "date_key"))}

    sales_star.build_star(spark, root, sales.good_records(table))
    first = sales_star.read_star(spark, root).collect()
    assert sorted((r.StockCode or "", r.amount, r.product_name) for r in first) == [("", 4.0, None), ("a", 2.0, "about a"), ("b", None, "about b")]
    more = table.union(table).union(records(spark, [(T0, f"n{i}", "1") for i in range(50)]))
    for _ in range(2):
        sales_star.build_star(spark, root, sales.good_records(more))
        rows = sales_star.read_star(spark, root).collect()
        assert len(rows) == 53 and all(k is not None for r in rows for k in r[-4:])
        assert members(first).items() <= members(rows).items()
        products = {r.StockCode: r.product_key for r in rows}
        assert len(set(products.values())) == len(products) == 53
        first = rows


def test_owner_is_the_one_at_the_time_of_the_cart(spark, tmp_path):
    def joined(files):
        folder = str(tmp_path / str(len(files)))
        documents(spark, files).write.parquet(f"{folder}/user_documents.parquet")
        pages = [("a", T0 + n * DAY, [cart(10 * n + (u or 3), user=u) for u in (1, 2, None)]) for n in range(4)]
        responses(spark, pages).write.parquet(f"{folder}/cart_responses.parquet")
        return {r.id: (r.owner_version, r.email) for r in cart_reports.carts_with_owner_as_of(spark, folder).collect()}

    files = [(T0 + DAY, [user(1)]), (T0 + 2 * DAY, [user(1), user(2)]), (T0 + 3 * DAY, [user(1, email="new")])]
    carts_ = [cart_ for cart_ in range(0, 40) if cart_ % 10 in (1, 2)]
    got = joined(files)
    assert {i: got[i] for i in carts_} == {
        1: (None, None), 2: (None, None), 11: (1, "email1"), 12: (None, None), 21: (1, "email1"), 22: (1, "email2"), 31: (2, "new"), 32: (1, "email2"),
    }
    assert joined([*files, (T0 + 9 * DAY, [user(1, email="newest")])]) == got


def test_merge_writes_only_touched_buckets(spark, tmp_path):
    root, schema = str(tmp_path), silver.T._parse_datatype_string("id bigint, v string, n bigint")
    merge = lambda rows: silver.merge(spark, root, "t", schema, spark.createDataFrame(rows, schema), ["id"], ["n"], buckets=8)
    table = lambda: sorted(tuple(r) for r in silver.current(spark, root, "t", schema).collect())
    files = lambda: set(silver.current(spark, root, "t", schema).inputFiles())
    assert table() == [] and merge([]) == []
    assert merge([(i, "a", 1) for i in range(100)]) == list(range(8))
    before = files()
    assert len(merge([(5, "b", 2)])) == 1
    assert len(before - files()) == 1 and len(files() - before) == 1
    assert table() == sorted([(i, "a", 1) for i in range(100) if i != 5] + [(5, "b", 2)])
    merge([(5, "old", 0), (None, "x", 1)])
    assert (5, "b", 2) in [r for r in map(tuple, silver.current(spark, root, "t", schema).collect())]


def test_cart_stream_reports_each_batch_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    pages = [("a", T0 + i * DAY, [cart(i)] if i % 3 else "{") for i in range(7)]
    table = responses(spark, pages).collect()
    os.makedirs(landing)
    for part in (table[:4], table[4:]):
        for r in part:
            file = f"{tmp_path}/one-{r.response_id}"
            spark.createDataFrame([r], schemas.CART_RESPONSES).coalesce(1).write.parquet(file)
            target = f"{landing}/{r.response_id}.parquet"
            os.replace(glob.glob(f"{file}/*.parquet")[0], target)
            os.utime(target, (1_700_000_000 + r.response_id,) * 2)
        cart_stream.ingest_cart_stream(spark, landing, root, f"{root}/_checkpoint", files_per_batch=2)
    rows = sorted(tuple(r)[1:] for r in cart_stream.cart_batch_report(spark, root).collect())
    assert rows == [(T0, T0 + DAY, 1, 1), (T0 + 2 * DAY, T0 + 3 * DAY, 1, 1), (T0 + 4 * DAY, T0 + 5 * DAY, 2, 0), (T0 + 6 * DAY, T0 + 6 * DAY, 0, 1)]
    assert store.read_table(spark, root, "carts", schemas.CARTS).count() == 4
