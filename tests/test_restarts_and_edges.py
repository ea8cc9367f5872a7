"""Restarts, trailing text, odd CSV fields and other edges. All input is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.functions import jsonspec as J
from bronzeflow.operators.components import connected_components
from bronzeflow.plans import cart_reports, carts, sales, sales_reports, users
from bronzeflow.sinks import store

T0 = dt.datetime(2026, 3, 2, 9, 30)  # a Monday


def sale(i, invoice="A1", code="X", description="d", when="02-03-2026 09:30", quantity="1", customer="7"):
    return (i, "f.csv", i, T0, invoice, code, description, quantity, when, "2.0", customer, "UK")


@pytest.fixture
def landing(spark, tmp_path):
    def land(rows, name="retail_records", schema=schemas.RETAIL_RECORDS):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return land


def test_replayed_batch_keeps_published_rows(spark, tmp_path):
    good = spark.createDataFrame([(1,), (2,)], "n bigint")
    broken = good.select(F.raise_error(F.lit("lost")).cast("bigint").alias("n"))
    root = str(tmp_path)
    assert store.load_source(spark, root, "s", {"t": (good, good.schema)}, "s-1") == {"t": 2}
    assert store.load_source(spark, root, "s", {"t": (broken, good.schema)}, "s-1") == {"t": 2}
    assert sorted(r.n for r in store.read_table(spark, root, "t", good.schema).collect()) == [1, 2]


@pytest.mark.parametrize("text,ok", [
    ('{"a": 1}', True), (' {"a": [1, {"b": 2}]}\n', True), ("{}", True), ('{"carts": []} {"x": 1}', False), ('{"carts": []} junk }', False),
    ('{"a": 1}, {"b": 2}', False), ('{"a": 1}], [{"b": 2}', False), ('{"a": 1}, "k": 2', False), ('{"a": 1}]', False), ('{"a": 1}}', False), ("", False), ('{"a": 1', False),
])
def test_text_after_a_json_object_is_refused(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(J.parse_document(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok == ok


def test_trailing_line_ends_are_no_numbers_or_dates(spark):
    rows = [sale(1), sale(2, quantity="6\n"), sale(3, when="02-03-2026 09:30\n")]
    report = sales.problem_report(sales.classify(spark.createDataFrame(rows, schemas.RETAIL_RECORDS))).collect()
    assert sorted((r.record_id, r.field) for r in report) == [(2, "Quantity"), (3, "InvoiceDate")]


def test_long_chain_is_one_component(spark):
    links = [(i, f"v{i}") for i in range(400)] + [(i + 1, f"v{i}") for i in range(400)] + [(1000, "w"), (1001, None), (1002, None)]
    links = spark.createDataFrame(links, "id bigint, value string")
    rows = connected_components(links.select("id"), links).collect()
    assert {(r.id, r.cluster_id, r.cluster_size) for r in rows} == {(i, 0, 401) for i in range(401)} | {(i, i, 1) for i in (1000, 1001, 1002)}


def test_code_with_only_null_descriptions(spark, landing):
    folder = landing([sale(1, description="NA"), sale(2, code="Y", description="mug")])
    rows = {r.StockCode: (r.variants, r.top_description, r.null_lines) for r in sales_reports.stock_code_descriptions(spark, folder).collect()}
    assert rows == {"X": (0, None, 1), "Y": (1, "mug", 0)}


def test_coverage_without_limit_or_shard(spark, landing):
    body = '{"carts": [], "total": 0, "skip": 0, "limit": 0}'
    full = '{"carts": [], "total": 5, "skip": 0, "limit": 5}'
    rows = [(1, "http://x/carts?limit=0&skip=0&shard=3", T0, 200, "application/json", body), (2, "http://x/carts?limit=5&skip=0", T0, 200, "application/json", full)]
    got = {r.shard and int(r.shard): r.pages_readable for r in carts.cart_page_coverage(spark, landing(rows, "cart_responses", schemas.CART_RESPONSES)).collect()}
    assert got == {3: None, None: 1}


def test_top_users_are_cut_before_they_are_numbered(spark, data_dir):
    plan = cart_reports.top_cart_users(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan


def test_user_files_load_by_path(spark, tmp_path):
    user = '{"id": %d, "firstName": "Zoë", "lastName": "b", "maidenName": "", "age": 3, "gender": "x", "email": "e", "phone": "1", "username": "u", "birthDate": "2000-1-2", "image": "i", "bloodGroup": "A", "height": 1.5, "weight": 2.5, "eyeColor": "blue", "address": {"address": "a", "city": "c", "state": "s", "stateCode": "SC", "postalCode": "1", "coordinates": {"lat": 1.0, "lng": 2.0}, "country": "X"}}'
    for name, content in {"a": '{"users": [%s,\n %s]}' % (user % 1, user % 2), "b": '{"users": [', "c": '{"users": [%s]}' % (user % 1)}.items():
        (tmp_path / f"{name}.json").write_text(content, "utf-8")
    root = str(tmp_path / "store")
    counts = users.load_user_files(spark, [str(tmp_path / f"{n}.json") for n in "cab"], root)["counts"]
    assert counts == {"users": 3, "user_address": 3, "user_quarantine": 1}
    assert {r.firstName for r in store.read_table(spark, root, "users", schemas.USERS).collect()} == {"Zoë"}


def test_sales_files_load_by_path(spark, tmp_path):
    header = ",".join(schemas.SALES_FIELDS)
    files = {
        "good": f"{header}\r\nA1,X,caf\u00e9,2,02-03-2026 09:30,1.5,7.0,UK\r\n", "short": "InvoiceNo,StockCode\n", "blank": "\\n", "header": header,
        "mixed": f"{header}\nA1,X,d,two,02-03-2026 09:30,1.5,7,UK\nA1,X\nA2,Y,d,1,02-03-2026 09:30,1.5,,UK\nA3,\"open,1\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode("latin-1"))
    root = str(tmp_path / "store")
    sales.load_sales_files(spark, [str(tmp_path / f"{n}.csv") for n in files], root)
    assert sorted((r.InvoiceNo, r.Description) for r in store.read_table(spark, root, "online_retail", schemas.ONLINE_RETAIL).collect()) == [("A1", "caf\u00e9"), ("A2", "d")]
    bad = store.read_table(spark, root, "sales_file_quarantine", schemas.SALES_FILE_QUARANTINE).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.record_no or 0) for r in bad) == [("blank.csv", 0), ("mixed.csv", 1), ("mixed.csv", 2), ("mixed.csv", 4), ("short.csv", 0)]
