"""Strict cart and user JSON rules, on small made-up documents."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.functions import jsonspec as J
from bronzeflow.plans import carts, users
from bronzeflow.sinks import store
from bronzeflow.streaming.cart_stream import user_upsert_stream

T0 = dt.datetime(2026, 1, 1, 8, 0)


def product(**over):
    p = {"id": 7, "title": "Crème brûlée torch", "price": 42.54, "quantity": 2, "total": 85.08,
         "discountPercentage": 3.46, "discountedTotal": 82.14, "thumbnail": "x"}
    p.update(over)
    return p


DEFAULT = object()


def cart(cid=1, products=DEFAULT, **over):
    c = {"id": cid, "userId": 5, "total": 85.08, "discountedTotal": 82.14, "totalProducts": 1, "totalQuantity": 2,
         "products": [product()] if products is DEFAULT else products}
    c.update(over)
    return c


def page(*cs, **extra):
    d = {"carts": list(cs), "total": len(cs), "skip": 0, "limit": 30}
    d.update(extra)
    return json.dumps(d)


def responses(spark, bodies, statuses=None, urls=None):
    rows = []
    for i, b in enumerate(bodies):
        rows.append((i + 1, (urls or [f"u{i}" for i in range(len(bodies))])[i], T0 + dt.timedelta(minutes=i),
                     (statuses or [200] * len(bodies))[i], "application/json", b))
    return spark.createDataFrame(rows, schemas.CART_RESPONSES)


def problems(spark, body, status=200):
    rep = carts.problem_report(carts.check_responses(responses(spark, [body], [status])))
    return sorted((r.problem, r.field) for r in rep.collect())


def test_valid_page_has_no_problem(spark):
    assert problems(spark, page(cart())) == []


@pytest.mark.parametrize("body", ["", "{'carts': []}", '{"carts": [', "<html>oops</html>", "null", "[1, 2]"])
def test_body_that_is_not_one_strict_object(spark, body):
    assert problems(spark, body) == [("json", None)]


def test_status_is_reported_alone(spark):
    assert problems(spark, "<html>busy</html>", status=503) == [("status", None)]


def test_missing_null_and_type_problems(spark):
    body = page(
        cart(1, total=None),  # explicit null scalar: fine
        {k: v for k, v in cart(2).items() if k != "total"},
        cart(3, products=None),
        cart(4, products=[product(quantity="2")]),
        cart(5, products=[product(quantity=1.5), {k: v for k, v in product().items() if k != "price"}]),
        None,
    )
    assert problems(spark, body) == [
        ("missing", "carts.products.price"),
        ("missing", "carts.total"),
        ("null", "carts"),
        ("null", "carts.products"),
        ("type", "carts.products.quantity"),
    ]


def test_null_and_missing_envelope(spark):
    assert problems(spark, json.dumps({"carts": None})) == [("null", "carts")]
    assert problems(spark, json.dumps({"items": []})) == [("missing", "carts")]
    assert problems(spark, json.dumps({"carts": {"id": 1}})) == [("type", "carts")]


def test_keys_match_case_sensitively(spark):
    c = cart(1)
    c["UserId"] = c.pop("userId")
    assert problems(spark, page(c)) == [("missing", "carts.userId")]


def test_load_copies_headers_and_keeps_empty_carts(spark, tmp_path):
    body = page(cart(1, total=None), cart(2, products=[]), cart(3, total=999.0, products=[product(), product()]))
    result = carts.load_carts(spark, responses(spark, [body]), str(tmp_path), strict=True)
    got = store.read_table(spark, str(tmp_path), "carts", schemas.CARTS).orderBy("id").collect()
    assert [(r.id, r.total) for r in got] == [(1, None), (2, 85.08), (3, 999.0)]
    lines = store.read_table(spark, str(tmp_path), "cart_products", schemas.CART_PRODUCTS)
    assert sorted(r.cart_id for r in lines.collect()) == [1, 3, 3]
    assert lines.where("title = 'Crème brûlée torch'").count() == 3
    assert result["counts"] == {"carts": 3, "cart_products": 3}


def test_only_the_latest_response_per_url_is_used(spark, tmp_path):
    bad_then_good = responses(spark, ["<html>500</html>", page(cart(1))], statuses=[500, 200], urls=["u", "u"])
    carts.load_carts(spark, bad_then_good, str(tmp_path), strict=True)
    assert store.read_table(spark, str(tmp_path), "carts", schemas.CARTS).count() == 1


def test_strict_load_publishes_nothing_on_an_invalid_page(spark, tmp_path):
    bodies = [page(cart(1)), page(cart(2, products=[product(quantity="4")]))]
    with pytest.raises(store.SourceFailed) as info:
        carts.load_carts(spark, responses(spark, bodies), str(tmp_path), strict=True)
    assert "carts.products.quantity" in str(info.value)
    assert store.read_table(spark, str(tmp_path), "carts", schemas.CARTS).count() == 0
    assert store.read_table(spark, str(tmp_path), "cart_products", schemas.CART_PRODUCTS).count() == 0


def test_quarantine_load_sets_invalid_pages_aside(spark, tmp_path):
    bodies = [page(cart(1)), page(cart(2, products=[product(quantity="4")])), "{'bad': 1}"]
    carts.load_carts(spark, responses(spark, bodies), str(tmp_path), strict=False)
    assert [r.id for r in store.read_table(spark, str(tmp_path), "carts", schemas.CARTS).collect()] == [1]
    q = store.read_table(spark, str(tmp_path), "cart_quarantine", schemas.CART_QUARANTINE).orderBy("response_id").collect()
    assert [r.response_id for r in q] == [2, 3]
    assert [(p.problem, p.field) for p in q[0].problems] == [("type", "carts.products.quantity")]


def user(uid=1, **over):
    u = {"id": uid, "firstName": "  Zoë ", "lastName": "Ōta", "maidenName": "", "age": 30, "gender": "female",
         "email": "A@EXAMPLE.COM", "phone": "+1 555-1000", "username": "u1", "birthDate": "1990-1-2",
         "image": "x.png", "bloodGroup": "O-", "height": 170.5, "weight": 60, "eyeColor": "Brown",
         "address": {"address": "1 Main", "city": "C", "state": "S", "stateCode": "SC", "postalCode": "01234",
                     "coordinates": {"lat": 1.5, "lng": -2.25}, "country": "X"},
         # An extra key the load must drop; the value is made up for the test.
         "password": "made-up-for-test"}
    u.update(over)
    return u


def docs(spark, contents):
    rows = [(i + 1, f"p{i}.json", T0 + dt.timedelta(days=i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.USER_DOCUMENTS)


def user_problems(spark, content):
    rep = users.problem_report(users.check_documents(docs(spark, [content])))
    return sorted((r.problem, r.field) for r in rep.collect())


def test_user_rules(spark):
    assert user_problems(spark, json.dumps({"users": [user()]}, indent=2)) == []
    no_lat = user()
    del no_lat["address"]["coordinates"]["lat"]
    assert user_problems(spark, json.dumps({"users": [user(age="30"), user(address=None), no_lat]})) == [
        ("missing", "users.address.coordinates.lat"), ("null", "users.address"), ("type", "users.age"),
    ]
    assert user_problems(spark, "{'users': []}") == [("json", None)]


def test_user_load_keeps_text_verbatim(spark, tmp_path):
    users.load_users(spark, docs(spark, [json.dumps({"users": [user(), user(2, maidenName="NA")]})]), str(tmp_path))
    u = store.read_table(spark, str(tmp_path), "users", schemas.USERS).orderBy("id").collect()
    assert (u[0].firstName, u[0].maidenName, u[0].email, u[0].weight) == ("  Zoë ", "", "A@EXAMPLE.COM", 60.0)
    assert u[1].maidenName == "NA"
    a = store.read_table(spark, str(tmp_path), "user_address", schemas.USER_ADDRESS).collect()[0]
    assert (a.postalCode, a.latitude, a.longitude) == ("01234", 1.5, -2.25)


def test_latest_profile_wins_and_repeats_in_a_file_keep_the_last(spark):
    contents = [json.dumps({"users": [user(1, email="old"), user(1, email="newer-in-file")]}),
                json.dumps({"users": [user(1, email="latest")]})]
    rows = users.valid_rows(docs(spark, contents))
    got = users.latest_profiles(rows).collect()
    assert [r.email for r in got] == ["latest"]
    only_first = users.latest_profiles(users.valid_rows(docs(spark, contents[:1]))).collect()
    assert [r.email for r in only_first] == ["newer-in-file"]


def test_identity_clusters_follow_chains(spark):
    from bronzeflow.operators.components import connected_components

    rows = spark.createDataFrame(
        [(1, " A@x.com", "111"), (2, "a@x.com", None), (3, "b@x.com", "1-1-1"), (4, "", "abc"), (5, None, "222"),
         (6, "c@x.com", "2 2 2")],
        "id bigint, email string, phone string",
    )
    got = connected_components(rows.select("id"), users.identity_links(rows)).orderBy("id").collect()
    assert [(r.id, r.cluster_id, r.cluster_size) for r in got] == [
        (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 2), (6, 5, 2)]


def test_variant_values_are_not_rounded(spark):
    body = page(cart(1, total=0.1 + 0.2, products=[product(price=1e-7, total=12345678.123456789)]))
    r = carts.cart_rows(carts.check_responses(responses(spark, [body]))).select(
        "total", F.col("products")[0]["price"].alias("p"), F.col("products")[0]["total"].alias("t")).first()
    assert (r.total, r.p, r.t) == (0.1 + 0.2, 1e-7, 12345678.123456789)


def test_each_value_is_looked_up_once():
    # A field that is named again for each of its checks is also computed again.
    lookups = str(J.document_problems(F.col("doc"), carts.CART_PAGE_SPEC)._jc).count("variant_get(")
    keys = 1 + len(carts.CART_SPEC.fields) + len(carts.PRODUCT_SPEC.fields)
    objects, arrays = 3, 2
    assert lookups <= keys + objects + arrays


def test_only_invalid_documents_are_looked_at_key_by_key(spark, monkeypatch):
    monkeypatch.setattr(J, "object_problems", lambda *_: F.raise_error(F.lit("looked at")).cast(J.PROBLEM_TYPE))
    assert problems(spark, page(cart(1, total=None), cart(2, products=[]), cart(3, price="extra key"))) == []
    with pytest.raises(Exception, match="looked at"):
        problems(spark, page(cart(1, total="85.08")))


@pytest.mark.parametrize("rest", [" x", ", 1", "]", "}", ', "k": 1', "{}", "] ,[1"])
def test_text_after_the_document_is_not_json(spark, rest):
    assert problems(spark, page(cart()) + rest) == [("json", None)]


def test_user_stream_parses_files_once(spark, tmp_path, monkeypatch):
    # Made-up files: user 1 twice, the later file wins; one file is broken.
    def content(name):
        address = {k: "a" for k, _ in users.ADDRESS_SPEC.fields} | {"coordinates": {"lat": 1.5, "lng": 2}}
        kinds = {"bigint": 1, "double": 1.5, "string": name}
        return json.dumps({"users": [{k: address if k == "address" else kinds[v] for k, v in users.USER_SPEC.fields}]})

    rows = [(i, f"f{i}", T0 + dt.timedelta(days=i), text) for i, text in enumerate([content("old"), content("new"), '{"users": [{}]}'])]
    docs = spark.createDataFrame(rows, "doc_id long, path string, modified_at timestamp_ntz, content string")
    docs.select(*[F.col(f.name).cast(f.dataType) for f in schemas.USER_DOCUMENTS.fields]).coalesce(1).write.parquet(str(tmp_path / "landing"))
    parsed, check = [], users.check_documents
    monkeypatch.setattr(users, "check_documents", lambda files: parsed.append(1) or check(files))
    root = str(tmp_path / "out")
    user_upsert_stream(spark, str(tmp_path / "landing"), root, f"{root}/_checkpoint")
    assert len(parsed) == 1
    assert [(r.id, r.firstName, r.doc_id) for r in users.silver_users(spark, root).collect()] == [(1, "new", 1)]
    assert [r.doc_id for r in store.read_table(spark, root, "user_quarantine", schemas.USER_QUARANTINE).collect()] == [2]
