"""Files by path, fetches and database delivery on input that once went wrong. All content is made up for the tests."""

import pytest

from bronzeflow import schemas
from bronzeflow.plans import sales, users
from bronzeflow.sinks import jdbc, store
from bronzeflow.sources import http
from tests.test_lasting_loads import user

HEADER = ",".join(schemas.SALES_FIELDS)
LINE = "1,A,d,2,01-01-2026 10:00,1.5,,UK"


def told(spark, root, kind):
    rows = store.read_table(spark, root, f"{kind}_file_accounts", schemas.FILE_ACCOUNTS).collect()
    return {r.path.rsplit("/", 1)[1]: tuple(r)[1:] for r in rows}


def test_every_user_file_is_accounted_for(spark, tmp_path):
    import json

    folder, root = tmp_path / "in", str(tmp_path / "root")
    folder.mkdir()
    good = json.dumps({"users": [user(1, firstName="Zoé"), user(2)]}, ensure_ascii=False)
    contents = {"a.json": good.encode(), "b.json": good.encode("latin-1"), "c.json": b"", "d.json": b'{"users": []}', "e f.json": b"{"}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    users.load_user_files(spark, str(folder), root)
    assert store.read_table(spark, root, "users", schemas.USERS).count() == 2
    assert store.read_table(spark, root, "user_quarantine", schemas.USER_QUARANTINE).count() == 3
    size = {k: len(v) for k, v in contents.items()}
    assert {k.replace("%20", " "): v for k, v in told(spark, root, "user").items()} == {
        "a.json": (size["a.json"], 2, 0, "loaded"), "b.json": (size["b.json"], 0, 0, "quarantined"), "c.json": (0, 0, 0, "empty"),
        "d.json": (size["d.json"], 0, 0, "loaded"), "e f.json": (1, 0, 0, "quarantined"),
    }


def test_every_sales_file_is_accounted_for(spark, tmp_path):
    folder, root = tmp_path / "in", str(tmp_path / "root")
    folder.mkdir()
    contents = {
        "a.csv": f"{HEADER}\n{LINE}\n{LINE}\n", "b.csv": "", "c.csv": f"InvoiceNo,StockCode\n1,2\n3,4\n", "d.csv": HEADER, "e.csv": f"{HEADER}\n{LINE}\n1,2\n",
        "f.csv": f'{HEADER}\n"{LINE}\n',
    }
    for name, content in contents.items():
        (folder / name).write_text(content)
    sales.load_sales_files(spark, str(folder), root)
    assert store.read_table(spark, root, "online_retail", schemas.ONLINE_RETAIL).count() == 3
    size = {k: len(v) for k, v in contents.items()}
    assert told(spark, root, "sales") == {
        "a.csv": (size["a.csv"], 2, 0, "loaded"), "b.csv": (0, 0, 0, "empty"), "c.csv": (size["c.csv"], 0, 0, "quarantined"),
        "d.csv": (size["d.csv"], 0, 0, "loaded"), "e.csv": (size["e.csv"], 1, 1, "partial"), "f.csv": (size["f.csv"], 0, 1, "partial"),
    }
    whole = store.read_table(spark, root, "sales_file_quarantine", schemas.SALES_FILE_QUARANTINE).where("record_no IS NULL").collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in whole) == ["b.csv", "c.csv"]


def test_malformed_urls_are_recorded(spark):
    rows = http.fetch_pages(spark.createDataFrame([("http://localhost/a page",), ("nowhere",)], "url string"), timeout=2).collect()
    assert len(rows) == 2 and all(r.status_code is None and r.body is None for r in rows)


class Connection:
    """A stand-in for a database connection without tables, which notes the statements it is given."""

    def __init__(self):
        self.statements = []

    def getMetaData(self):
        return self

    def getTables(self, *_):
        return self

    def next(self):
        return False

    def createStatement(self):
        return self

    def executeUpdate(self, statement):
        self.statements.append(statement)


@pytest.mark.parametrize("url, text", [("jdbc:sqlserver://host", "NVARCHAR(MAX)"), ("jdbc:postgresql://host/db", "TEXT"), ("jdbc:derby:memory:db", "CLOB")])
def test_missing_tables_are_created(spark, url, text):
    connection = Connection()
    for name, schema in schemas.BRONZE_TABLES.items():
        jdbc._ensure_table(connection, name, schema, jdbc.text_type(spark, url))
    assert len(connection.statements) == 5
    assert f"title {text}, price DOUBLE PRECISION" in connection.statements[1]


def test_white_space_around_emails_links_users(spark):
    rows = spark.createDataFrame([(1, "\tA@x.org\n", None), (2, "a@x.org", None), (3, "  ", "")], "id long, email string, phone string")
    assert [tuple(r) for r in users.identity_links(rows).collect()] == [(1, "e:a@x.org"), (2, "e:a@x.org")]
