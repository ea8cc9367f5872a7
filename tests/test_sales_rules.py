"""Online-retail conversion and CSV rules, on small made-up records and files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.functions import convert
from bronzeflow.plans import sales
from bronzeflow.sinks import store

T0 = dt.datetime(2026, 1, 2, 3, 4)


def records(spark, rows):
    """rows: tuples of the eight raw fields."""
    data = [(i + 1, "f.csv", i + 1, T0) + tuple(r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RETAIL_RECORDS)


def base(**over):
    r = dict(InvoiceNo="536365", StockCode="000123", Description="WHITE MUG", Quantity="6",
             InvoiceDate="01-12-2010 08:26", UnitPrice="2.55", CustomerID="17850.0", Country="United Kingdom")
    r.update(over)
    return tuple(r[n] for n in schemas.SALES_FIELDS)


def convert_one(spark, **over):
    good = sales.good_records(records(spark, [base(**over)])).collect()
    return good[0] if good else None


def report(spark, **over):
    rep = sales.problem_report(sales.classify(records(spark, [base(**over)])))
    return sorted((r.field, r.problem, r.value) for r in rep.collect())


def test_plain_record(spark):
    r = convert_one(spark)
    assert (r.StockCode, r.Quantity, r.InvoiceDate, r.UnitPrice, r.CustomerID) == (
        "000123", 6, dt.datetime(2010, 12, 1, 8, 26), 2.55, 17850)


@pytest.mark.parametrize("text,value", [("-2.9", -2), ("12.0", 12), ("+3", 3), ("0", 0)])
def test_quantity_truncates_toward_zero(spark, text, value):
    assert convert_one(spark, Quantity=text).Quantity == value


@pytest.mark.parametrize("token", ["", "NA", "None", "nan", "NULL", "#N/A", "-1.#QNAN"])
def test_missing_tokens_become_null(spark, token):
    r = convert_one(spark, Description=token, CustomerID=token, UnitPrice=token, InvoiceDate=token, Country=token)
    assert (r.Description, r.CustomerID, r.UnitPrice, r.InvoiceDate, r.Country) == (None,) * 5


@pytest.mark.parametrize("text", ["na", " padded ", "None ", "?"])
def test_other_text_stays_verbatim(spark, text):
    assert convert_one(spark, Description=text).Description == text


@pytest.mark.parametrize("text,expected", [
    ("01-12-2010 08:26", dt.datetime(2010, 12, 1, 8, 26)),
    ("1-2-2011 8:05", dt.datetime(2011, 2, 1, 8, 5)),
    ("27-03-2011 01:30", dt.datetime(2011, 3, 27, 1, 30)),
])
def test_dates_are_day_first_and_zoneless(spark, text, expected):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        assert convert_one(spark, InvoiceDate=text).InvoiceDate == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("text", ["31-02-2011 08:00", "12/1/2010 8:26", "01-12-2010 08:26:00", "01-12-2010 24:00"])
def test_unreal_dates_are_reported(spark, text):
    assert report(spark, InvoiceDate=text) == [("InvoiceDate", "date", text)]


def test_number_and_required_problems(spark):
    assert report(spark, UnitPrice="1,25", CustomerID="two") == [
        ("CustomerID", "number", "two"), ("UnitPrice", "number", "1,25")]
    assert report(spark, Quantity="NA") == [("Quantity", "required", "NA")]
    assert report(spark, Quantity="n/a") == [("Quantity", "required", "n/a")]


def test_short_record(spark):
    assert report(spark, CustomerID=None, Country=None) == [("Country", "short", None), ("CustomerID", "short", None)]


def test_strict_load_fails_whole_and_quarantine_splits(spark, tmp_path):
    recs = records(spark, [base(), base(), base(UnitPrice="abc")])
    with pytest.raises(store.SourceFailed):
        sales.load_sales(spark, recs, str(tmp_path / "a"), strict=True)
    assert store.read_table(spark, str(tmp_path / "a"), "online_retail", schemas.ONLINE_RETAIL).count() == 0
    sales.load_sales(spark, recs, str(tmp_path / "b"), strict=False)
    assert store.read_table(spark, str(tmp_path / "b"), "online_retail", schemas.ONLINE_RETAIL).count() == 2
    q = store.read_table(spark, str(tmp_path / "b"), "sales_quarantine", schemas.SALES_QUARANTINE).collect()
    assert [(r.record_id, r.failing_fields) for r in q] == [(3, ["UnitPrice"])]


def csv_files(spark, contents):
    rows = [(i + 1, f"export_{i}.csv", T0, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.RETAIL_FILES)


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def test_csv_dialect(spark):
    text = (
        HEADER + "\r\n"
        + '536365,000123,"MUG, 7"" WIDE",6,01-12-2010 08:26,2.55,17850.0,United Kingdom\r\n'
        + "\r\n"
        + '536366,22633,"TWO\nLINES",2,1-12-2010 8:28,1.85,,Fran\xe7e\n'
        + "536367,84879,BACKSLASH \\,32,01-12-2010 08:34,\xa31.69,13047,Iceland\n"
    ).encode("latin-1")
    got = sales.file_records(csv_files(spark, [text])).orderBy("record_no").collect()
    assert [r.Description for r in got] == ['MUG, 7" WIDE', "TWO\nLINES", "BACKSLASH \\"]
    assert got[1].Country == "Françe" and got[2].UnitPrice == "£1.69"
    assert [r.n_fields for r in got] == [8, 8, 8]


def test_csv_binds_by_header_name(spark):
    a = (HEADER + "\n536365,1,A,6,01-12-2010 08:26,2.55,1.0,UK\n").encode("latin-1")
    b = ("Country,Channel,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
         "UK,web,536366,2,B,1,01-12-2010 09:00,1.5,2\n").encode("latin-1")
    got = sales.good_records(sales.file_records(csv_files(spark, [a, b])).withColumn("record_id", F.lit(None).cast("bigint")))
    rows = sorted((r.InvoiceNo, r.StockCode, r.Country, r.CustomerID) for r in got.collect())
    assert rows == [("536365", "1", "UK", 1), ("536366", "2", "UK", 2)]


def test_csv_ragged_or_missing_column_fails(spark):
    ragged = (HEADER + "\n1,2,3\n").encode("latin-1")
    with pytest.raises(Exception):
        sales.require_well_formed(sales.file_records(csv_files(spark, [ragged]))).collect()
    missing = "InvoiceNo,StockCode\n1,2\n".encode("latin-1")
    with pytest.raises(Exception):
        sales.require_well_formed(sales.file_records(csv_files(spark, [missing]))).collect()


def test_header_drift(spark):
    files = csv_files(spark, [
        (HEADER + "\r\n1,2\n").encode("latin-1"),
        ("Country,Channel,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n").encode("latin-1"),
        ("InvoiceNo,Stockcode,Description\n").encode("latin-1"),
    ])
    got = {r.file_id: (r.header, r.missing, r.extra, r.reordered) for r in sales.header_drift(files).collect()}
    assert got[1] == (HEADER.split(","), [], [], False)
    assert got[2][1:] == ([], ["Channel"], True)
    assert got[3][1:] == (["StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"],
                          ["Stockcode"], False)


def test_good_records_are_those_without_problems(spark):
    # Made-up records: each odd text in each field.
    odd = [None, "", "NA", "x", "1.5", "-2.", "1e3", "31-02-2026 08:00", "1-2-2026 8:05", "1" * 40]
    sound = ["I1", "A", "d", "2", "01-02-2026 10:00", "1.5", "7", "UK"]
    rows = [tuple(v if i == k else s for k, s in enumerate(sound)) for i in range(8) for v in odd]
    records = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in schemas.SALES_FIELDS))
    got = records.select(convert.is_good_sale().alias("good"), (F.size(convert.sales_problems()) == 0).alias("sound")).collect()
    assert all(r.good == r.sound for r in got) and {r.good for r in got} == {True, False}
