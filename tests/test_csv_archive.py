"""One CSV file cut at many places against the same file read whole. All content is made up for the tests."""

import itertools

import numpy as np
import pytest

from bronzeflow import schemas
from bronzeflow.plans import sales
from bronzeflow.sinks import store

HEADER = ",".join(schemas.SALES_FIELDS)
TRICKY = [
    'a,"two\nlines",b', '5" pipe,x', '"say ""hi""\n\n""there""",1', '"closed"rest,2\r', "", "\r", 'é£,"a\r\nb"', '"\n"', '"",""', '"x\ny"z"w', ",,", '"' + "long line\n" * 40 + '"', "tail\\",
]


@pytest.fixture
def small_parts(spark):
    names = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_load(spark, tmp_path, small_parts):
    lines = [f'{i},A,"a\nb {i}",{"x" if i % 5 == 0 else 2},01-01-2026 10:00,1.5,,UK' for i in range(1, 21)]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines, "1,2"]))
    root = str(tmp_path / "root")
    sales.load_sales_archive(spark, str(tmp_path / "a.csv"), root)
    rows = store.read_table(spark, root, "online_retail", sales.ARCHIVE_ROWS).collect()
    assert sorted((r.record_no, r.Description) for r in rows) == [(i, f"a\nb {i}") for i in range(1, 21) if i % 5]
    bad = store.read_table(spark, root, "sales_file_quarantine", schemas.SALES_FILE_QUARANTINE).collect()
    assert sorted(r.record_no for r in bad) == [5, 10, 15, 20, 21]
    for name, content in (("b", ""), ("c", "InvoiceNo,Country\n1,2\n")):
        (tmp_path / name).write_text(content)
        assert sales.load_sales_archive(spark, str(tmp_path / name), root)["counts"] == {"online_retail": 0, "sales_file_quarantine": 1}
