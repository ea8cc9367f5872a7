"""Column profiles against counts made one column at a time."""

import datetime as dt

from bronzeflow.plans.profile import profile_tables


def test_profiles_equal_plain_counts(spark):
    rows = [(1, "a", 0.0, dt.datetime(2026, 1, 1)), (2**60 + 1, "", -0.0, None), (2**60, "é日", None, None), (1, "A", 2.5, None), (1, None, 2.5, None)]
    schema = "id long, name string, price double, at timestamp_ntz"
    tables = {"full": spark.createDataFrame(rows, schema), "none": spark.createDataFrame([], schema)}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_tables(tables).collect()}
    assert len(got) == 8
    for i, column in enumerate(("id", "name", "price", "at")):
        held = [r[i] for r in rows if r[i] is not None]
        numbers = (float(min(held)), float(max(held))) if column in ("id", "price") else (None, None)
        lengths = (min(map(len, held)), max(map(len, held))) if column == "name" else (None, None)
        assert got["full", column] == (5, 5 - len(held), len(set(held)), *numbers, *lengths)
        assert got["none", column] == (0, 0, 0, None, None, None, None)
