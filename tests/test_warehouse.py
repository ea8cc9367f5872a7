"""The warehouse refreshed in steps, after a stop, and all at once."""

import pytest
from bronzeflow import schemas
from bronzeflow.plans import cart_reports, sales, users, warehouse
from bronzeflow.sinks import store
from bronzeflow.sources import landed
from pyspark.sql import functions as F


def rounded(rows):
    return sorted((str(r.day), round(r.revenue, 2), r.invoices, r.carts, round(r.cart_value, 2), r.new_users) for r in rows)


@pytest.fixture(scope="module")
def whole(spark, sf001):
    return rounded(warehouse.refresh_warehouse(spark, sf001).collect())


def test_figures_equal_those_of_single_jobs(spark, sf001, whole):
    days = {}

    def add(rows, at, column, value):
        for r in rows:
            if r[at] is not None:
                days.setdefault(str(r[at].date()), [0, set(), 0, 0, 0])
                if column == 1:
                    days[str(r[at].date())][1] |= {value(r)} - {None}
                else:
                    days[str(r[at].date())][column] += value(r) or 0

    sold = sales.dedupe_sales_records(spark, sf001).collect()
    add(sold, "InvoiceDate", 0, lambda r: r.Quantity * (r.UnitPrice or 0))
    add(sold, "InvoiceDate", 1, lambda r: r.InvoiceNo)
    merged = cart_reports.merge_carts_latest(spark, sf001).collect()
    add(merged, "requested_at", 2, lambda r: 1)
    add(merged, "requested_at", 3, lambda r: r.discountedTotal)
    add(users.user_profile_history(spark, sf001).where("version = 1 AND id IS NOT NULL").collect(), "valid_from", 4, lambda r: 1)
    assert len(whole) == len(days) > 50
    for day, *figures in whole:
        revenue, invoices, *rest = days[day]
        assert figures == pytest.approx([revenue, len(invoices), *rest], abs=0.011)


def test_steps_and_a_stop_give_the_same_figures(spark, sf001, tmp_path, whole, monkeypatch):
    root = str(tmp_path / "warehouse")
    tables = [(landed.cart_responses(spark, sf001), "requested_at"), (landed.user_documents(spark, sf001), "modified_at"), (landed.retail_records(spark, sf001), "landed_at")]
    until = lambda day: [t.where(F.col(at) < F.lit(day).cast("timestamp_ntz")) for t, at in tables]
    warehouse.refresh(spark, root, *until("2026-04-01"))
    first = rounded(warehouse.daily_figures(spark, root).collect())
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "publish_batch", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.refresh(spark, root, *until("2026-08-15"))
    assert rounded(warehouse.daily_figures(spark, root).collect()) == first
    warehouse.refresh(spark, root, *[t for t, _ in tables])
    assert rounded(warehouse.daily_figures(spark, root).collect()) == whole
    log = store.load_log(spark, root).count()
    warehouse.refresh(spark, root, *[t for t, _ in tables])
    assert store.load_log(spark, root).count() == log
    aside = store.read_table(spark, root, "sales_quarantine", schemas.SALES_QUARANTINE)
    assert aside.count() == sales.validate_sales_records(spark, sf001).select("record_id").distinct().count()
