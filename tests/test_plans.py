"""Physical plans: built-in expressions only, no needless shuffles, pruned scans."""

import os

from bronzeflow.plans import carts, sales, sales_reports, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_and_conversion_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for df in (carts.validate_cart_responses(spark, folder), users.validate_user_documents(spark, folder),
               sales.validate_sales_records(spark, folder), sales.good_sales(spark, folder)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p, p


def test_sales_conversion_needs_no_shuffle(spark, data_dir):
    p = plan(sales.good_sales(spark, os.path.join(data_dir, "sf0.01")))
    assert "Exchange" not in p


def test_reports_read_only_the_columns_they_use(spark, data_dir):
    df = sales_reports.monthly_revenue(spark, os.path.join(data_dir, "sf0.01"))
    p = plan(df)
    scan = [line for line in p.splitlines() if "FileScan parquet" in line]
    # All eight fields decide whether a record is good; the landing metadata is not needed.
    assert scan and all("landed_at" not in line and "file_name" not in line and "record_no" not in line
                        for line in scan), scan
