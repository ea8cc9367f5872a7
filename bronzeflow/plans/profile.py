"""A profile of every column of the bronze tables, to judge the data before building on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import scratch_dir
from ..sinks import store
from ..sources import landed
from . import carts, sales, users


def _cell(field: T.StructField) -> Column:
    """A column's value as text that tells distinct values apart, with its number or length."""
    value = F.col(field.name)
    numeric, text = isinstance(field.dataType, T.NumericType), isinstance(field.dataType, T.StringType)
    if isinstance(field.dataType, T.DoubleType):
        value = value + F.lit(0.0)  # -0.0 is 0.0
    return F.struct(
        F.lit(field.name).alias("column_name"), value.cast("string").alias("value"),
        (value.cast("double") if numeric else F.lit(None).cast("double")).alias("number"),
        (F.char_length(value).cast("long") if text else F.lit(None).cast("long")).alias("length"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of each table: counts of rows, NULLs and distinct values, and the range of numbers or text lengths.

    Values are counted before columns are, so that no task holds all values of
    a column. A table without rows has its columns too, with counts of 0.
    """
    cells = [df.select(F.lit(name).alias("table_name"), F.inline(F.array(*map(_cell, df.schema.fields)))) for name, df in tables.items()]
    values = reduce(DataFrame.union, cells).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.first("number").alias("number"), F.first("length").alias("length"))
    found = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"), F.min("length").alias("min_length"), F.max("length").alias("max_length"),
    )
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return columns.join(found, ["table_name", "column_name"], "left").fillna(0, ["row_count", "nulls", "distinct_values"])


def profile_bronze_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing folder, setting bad input aside, and profile the five bronze tables."""
    root = scratch_dir(spark, "bronze")
    carts.load_carts(spark, landed.cart_responses(spark, folder), root, strict=False)
    users.load_users(spark, landed.user_documents(spark, folder), root, strict=False)
    sales.load_sales(spark, landed.retail_records(spark, folder), root, strict=False)
    return profile_tables({name: store.read_table(spark, root, name, schema) for name, schema in schemas.BRONZE_TABLES.items()})
