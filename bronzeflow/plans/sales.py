"""Online-retail sales: typed bronze load, quarantine, validation and silver.

A record is *good* when every one of its eight fields converts under the
strict rules of :mod:`bronzeflow.functions.convert`; otherwise it is *bad*
and each failing field is reported.  Conversion is one projection per
record, so these jobs run without a shuffle until they aggregate.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import convert as C
from ..functions import csvtext
from ..operators.nested import explode_rows
from ..session import scratch_dir
from ..sinks import store
from ..sources import landed
from ..sources.csv_archive import scan_archive
from ..sources.files import scan_csv_files

FIELDS = schemas.SALES_FIELDS
META = ["record_id", "file_name", "record_no", "landed_at"]


def classify(records: DataFrame) -> DataFrame:
    """Add ``problems`` and the eight converted columns (prefixed ``c_``)."""
    converted = [c.alias(f"c_{n}") for c, n in zip(C.convert_sales(), FIELDS)]
    return records.select("*", C.sales_problems().alias("problems"), *converted)


def converted(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The typed columns under their bronze names, plus ``keep`` columns."""
    return classified.select(*(keep or []), *[F.col(f"c_{n}").alias(n) for n in FIELDS])


def problem_report(classified: DataFrame) -> DataFrame:
    """One row per failing (record, field) with the raw field text."""
    return explode_rows(classified, "problems", ["record_id", "file_name", "record_no"], "p").select(
        "record_id", "file_name", "record_no", "p.field", "p.problem", "p.value"
    )


def require_good(classified: DataFrame) -> DataFrame:
    where = F.coalesce(
        F.col("record_id").cast("string"),
        F.concat_ws(":", F.col("file_name"), F.col("record_no").cast("string")),
    )
    message = F.concat_ws("", F.lit("unconvertible sales record "), where, F.lit(": "), F.to_json(F.col("problems")))
    return classified.where(F.assert_true(F.size("problems") == 0, message).isNull())


def good_records(records: DataFrame) -> DataFrame:
    """Good records, converted, with their record metadata columns."""
    return converted(classify(records.where(C.is_good_sale())), [m for m in META if m in records.columns])


def good_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Good records of the landed export records, converted, with metadata."""
    return good_records(landed.retail_records(spark, folder))


def sorted_records(classified: DataFrame, keep: list[str] | None = None) -> dict:
    """The bronze tables of classified records: good ones converted, the others in ``sales_quarantine`` as they came."""
    bad = classified.where(F.size("problems") > 0).select(
        "record_id", "file_name", "record_no", *FIELDS,
        F.array_distinct(F.transform("problems", lambda p: p["field"])).alias("failing_fields"), *(keep or []),
    )
    return {
        "online_retail": (converted(classified.where(F.size("problems") == 0), keep), schemas.ONLINE_RETAIL),
        "sales_quarantine": (bad, schemas.SALES_QUARANTINE),
    }


def load_sales(spark: SparkSession, records: DataFrame, root: str, strict: bool = True, before_write=None) -> dict:
    """Load online_retail (and, unless strict, the quarantine) as one batch."""
    c = classify(records)
    tables = {"online_retail": (converted(require_good(c)), schemas.ONLINE_RETAIL)} if strict else sorted_records(c)
    batch_id = store.new_batch_id("sales")
    counts = store.load_source(spark, root, "sales", tables, batch_id, before_write)
    return {"batch_id": batch_id, "counts": counts}


# CSV export files -------------------------------------------------------------


def file_records(files: DataFrame) -> DataFrame:
    """One row per record of each raw CSV file, fields bound by header name.

    Adds ``n_fields``/``n_header`` and ``missing`` (expected columns absent
    from the header) so that ragged records and missing columns can be
    checked.  Fields are raw text; an extra column is ignored.
    """
    text = csvtext.decode_latin1(F.col("content"))
    recs = files.select("path", "landed_at", csvtext.records(text).alias("recs"))
    split = recs.select(
        "path", "landed_at",
        F.coalesce(csvtext.fields(F.try_element_at("recs", F.lit(1))), F.array().cast("array<string>")).alias("header"),
        # A file without records keeps one row, so that its header is checked too.
        F.posexplode_outer(F.slice("recs", 2, 2147483647)).alias("pos", "rec"),
    ).select("path", "landed_at", "header", (F.col("pos") + 1).cast("bigint").alias("record_no"),
             csvtext.fields(F.col("rec")).alias("f"), F.coalesce(csvtext.is_unclosed(F.col("rec")), F.lit(False)).alias("unclosed"))
    return _bind(split)


def _bind(split: DataFrame) -> DataFrame:
    """The fields ``f`` of split records under the names that ``header`` gives them."""
    bound = [
        F.when(F.array_position("header", n) > 0, F.try_element_at("f", F.array_position("header", n).cast("int"))).alias(n)
        for n in FIELDS
    ]
    missing = F.filter(F.array(*[F.lit(n) for n in FIELDS]), lambda n: ~F.array_contains(F.col("header"), n))
    return split.select(
        F.col("path").alias("file_name"), "record_no", "landed_at", *bound,
        F.size("f").alias("n_fields"), F.size("header").alias("n_header"), missing.alias("missing"), "unclosed",
    )


def require_well_formed(recs: DataFrame) -> DataFrame:
    message = F.concat_ws(
        "", F.lit("malformed CSV record "), F.col("file_name"), F.lit(":"), F.col("record_no").cast("string"),
        F.lit(" fields="), F.col("n_fields").cast("string"), F.lit(" header="), F.col("n_header").cast("string"),
        F.lit(" missing="), F.array_join("missing", ","),
    )
    ok = (F.size("missing") == 0) & ~F.col("unclosed") & (F.col("record_no").isNull() | (F.col("n_fields") == F.col("n_header")))
    return recs.where(F.assert_true(ok, message).isNull() & F.col("record_no").isNotNull())


def _reason() -> Column:
    """Why a record of a file is set aside; NULL if it is good."""
    return (
        F.when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ",")))
        .when(F.col("record_no").isNull(), F.lit(None))
        .when(F.col("unclosed"), F.lit("unclosed quote"))
        .when(F.col("n_fields") != F.col("n_header"), F.lit("wrong number of fields"))
        .when(F.size("problems") > 0, F.to_json("problems"))
    )


def load_sales_files(spark: SparkSession, paths: list[str] | str, root: str) -> dict:
    """Load Latin-1 CSV files by path, setting bad files and records aside.

    A file is bad as a whole if its header lacks a column or if it is empty. A
    record is bad if it is ragged, has an unclosed quote or a value that cannot
    be converted. Both go to ``sales_file_quarantine`` with the reason, files
    without a record number. ``sales_file_accounts`` has one row for each file.
    """
    files = scan_csv_files(spark, paths)
    recs = classify(file_records(files))
    whole = F.size("missing") > 0
    judged = recs.withColumn("reason", _reason()).withColumnRenamed("file_name", "path").persist(StorageLevel.MEMORY_AND_DISK)
    good = F.col("reason").isNull() & F.col("record_no").isNotNull()
    bad = judged.where(F.col("reason").isNotNull() & (~whole | (F.coalesce("record_no", F.lit(1)) == 1)))
    told = judged.groupBy("path").agg(
        F.count_if(good).alias("loaded"), F.count_if(F.col("reason").isNotNull() & ~whole).alias("bad_records"), F.bool_or(whole).alias("whole"),
    ).join(files.select("path", "bytes"), "path")
    status = F.when(F.col("bytes") == 0, "empty").when(F.col("whole"), "quarantined").when(F.col("bad_records") > 0, "partial").otherwise("loaded")
    tables = {
        "online_retail": (converted(judged.where(good)), schemas.ONLINE_RETAIL),
        "sales_file_quarantine": (bad.select("path", F.when(~whole, F.col("record_no")).alias("record_no"), "reason"), schemas.SALES_FILE_QUARANTINE),
        "sales_file_accounts": (told.withColumn("status", status), schemas.FILE_ACCOUNTS),
    }
    batch_id = store.new_batch_id("sales")
    try:
        counts = store.load_source(spark, root, "sales", tables, batch_id)
    finally:
        judged.unpersist()
    del counts["sales_file_accounts"]  # not input of the load
    return {"batch_id": batch_id, "counts": counts}


ARCHIVE_ROWS = T.StructType([T.StructField("record_no", T.LongType()), *schemas.ONLINE_RETAIL.fields])


def load_sales_archive(spark: SparkSession, path: str, root: str) -> dict:
    """Load one CSV file of any size, read by many tasks, under the rules of :func:`load_sales_files`.

    ``online_retail`` gets ``record_no`` as a further column. A file whose
    header lacks a column goes to the quarantine as a whole.
    """
    header, records = scan_archive(spark, path)
    missing = [n for n in FIELDS if n not in header]
    split = records.select(
        F.lit(path).alias("path"), F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.array(*map(F.lit, header)).cast("array<string>").alias("header"),
        "record_no", csvtext.fields(F.col("record")).alias("f"), "unclosed",
    )
    judged = classify(_bind(split)).withColumn("reason", _reason()).persist(StorageLevel.MEMORY_AND_DISK)
    bad = judged.where("reason IS NOT NULL").select(F.col("file_name").alias("path"), "record_no", "reason")
    if missing:
        bad = spark.createDataFrame([(path, None, f"missing columns: {','.join(missing)}")], schemas.SALES_FILE_QUARANTINE)
    tables = {
        "online_retail": (converted(judged.where("reason IS NULL"), ["record_no"]), ARCHIVE_ROWS),
        "sales_file_quarantine": (bad, schemas.SALES_FILE_QUARANTINE),
    }
    batch_id = store.new_batch_id("sales")
    try:
        return {"batch_id": batch_id, "counts": store.load_source(spark, root, "sales", tables, batch_id)}
    finally:
        judged.unpersist()


# Jobs over the landing folder -------------------------------------------------


def ingest_sales_records(spark: SparkSession, folder: str) -> DataFrame:
    """Strict typed load of the export records; returns the published rows."""
    root = scratch_dir(spark, "bronze")
    result = load_sales(spark, landed.retail_records(spark, folder), root, strict=True)
    return store.read_table(spark, root, "online_retail", schemas.ONLINE_RETAIL, [result["batch_id"]])


def ingest_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load good records, quarantine bad ones; returns the published rows."""
    root = scratch_dir(spark, "bronze")
    result = load_sales(spark, landed.retail_records(spark, folder), root, strict=False)
    return store.read_table(spark, root, "online_retail", schemas.ONLINE_RETAIL, [result["batch_id"]])


def ingest_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Strict typed load of the raw Latin-1 CSV files; returns the published rows."""
    root = scratch_dir(spark, "bronze")
    recs = require_well_formed(file_records(landed.retail_files(spark, folder)))
    result = load_sales(spark, recs.withColumn("record_id", F.lit(None).cast("bigint")), root, strict=True)
    return store.read_table(spark, root, "online_retail", schemas.ONLINE_RETAIL, [result["batch_id"]])


def validate_sales_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record field that the strict typed load cannot convert."""
    return problem_report(classify(landed.retail_records(spark, folder)))


def dedupe_sales_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct converted record, with occurrences and first id."""
    good = good_sales(spark, folder)
    return good.groupBy(*FIELDS).agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("record_id").alias("first_record_id")
    )


def sales_replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records replayed into a later file after first landing in another one.

    Records are grouped by their eight raw fields (NULL matching NULL, which
    grouping does natively); the original is the first by landing time, file
    name and record number.  The aggregate keeps one small struct per group.
    """
    r = landed.retail_records(spark, folder)
    firsts = r.groupBy(*FIELDS).agg(
        F.min(F.struct("landed_at", "file_name", "record_no", "record_id")).alias("o")
    )
    joined = r.join(firsts, [r[n].eqNullSafe(firsts[n]) for n in FIELDS])
    return joined.where(
        (F.col("record_id") != F.col("o.record_id")) & (F.col("file_name") != F.col("o.file_name"))
    ).select("record_id", "file_name", F.col("o.record_id").alias("original_record_id"),
             F.col("o.file_name").alias("original_file_name"))


def late_sales_records(spark: SparkSession, folder: str, hours: float = 48.0) -> DataFrame:
    """Good records that landed more than ``hours`` after their invoice time."""
    g = good_sales(spark, folder).where(F.col("InvoiceDate").isNotNull())
    # Zoneless timestamps are differenced on their wall clock, with no zone.
    diff_hours = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("landed_at")) / 3.6e9
    return g.select(
        "record_id", "file_name", "InvoiceNo", "InvoiceDate", "landed_at", diff_hours.alias("lateness_hours")
    ).where(F.col("lateness_hours") > hours)


def invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per invoice: customer, country, time, lines, quantity, amount."""
    return summarize_invoices(good_sales(spark, folder))


def summarize_invoices(good: DataFrame) -> DataFrame:
    amount = F.when(F.col("UnitPrice").isNotNull(), F.col("Quantity") * F.col("UnitPrice"))
    return good.groupBy("InvoiceNo").agg(
        F.min("CustomerID").alias("customer_id"),
        F.min("Country").alias("country"),
        F.min("InvoiceDate").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum(amount).alias("amount"),
    ).withColumn("is_cancellation", F.col("InvoiceNo").startswith("C"))


def rebuild_sales_by_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild silver sales partitioned by invoice month; returns the table.

    Distinct converted records are written with dynamic partition overwrite,
    so a run replaces exactly the months present in its input.
    """
    root = root or scratch_dir(spark, "silver")
    write_sales_by_month(good_sales(spark, folder), f"{root}/silver_sales")
    return read_sales_by_month(spark, f"{root}/silver_sales")


def write_sales_by_month(good: DataFrame, path: str) -> None:
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month")
    distinct = good.select(*FIELDS).distinct().withColumn("invoice_month", month)
    (
        distinct.hint("rebalance", "invoice_month")  # a large month goes to several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("invoice_month")
        .parquet(path)
    )


def read_sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.ONLINE_RETAIL.fields)
    return spark.read.schema(f"{schema}, invoice_month date").parquet(path)


def header_drift(files: DataFrame) -> DataFrame:
    """Each CSV file's header against the eight expected column names.

    The header is the first line up to its first CR or LF, decoded as
    ISO-8859-1 and split on commas, names compared verbatim.
    """
    expected = F.array(*[F.lit(n) for n in FIELDS])
    h = csvtext.header(csvtext.decode_latin1(F.col("content")))
    with_h = files.select("file_id", "path", h.alias("header"))
    missing = F.filter(expected, lambda n: ~F.array_contains(F.col("header"), n))
    extra = F.filter("header", lambda n: ~F.array_contains(expected, n))
    present = F.filter("header", lambda n: F.array_contains(expected, n))
    return with_h.select(
        "file_id", "path", "header", missing.alias("missing"), extra.alias("extra"),
        ((F.size(missing) == 0) & (present != expected)).alias("reordered"),
    )


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra and reordered header names of each raw sales CSV file."""
    return header_drift(landed.retail_files(spark, folder))
