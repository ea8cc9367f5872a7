"""A Parquet table store in which each source's tables publish together.

Layout under a store root::

    <root>/<table>/batch_id=<id>/part-*.parquet   rows of one batch
    <root>/_load_log/part-*.parquet               one row per published table

A job writes every table of a source under a new batch id, and only then
appends the batch's rows to the load log.  Readers go through
:func:`read_table`, which keeps batches named in the log, so a batch whose
job failed or was killed before its log row was written is never visible.
Retrying an unpublished id overwrites only its own folders; a new run gets a
new id and appends, so loading the same input twice doubles the tables.

A log row may also name batches that its own batch replaces. Readers pass over
these from the moment the row appears, so rows can be moved from many batches
to one, or from one table to another, in a single step. The replaced files stay
for readers that began before; removing them is left to the owner of the store.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_LOG = "_load_log"
BATCH_COLUMN = "batch_id"

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("replaces", T.ArrayType(T.StringType())),
])

#: In merged files, the batch that each row was loaded with.
ORIGIN_COLUMN = "_loaded_with"
MERGED_PREFIX = "merged-"


class SourceFailed(RuntimeError):
    """A source could not be loaded; none of its tables was published."""

    def __init__(self, source: str, reason: str):
        super().__init__(f"source {source!r} failed: {reason}")
        self.source = source
        self.reason = reason


def new_batch_id(source: str) -> str:
    """A unique, sortable, non-numeric batch id for one load of a source."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{source}-{stamp}-{uuid.uuid4().hex[:8]}"


def _table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: str, schema: T.StructType) -> int:
    """Write one table's rows of a batch (unpublished); returns the row count.

    The count is read back from the written Parquet footers, which needs no
    second pass over the data.  (Write-time ``observe`` would also do, but it
    leaves session state that later MLlib jobs cannot serialize.)
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    path = f"{_table_path(root, table)}/{BATCH_COLUMN}={batch_id}"
    df.select(*cols).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path).count()


def publish_batch(
    spark: SparkSession, root: str, source: str, batch_id: str, counts: dict[str, int], replaces: dict[str, list[str]] | None = None,
) -> None:
    """Make every table of a batch visible at once by logging it.

    ``replaces`` names, by table, batches that readers pass over from then on.
    """
    publish_batches(spark, root, source, [(batch_id, t, n, (replaces or {}).get(t)) for t, n in counts.items()])


def publish_batches(spark: SparkSession, root: str, source: str, entries: list[tuple[str, str, int, list[str] | None]]) -> None:
    """Log tables of one or more batches: (batch id, table, row count, replaced batches).

    The rows land in a single file written by one task, so they appear
    together at job commit.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(batch_id, source, t, int(n), now, replaced or None) for batch_id, t, n, replaced in entries]
    (
        spark.createDataFrame(rows, LOG_SCHEMA)
        .coalesce(1)
        .write.mode("append")
        .parquet(_table_path(root, LOAD_LOG))
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The published batches, one row per table of each batch."""
    path = _table_path(root, LOAD_LOG)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def published_batches(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Ids of the published batches of one table that none has replaced, as one column ``batch_id``."""
    own = F.array(F.struct(F.col("batch_id").alias("id"), F.lit(False).alias("gone")))
    replaced = F.transform(F.coalesce("replaces", F.array().cast("array<string>")), lambda b: F.struct(b.alias("id"), F.lit(True).alias("gone")))
    named = load_log(spark, root).where(F.col("table_name") == table).select(F.explode(F.concat(own, replaced)).alias("b"))
    return named.groupBy(F.col("b.id").alias("batch_id")).agg(F.bool_or("b.gone").alias("gone")).where("NOT gone").select("batch_id")


def scan_batches(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows on disk with the folder they lie in as ``batch_id``, published or not."""
    full = T.StructType([*schema.fields, T.StructField(ORIGIN_COLUMN, T.StringType()), T.StructField(BATCH_COLUMN, T.StringType())])
    path = _table_path(root, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def read_table(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType,
    batch_ids: list[str] | None = None,
    with_batch: bool = False,
) -> DataFrame:
    """Rows of a table's published batches, without the batch id column.

    ``batch_ids`` narrows the read to some published batches.  The batch
    ids are joined on the partition column, so the scan can prune unpublished
    folders, however many batches there are.
    """
    published = published_batches(spark, root, table)
    if batch_ids is not None:
        published = published.where(F.col("batch_id").isin(list(batch_ids)) | F.col("batch_id").startswith(MERGED_PREFIX))
    rows = scan_batches(spark, root, table, schema).join(published, BATCH_COLUMN, "left_semi")
    df = rows.select(*schema.names, F.coalesce(ORIGIN_COLUMN, BATCH_COLUMN).alias(BATCH_COLUMN))
    if batch_ids is not None:
        df = df.where(F.col(BATCH_COLUMN).isin(list(batch_ids)))
    return df if with_batch else df.drop(BATCH_COLUMN)


def published_counts(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Rows visible per table, counted from the published data itself."""
    from ..schemas import BRONZE_TABLES

    parts = []
    for t in tables:
        n = read_table(spark, root, t, BRONZE_TABLES[t]).count()
        parts.append((t, n))
    return spark.createDataFrame(parts, "table_name string, row_count bigint")


def load_source(
    spark: SparkSession,
    root: str,
    source: str,
    tables: dict[str, tuple[DataFrame, T.StructType]],
    batch_id: str | None = None,
    before_write=None,
    replaces: dict[str, list[str]] | None = None,
) -> dict[str, int]:
    """Write all tables of one source under one batch id, then publish them.

    A batch that is already in the load log is left as it is, and its logged
    counts are returned: a stream that replays its last batch after a restart
    can neither change nor hide published rows.
    Any failure while writing (a rule check raised inside the plan, a lost
    job) leaves the batch unpublished and raises :class:`SourceFailed`.
    ``before_write(source, table)`` is called before each table is written;
    it lets a caller stop a run part-way.
    """
    if batch_id is not None:
        logged = load_log(spark, root).where((F.col("batch_id") == batch_id) & (F.col("source") == source)).collect()
        if logged:
            return {r.table_name: r.row_count for r in logged}
    batch_id = batch_id or new_batch_id(source)
    counts: dict[str, int] = {}
    try:
        for table, (df, schema) in tables.items():
            if before_write is not None:
                before_write(source, table)
            counts[table] = write_batch(df, root, table, batch_id, schema)
    except SourceFailed:
        raise
    except Exception as exc:
        raise SourceFailed(source, _reason(exc)) from exc
    publish_batch(spark, root, source, batch_id, counts, replaces)
    return counts


def load_batches(spark: SparkSession, root: str, source: str, tables: dict[str, tuple[DataFrame, T.StructType]], batch_ids: list[str]) -> None:
    """Write several new batches of one source in one pass, then publish all of them at once.

    Every table has a further column ``batch_id`` with one of ``batch_ids``. A
    batch without rows in a table is logged with a count of 0.
    """
    counts: dict[tuple[str, str], int] = {}
    for table, (df, schema) in tables.items():
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        # A large batch goes to several tasks, many small ones to one.
        df.select(*cols, BATCH_COLUMN).hint("rebalance", BATCH_COLUMN).write.mode("append").partitionBy(BATCH_COLUMN).parquet(_table_path(root, table))
        written = scan_batches(spark, root, table, schema).where(F.col(BATCH_COLUMN).isin(batch_ids)).groupBy(BATCH_COLUMN).count()
        counts.update({(r[0], table): r[1] for r in written.collect()})
    publish_batches(spark, root, source, [(b, t, counts.get((b, t), 0), None) for b in batch_ids for t in tables])


def _reason(exc: Exception) -> str:
    text = str(exc)
    marker = "[USER_RAISED_EXCEPTION]"
    if marker in text:
        text = text.split(marker, 1)[1]
    return text.strip().splitlines()[0][:500] if text.strip() else type(exc).__name__
