"""Delivery of bronze tables to a relational database over JDBC.

Rows are written by Spark's JDBC writer in parallel batches into staging
tables, one per target table and batch.  The tables of one source then move
into their targets in a single database transaction (``INSERT ... SELECT``
by column name, parent first), so they become visible together or, if any
statement fails, not at all.  Missing targets are created with the bronze
column types; existing targets are matched by column name, whatever their
column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column types for created tables, in portable SQL.
_SQL_TYPES = {
    T.LongType: "BIGINT",
    T.IntegerType: "INTEGER",
    T.DoubleType: "DOUBLE PRECISION",
    T.TimestampNTZType: "TIMESTAMP",
    T.DateType: "DATE",
    T.BooleanType: "BOOLEAN",
}


def column_types(schema: T.StructType) -> str:
    """The ``createTableColumnTypes`` option for a bronze schema. Text keeps the database's own unbounded type."""
    return ", ".join(f"{f.name} {_SQL_TYPES[type(f.dataType)]}" for f in schema.fields if type(f.dataType) in _SQL_TYPES)


def sink_jdbc(df: DataFrame, url: str, table: str, schema: T.StructType, properties: dict,
              batchsize: int = 10000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` by column name with batched inserts.

    Not atomic on its own: each partition commits separately.  Use
    :func:`publish_source` when several tables must appear together.
    """
    writer = df.select(*[f.name for f in schema.fields])
    if num_partitions:
        writer = writer.coalesce(num_partitions)
    opts = dict(properties)
    opts.update({"batchsize": str(batchsize), "createTableColumnTypes": column_types(schema)})
    writer.write.jdbc(url, table, mode="append", properties=opts)


def publish_source(
    spark: SparkSession, url: str, properties: dict, tables: dict[str, tuple[DataFrame, T.StructType]], batch_id: str,
) -> dict[str, int]:
    """Stage every table of a source, then move them into place in one commit.

    Returns the rows moved per table.  On any failure the transaction is
    rolled back and the staging tables are dropped.
    """
    safe = "".join(ch if ch.isalnum() else "_" for ch in batch_id)
    staged = {}
    for table, (df, schema) in tables.items():
        stage = f"{table}__stage_{safe}"
        df.select(*[f.name for f in schema.fields]).write.jdbc(
            url, stage, mode="overwrite",
            properties={**properties, "createTableColumnTypes": column_types(schema)},
        )
        staged[table] = (stage, schema)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver",):
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    moved: dict[str, int] = {}
    text = text_type(spark, url)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for table, (stage, schema) in staged.items():
            _ensure_table(conn, table, schema, text)
            cols = ", ".join(f.name for f in schema.fields)
            moved[table] = int(st.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}"))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            st2 = conn.createStatement()
            for stage, _ in staged.values():
                st2.executeUpdate(f"DROP TABLE {stage}")
            conn.commit()
        finally:
            conn.close()
    return moved


def text_type(spark: SparkSession, url: str) -> str:
    """The unbounded text type of the database that ``url`` names, as Spark's writer uses it."""
    jvm = spark.sparkContext._jvm
    own = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).getJDBCType(jvm.org.apache.spark.sql.types.DataTypes.StringType)
    return own.get().databaseTypeDefinition() if own.isDefined() else "TEXT"


def _ensure_table(conn, table: str, schema: T.StructType, text: str) -> None:
    meta = conn.getMetaData()
    for name in (table, table.upper(), table.lower()):
        rs = meta.getTables(None, None, name, None)
        if rs.next():
            return
    cols = ", ".join(f"{f.name} {_SQL_TYPES.get(type(f.dataType), text)}" for f in schema.fields)
    conn.createStatement().executeUpdate(f"CREATE TABLE {table} ({cols})")
