"""Relational sources: table reads in parallel partitions with the cursor
pushed to the source, whole-database copies, and bulk transfers through
staged files.

A source table is given either as JDBC options (read with Spark's JDBC
reader, split into ``num_partitions`` range queries on ``partition_column``)
or as a DataFrame already readable by Spark (a Parquet or catalog table).
Either way the cursor bound is a ``where`` on the DataFrame, which Spark
pushes into the JDBC query or the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators import incremental as inc
from uptake.operators.merge import merge_upsert
from uptake.sources import fs, sinks


@dataclass(frozen=True)
class JdbcTable:
    """Where and how to read one database table or view over JDBC."""
    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: object | None = None
    upper_bound: object | None = None
    num_partitions: int | None = None
    fetch_size: int = 50000


def read_jdbc(spark: SparkSession, src: JdbcTable) -> DataFrame:
    """Read a table over JDBC, split into range queries when partitioned.
    Partition bounds only split the read; filters applied afterwards are
    pushed into each query's WHERE clause."""
    reader = (spark.read.format("jdbc").option("url", src.url).option("dbtable", src.table)
              .option("fetchsize", str(src.fetch_size)))
    for k, v in src.properties.items():
        reader = reader.option(k, v)
    if src.partition_column:
        reader = (reader.option("partitionColumn", src.partition_column)
                  .option("lowerBound", str(src.lower_bound))
                  .option("upperBound", str(src.upper_bound))
                  .option("numPartitions", str(src.num_partitions or 8)))
    return reader.load()


def read_sql_table(spark: SparkSession, source: JdbcTable | DataFrame, cursor: str | None = None,
                   last=None, end=None, direction: str = "max") -> DataFrame:
    """A source table, optionally limited to the rows from the cursor value on
    (``max``: ``last <= c < end``; ``min``: ``end < c <= last``)."""
    df = read_jdbc(spark, source) if isinstance(source, JdbcTable) else source
    if cursor is not None:
        if cursor not in df.columns:
            raise ValueError(f"cursor column {cursor!r} is not in the table")
        df = inc.cursor_filter(df, cursor, last, end, direction)
    return df


def load_table_incremental(spark: SparkSession, source: JdbcTable | DataFrame, target: str,
                           primary_key: Sequence[str], cursor: str, initial,
                           direction: str = "max") -> DataFrame:
    """One incremental run: read rows at or after the stored cursor (``initial``
    at first), merge them by primary key into the stored table (a new version),
    then store the greatest cursor value stored.  Rows tied with the cursor are
    read again but merged, never duplicated.  Returns the stored table."""
    state = f"{target.rstrip('/')}/_cursor"
    stored_text = fs.read_text(spark, state)
    last = _parse_cursor(stored_text) if stored_text else initial
    batch = read_sql_table(spark, source, cursor, last, None, direction)
    current = sinks.read_current(spark, target)
    merged = merge_upsert(current, batch, primary_key, order_by=[cursor])
    sinks.write_version(merged, target)
    # Taken from the stored rows: the source may have gained others meanwhile.
    stored = sinks.read_current(spark, target)
    nxt = inc.advance_cursor(stored, cursor, last, direction,
                             value_type=batch.schema[cursor].dataType).first()["cursor"]
    if nxt is not None:
        fs.write_text(spark, state, nxt.isoformat() if hasattr(nxt, "isoformat") else str(nxt))
    return stored


def _parse_cursor(text: str):
    text = text.strip()
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return text


def jdbc_catalog(spark: SparkSession, url: str, schema: str | None = None,
                 properties: Mapping[str, str] | None = None,
                 primary_keys: Mapping[str, Sequence[str]] | None = None) -> dict[str, "TableSpec"]:
    """Tables and views of a database schema, read from its information schema
    over JDBC (one small query; the list is catalog-sized), as copy specs.
    Primary keys come from the caller or from the key constraints the
    database reports."""
    where = f"WHERE table_schema = '{schema}'" if schema else ""
    listing = (f"(SELECT table_name, table_type FROM information_schema.tables {where}) t")
    props = dict(properties or {})
    tables = read_jdbc(spark, JdbcTable(url, listing, props)).collect()
    keys = {k: list(v) for k, v in (primary_keys or {}).items()}
    if primary_keys is None:
        constraint = (
            "(SELECT k.table_name, k.column_name, k.ordinal_position "
            "FROM information_schema.table_constraints c "
            "JOIN information_schema.key_column_usage k "
            "ON c.constraint_name = k.constraint_name AND c.table_name = k.table_name "
            f"WHERE c.constraint_type = 'PRIMARY KEY' {('AND c.table_schema = ' + repr(schema)) if schema else ''}) p")
        for r in sorted(read_jdbc(spark, JdbcTable(url, constraint, props)).collect(),
                        key=lambda r: (r[0], r[2])):
            keys.setdefault(r[0], []).append(r[1])
    out = {}
    for r in tables:
        name, kind = r[0], (r[1] or "").upper()
        qualified = f"{schema}.{name}" if schema else name
        out[name] = TableSpec(JdbcTable(url, qualified, props), keys.get(name, []),
                              is_view="VIEW" in kind)
    return out


@dataclass(frozen=True)
class TableSpec:
    """One table of a database copy: its source and primary key."""
    source: JdbcTable | DataFrame
    primary_key: Sequence[str] = ()
    is_view: bool = False


def copy_database(spark: SparkSession, tables: Mapping[str, TableSpec], dest: str,
                  only: Sequence[str] | None = None, include_views: bool = False,
                  mode: str = "merge") -> DataFrame:
    """Copy all tables (or the listed ones) into stored tables under ``dest``.

    Views are copied when ``include_views`` is set, and a view named in
    ``only`` is always copied.  ``mode`` is ``merge`` (upsert by each table's
    primary key), ``replace`` or ``append``.  Returns one row per copied table:
    name, primary key and stored row count.
    """
    chosen = []
    for name, spec in tables.items():
        if only is not None and name not in only:
            continue
        if spec.is_view and not include_views and not (only and name in only):
            continue
        chosen.append((name, spec))
    parts = []
    for name, spec in chosen:
        target = f"{dest.rstrip('/')}/{name}"
        df = read_sql_table(spark, spec.source)
        current = sinks.read_current(spark, target)
        if mode == "merge":
            out = merge_upsert(current, df, list(spec.primary_key))
        elif mode == "append" and current is not None:
            out = current.unionByName(df, allowMissingColumns=True)
        elif mode in ("replace", "append"):
            out = df
        else:
            raise ValueError("mode must be merge, replace or append")
        sinks.write_version(out, target)
        parts.append(sinks.read_current(spark, target).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(",".join(spec.primary_key)).alias("primary_key"),
                             F.col("rows").cast("long")))
    if not parts:
        return spark.createDataFrame([], "table_name string, primary_key string, rows long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Staged times keep their microseconds.
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _csv_safe(df: DataFrame) -> DataFrame:
    """Binary columns as base64 text so they survive a CSV stage."""
    return df.select(*[F.base64(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.BinaryType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def _from_csv_safe(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.unbase64(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.BinaryType) else F.col(f"`{f.name}`")
                       for f in schema.fields])


def stage_files(df: DataFrame, stage: str, file_format: str = "csv") -> DataFrame:
    """Write ``df`` as staged bulk-load files (CSV with a header, or Parquet) and
    return them read back with the original schema."""
    spark = df.sparkSession
    if file_format == "csv":
        (_csv_safe(df).write.mode("overwrite").option("header", "true")
         .option("nullValue", "\\N").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampNTZFormat", NTZ_FORMAT).csv(stage))
        staged_schema = T.StructType([T.StructField(f.name, T.StringType())
                                      if isinstance(f.dataType, T.BinaryType) else f
                                      for f in df.schema.fields])
        back = (spark.read.option("header", "true").option("nullValue", "\\N")
                .option("escape", '"').option("multiLine", "true")
                .option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false")
                .option("timestampNTZFormat", NTZ_FORMAT)
                .schema(staged_schema).csv(stage))
        return _from_csv_safe(back, df.schema)
    if file_format == "parquet":
        df.write.mode("overwrite").parquet(stage)
        return spark.read.schema(df.schema).parquet(stage)
    raise ValueError("file_format must be csv or parquet")


def export_to_parquet(spark: SparkSession, source: JdbcTable | DataFrame, target: str,
                      cursor: str | None = None, last=None) -> DataFrame:
    """The reverse transfer: a database table (optionally from a cursor value
    on) copied out as Parquet in parallel partitions; returns it read back."""
    df = read_sql_table(spark, source, cursor, last)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def bulk_transfer(df: DataFrame, stage: str, file_format: str = "csv",
                  target: JdbcTable | None = None, batch_size: int = 10000) -> DataFrame:
    """Bulk copy through staged files: stage ``df`` as files, then (when a
    database table is given) load the staged rows into it with batched
    inserts.  Returns the staged rows as read back.  The reverse direction is
    ``read_sql_table`` followed by ``write.parquet``."""
    staged = stage_files(df, stage, file_format)
    if target is not None:
        w = (staged.write.format("jdbc").option("url", target.url).option("dbtable", target.table)
             .option("batchsize", str(batch_size)).mode("append"))
        for k, v in target.properties.items():
            w = w.option(k, v)
        w.save()
    return staged
