"""Writing result tables.

Parquet has no transactions, so every sink states its replacement scope:
``append`` adds files; partitioned sinks use dynamic partition overwrite so
only the partitions present in the new data are replaced; whole-table
replacement writes a new version folder and then moves a small pointer to it.
All of them are single-writer.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions.columns import ts_lit
from uptake.operators.downloads import DAILY_COLUMNS, daily_stats
from uptake.operators.reports import refresh_date, weekly_downloads
from uptake.session import new_run_dir
from uptake.sources import fs
from uptake.sources.partitions import can_write, write_small_partitions
from uptake.sources.scans import scan_calendar_days


def write_append(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Add rows; nothing is deduplicated."""
    if partition_by:
        df = clustered(df, partition_by)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows grouped by their output partition before a partitioned write, so a
    partition directory gets one file rather than one per task.  ``rebalance``
    lets adaptive execution split a partition that is too large (a hot
    project or day) and merge small ones."""
    return df.hint("rebalance", *partition_by)


def write_partitions(df: DataFrame, target: str, partition_by: list[str],
                     compression: str | None = None, cluster: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    if cluster:
        df = clustered(df, partition_by)
    w = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by))
    if compression:
        w = w.option("compression", compression)
    w.parquet(target)


def replace_partition(df: DataFrame, root: str, column: str, value: str | None,
                      partition_by: list[str] | None = None) -> None:
    """Replace one partition directory (``column=value``) of a table with ``df``
    (which lacks ``column``); other partitions' files are not touched."""
    target = f"{root.rstrip('/')}/{fs.partition_dir(column, value)}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` from a copy under the shared root, for results that several tables
    are taken from: it is computed once, and a lost executor repeats none of it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table and point readers at it.

    Readers of the previous version are not disturbed while it is written; the
    switch is one small file replaced after the data is complete.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:12]}"
    path = f"{table_root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    fs.write_text(spark, f"{table_root.rstrip('/')}/_CURRENT", version)
    return path


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the table's current version, or ``None`` if it never had one.

    An empty pointer is an error: taking the table for empty would lose it.
    """
    version = fs.read_text(spark, f"{table_root.rstrip('/')}/_CURRENT")
    if version is None:
        return None
    if not version.strip():
        raise ValueError(f"{table_root} has versions, but its _CURRENT file names none")
    return f"{table_root.rstrip('/')}/{version.strip()}"


def read_current(spark: SparkSession, table_root: str, schema: T.StructType | None = None):
    path = current_version(spark, table_root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def route_by_type(df: DataFrame, type_col: str, root: str, mode: str = "append") -> DataFrame:
    """Write each row to the table named by its ``type_col`` value: one pass,
    one partition directory per type.  Returns rows written per type, read
    back from the written tables."""
    spark = df.sparkSession
    clustered(df, [type_col]).write.mode(mode).partitionBy(type_col).parquet(root)
    schema = T.StructType([f for f in df.schema.fields if f.name != type_col]
                          + [T.StructField(type_col, T.StringType())])
    return (spark.read.schema(schema).parquet(root)
            .groupBy(type_col).agg(F.count(F.lit(1)).alias("rows")))


def register_type_views(spark: SparkSession, root: str, type_col: str = "type",
                        prefix: str = "") -> list[str]:
    """One temporary view per routed type, found by listing the partition
    folders (no data is read).  Returns the view names."""
    schema_df = spark.read.parquet(root)
    names = []
    for d in fs.list_subdirs(spark, root):
        if not d.startswith(f"{type_col}="):
            continue
        value = unquote(d.split("=", 1)[1])
        view = prefix + re.sub(r"[^0-9A-Za-z_]", "_", value)
        schema_df.where(F.col(type_col) == F.lit(value)).createOrReplaceTempView(view)
        names.append(view)
    return names


def export_daily_parquet(events: DataFrame, project: str, first, last, root: str) -> DataFrame:
    """Write one project's events per calendar day as gzip Parquet, one folder per
    (project, download_date), replacing those folders only; then check that each
    written day reads back with the count that was selected.  A day of the range
    that was exported before and has no rows now is replaced by an empty file.

    Returns the read-back count per written day.
    """
    spark = events.sparkSession
    rows = scan_calendar_days(events, project, first, last).withColumn(
        "download_date", F.to_date("timestamp"))
    write_partitions(rows, root, ["project", "download_date"], compression="gzip")
    schema = T.StructType([f for f in rows.schema.fields if f.name not in ("project", "download_date")]
                          + [T.StructField("project", T.StringType()),
                             T.StructField("download_date", T.DateType())])
    expected = rows.groupBy("project", "download_date").agg(F.count(F.lit(1)).alias("expected"))
    # One row per day of the range.
    days = {f"download_date={r['download_date']}" for r in expected.select("download_date").collect()}
    project_dir = f"{root.rstrip('/')}/{fs.partition_dir('project', project)}"
    for day in set(fs.list_subdirs(spark, project_dir)) - days:
        value = day.split("=", 1)[1]
        if str(first) <= value <= str(last):
            nothing = rows.drop("project", "download_date").limit(0)
            replace_partition(nothing, project_dir, "download_date", value)
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    written = (spark.read.schema(schema).parquet(root)
               .where((F.col("project") == F.lit(project))
                      & F.col("download_date").between(lo, hi))
               .groupBy("project", "download_date").agg(F.count(F.lit(1)).alias("row_count")))
    bad = (expected.join(written, ["project", "download_date"], "full")
           .where(~F.col("expected").eqNullSafe(F.col("row_count"))))
    missing = bad.limit(5).collect()
    if missing:
        raise RuntimeError(f"exported days do not read back with their counts: {missing}")
    return written


# The daily table has a directory per project and day, so a batch replaces
# exactly the groups it touches.
PROJECT_DAY_PARTITIONS = ["project", "download_date"]
# With hundreds of thousands of projects, that is a file per tiny group.  In this
# layout a day's files are sorted by project, readers skip other projects
# through the files' statistics, and a batch replaces whole days.
DAY_PARTITIONS = ["download_date"]


def daily_table_schema() -> T.StructType:
    s = T.StringType()
    return T.StructType([
        T.StructField("id", s), T.StructField("system_name", s), T.StructField("system_release", s),
        T.StructField("version", s), T.StructField("project", s), T.StructField("country_code", s),
        T.StructField("cpu", s), T.StructField("python_version", s),
        T.StructField("daily_download_sum", T.LongType()),
        T.StructField("download_date", T.DateType())])


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """The stored daily table with its columns in the usual order."""
    if not fs.exists(spark, target):
        return spark.createDataFrame([], daily_table_schema()).select(*DAILY_COLUMNS)
    return spark.read.schema(daily_table_schema()).parquet(target).select(*DAILY_COLUMNS)


def write_days(rows: DataFrame, target: str, partition_by: list[str]) -> None:
    """Replace the partitions present in ``rows``, which have a project and a download_date.

    Partitions by project and day are many and tiny, those by day few and large.
    """
    if "project" in partition_by and can_write(rows.sparkSession, target):
        write_small_partitions(rows, target, partition_by)
    else:
        _write_sorted(rows, target, partition_by)


def _write_sorted(rows: DataFrame, target: str, partition_by: list[str]) -> None:
    laid_out = clustered(rows, partition_by).sortWithinPartitions("download_date", "project")
    write_partitions(laid_out, target, partition_by, cluster=False)


def _write_daily(daily: DataFrame, target: str, partition_by: list[str]) -> None:
    """A new table is written whole at once; later, replaced partitions get files with new names,
    so that no reader takes a new file for the one it listed."""
    write = _write_sorted if fs.exists(daily.sparkSession, target) else write_days
    write(daily, target, partition_by)


def build_daily(events: DataFrame, target: str, partition_by: list[str] = PROJECT_DAY_PARTITIONS) -> None:
    """(Re)build the stored daily table from ``events``, with a partition per
    project and day, or with ``DAY_PARTITIONS`` per day."""
    _write_daily(daily_stats(events), target, partition_by)


def materialize_daily(landed: DataFrame, batch: DataFrame, target: str,
                      partition_by: list[str] = PROJECT_DAY_PARTITIONS) -> DataFrame:
    """``update_daily``, then the whole stored table."""
    update_daily(landed, batch, target, partition_by)
    return read_daily(landed.sparkSession, target)


def update_daily(landed: DataFrame, batch: DataFrame, target: str, partition_by: list[str] = PROJECT_DAY_PARTITIONS) -> None:
    """Bring the stored daily table up to date after ``batch`` has been landed.

    The partitions that the batch touches are counted again from all their landed
    rows and replaced whole; no others are written, and other days aren't read.
    Late rows for old days simply touch old days.  The daily ``id`` is never
    used to merge.  Rerunning the same batch gives the same table.
    """
    # One value per touched day, as literals: the landed scan reads only those days.
    days = [r[0] for r in batch.select(F.to_date("timestamp")).distinct().collect()]
    rows = landed.where(_on_days(landed, days))
    if "project" in partition_by:
        touched = batch.select(F.col("project").alias("_project"), F.to_date("timestamp").alias("_day")).distinct()
        rows = rows.join(touched, F.col("project").eqNullSafe(F.col("_project"))
                         & F.to_date("timestamp").eqNullSafe(F.col("_day")), "left_semi")
    _write_daily(daily_stats(rows), target, partition_by)


def _on_days(df: DataFrame, days: list) -> F.Column:
    """Rows on the given days: an ``IN`` on ``download_date`` when the table has
    it (partition pruning), else timestamp ranges (row-group pruning), with
    consecutive days merged into one range."""
    has_null = any(d is None for d in days)
    days = sorted(d for d in days if d is not None)
    if "download_date" in df.columns:
        cond = F.col("download_date").isin(days) if days else F.lit(False)
        return cond | F.col("download_date").isNull() if has_null else cond
    ranges: list[list] = []
    for d in days:
        if ranges and ranges[-1][1] == d:
            ranges[-1][1] = d + dt.timedelta(days=1)
        else:
            ranges.append([d, d + dt.timedelta(days=1)])
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((F.col("timestamp") >= ts_lit(dt.datetime.combine(lo, dt.time())))
                       & (F.col("timestamp") < ts_lit(dt.datetime.combine(hi, dt.time()))))
    return cond | F.col("timestamp").isNull() if has_null else cond


def publish_serving(daily: DataFrame, root: str) -> DataFrame:
    """Publish the daily table and the two report sources (weekly rollup and
    refresh date) as serving tables, each replacing its previous copy whole
    through a new version.  Returns the row count of each published table,
    read back from what was written."""
    spark = daily.sparkSession
    root = root.rstrip("/")
    # The other two read the written daily table, so the events are counted once.
    daily_path = write_version(daily, f"{root}/daily")
    stored = spark.read.parquet(daily_path)
    paths = {
        "daily": daily_path,
        "weekly": write_version(weekly_downloads(stored, ordered=False), f"{root}/weekly"),
        "refresh_date": write_version(refresh_date(stored), f"{root}/refresh_date"),
    }
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
