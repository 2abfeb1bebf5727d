"""Landing tables for download events.

The landing table is one Parquet dataset partitioned by ``landing_project``
and ``load_id``.  ``load_id`` is derived from the run's end bound, so a rerun
or a restart after a failure rewrites exactly the partitions of its own load
(dynamic partition overwrite) and can never land a row twice.  High-water
marks for a run are computed only from earlier loads, so a half-written load
is recomputed whole on restart.  Once a load is written, a small state file
names it as each project's last complete one; running it again lands nothing.

Partition values are always read back with an explicit schema so that
project names made of digits stay text.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions.columns import ts_lit
from uptake.operators.incremental import high_water_marks, select_after_marks
from uptake.sources import fs
from uptake.sources.sinks import read_current, replace_partition, write_partitions, write_version, written_once

PARTITION_COLS = ["landing_project", "load_id"]


def load_id_for(end) -> str:
    """Sortable text id of a load ending at ``end``."""
    end = dt.datetime.fromisoformat(end) if isinstance(end, str) else end
    return end.strftime("%Y%m%dT%H%M%S%f")


def landing_schema(source_schema: T.StructType) -> T.StructType:
    fields = [f for f in source_schema.fields if f.name not in PARTITION_COLS]
    return T.StructType(fields + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLS])


def read_landing(spark: SparkSession, root: str, source_schema: T.StructType) -> DataFrame | None:
    """The landing table, or ``None`` when nothing has been landed yet.

    Days that were repaired come from their repair, without what earlier loads
    landed for them.
    """
    if not fs.exists(spark, root):
        return None
    schema = landing_schema(source_schema)
    loads = spark.read.schema(schema).parquet(root)
    days = repaired_days(spark, root)
    if days is None:
        return loads
    day, last = F.to_date(loads["timestamp"]), days["last_load"]
    loads = loads.join(days, (loads["landing_project"] == days["landing_project"]) & (day == days["download_date"])
                       & (loads["load_id"] <= last), "left_anti")
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("repair_id", T.StringType())])).parquet(f"{_repairs(root)}/rows")
    repaired = rows.join(days, (rows["landing_project"] == days["landing_project"]) & (rows["repair_id"] == days["repair_id"])
                         & (F.to_date(rows["timestamp"]) == days["download_date"]), "left_semi")
    return loads.unionByName(repaired.drop("repair_id"))


def _repairs(root: str) -> str:
    return f"{root.rstrip('/')}/_repairs"


def repaired_days(spark: SparkSession, root: str) -> DataFrame | None:
    """Each repaired project day with the repair that holds it and the last load it replaces."""
    return read_current(spark, f"{_repairs(root)}/days")


def row_prints(rows: DataFrame, project: Column, columns: list[str]) -> DataFrame:
    """Each row's project, timestamp and hash: all that comparing days moves between tasks."""
    return rows.select(project.alias("landing_project"), "timestamp", F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias("_hash"))


def day_fingerprints(prints: DataFrame) -> DataFrame:
    """Rows per project and day, with the sum of their hashes: equal for equal rows in any order."""
    return (prints.groupBy("landing_project", F.to_date("timestamp").alias("download_date"))
            .agg(F.count("*").alias("landed"), F.sum(F.col("_hash").cast("decimal(20,0)")).alias("fingerprint")))


def repair_landing(spark: SparkSession, src: DataFrame, root: str) -> DataFrame:
    """Land every project day again that lacks rows of the source.

    An incremental load skips rows that arrive behind its project's mark.  Days
    are compared by fingerprints, so only those that differ are read whole.
    Their rows are complete under a new name before one small pointer makes
    them count: after a stop each day is the old one or the new one.  Rows
    beyond a project's mark are left to its next load.

    Returns project, download_date, landed_before and landed_after of each
    replaced day.
    """
    landed = read_landing(spark, root, src.schema)
    marks = written_once(landed.groupBy("landing_project").agg(F.max("timestamp").alias("_mark"), F.max("load_id").alias("load_id")), "marks")
    have = day_fingerprints(row_prints(landed, F.col("landing_project"), src.columns))
    want = day_fingerprints(row_prints(src, F.col("file.project"), src.columns)
                            .join(marks, "landing_project").where(F.col("timestamp") <= F.col("_mark")))
    keys = ["landing_project", "download_date"]
    same = F.coalesce((have["landed"] == want["landed"]) & (have["fingerprint"] == want["fingerprint"]), F.lit(False))
    open_days = written_once(want.join(have, keys, "left").where(~same).join(marks, "landing_project").select(
        *keys, F.coalesce(have["landed"], F.lit(0)).alias("landed_before"), F.col("load_id").alias("last_load"), "_mark"), "open_days")
    repair_id = uuid.uuid4().hex
    path = f"{_repairs(root)}/rows/repair_id={repair_id}"
    if not open_days.isEmpty():
        rows = (src.withColumns({"landing_project": F.col("file.project"), "download_date": F.to_date("timestamp")})
                .join(open_days.select(*keys, "_mark", F.col("last_load").alias("load_id")), keys).where(F.col("timestamp") <= F.col("_mark")))
        schema = landing_schema(src.schema)
        rows.select(*schema.names).write.parquet(path)
        known = repaired_days(spark, root)
        days = open_days.select(*keys, "last_load", F.lit(repair_id).alias("repair_id"))
        if known is not None:
            days = days.unionByName(known.join(open_days, keys, "left_anti"))
        write_version(days, f"{_repairs(root)}/days")
        after = (spark.read.schema(schema).parquet(path).groupBy("landing_project", F.to_date("timestamp").alias("download_date"))
                 .agg(F.count("*").alias("landed_after")))
    else:
        after = open_days.select(*keys, F.col("landed_before").alias("landed_after"))
    return open_days.join(after, keys).select(F.col("landing_project").alias("project"), "download_date", "landed_before", "landed_after")


def latest_loads(spark: SparkSession, root: str, source_schema: T.StructType,
                 projects: list[str], before: str) -> DataFrame | None:
    """Each project's most recent earlier load (``load_id < before``), found by
    listing partition folders.  Loads of one project cover increasing time
    ranges, so its latest timestamp lies in its latest load: marks need only
    those partitions, not the whole landing history."""
    paths = []
    for p in projects:
        project_dir = f"{root.rstrip('/')}/{fs.partition_dir('landing_project', p)}"
        loads = [d.split("=", 1)[1] for d in fs.list_subdirs(spark, project_dir)
                 if d.startswith("load_id=")]
        earlier = [x for x in loads if x < before]
        if earlier:
            paths.append(f"{project_dir}/load_id={max(earlier)}")
    if not paths:
        return None
    return (spark.read.schema(landing_schema(source_schema)).option("basePath", root)
            .parquet(*paths))


def _state_path(root: str) -> str:
    return f"{root.rstrip('/')}/_complete.json"


def complete_loads(spark: SparkSession, root: str) -> dict[str, str]:
    """Each project's last complete load id (one entry per configured project)."""
    text = fs.read_text(spark, _state_path(root))
    return json.loads(text) if text else {}


def ingest_incremental(spark: SparkSession, src: DataFrame, root: str, projects: list[str],
                       start, end, overwrite: bool = False) -> DataFrame:
    """Land each configured project's events with ``mark < timestamp <= end``.

    The mark is the latest timestamp landed for the project by earlier loads
    (or ``start``).  Matching is on ``file.project`` exactly as stored; rows
    with a NULL timestamp or project never land.  With ``overwrite`` the mark
    is ignored and the projects' landed rows are replaced by the range
    ``(start, end]``.  Projects whose load up to ``end`` is already complete are
    left alone, so a rerun writes nothing and an overwrite survives a later run
    with the same end.  Returns the rows of the load ending at ``end``.
    """
    names = sorted(set(projects))
    if overwrite:
        for p in names:
            overwrite_project(spark, src, root, p, start, end)
        return read_landing(spark, root, src.schema).where(F.col("landing_project").isin(names))
    load_id = load_id_for(end)
    done = complete_loads(spark, root)
    pending = [p for p in names if done.get(p, "") < load_id]
    if pending:
        landed = latest_loads(spark, root, src.schema, pending, load_id)
        marks = [(r["project"], r["mark"]) for r in high_water_marks(
            spark, landed, pending, start, project_col="landing_project").collect()]
        batch = (select_after_marks(src, marks, end)
                 .withColumn("landing_project", F.col("file.project"))
                 .withColumn("load_id", F.lit(load_id)))
        write_partitions(batch, root, PARTITION_COLS)
        fs.write_text(spark, _state_path(root), json.dumps(done | dict.fromkeys(pending, load_id)))
    return read_landing(spark, root, src.schema).where(F.col("load_id") == F.lit(load_id))


def overwrite_project(spark: SparkSession, src: DataFrame, root: str, project: str,
                      start, end) -> None:
    """Replace one project's landed rows with its events in ``(start, end]``.

    Only the project's own partition directory is rewritten; other projects'
    files are not touched.  Running it twice gives the same table.  The project
    counts as incomplete while its rows are being replaced.
    """
    load_id = load_id_for(end)
    days = repaired_days(spark, root)
    if days is not None:
        write_version(days.where(F.col("landing_project") != F.lit(project)), f"{_repairs(root)}/days")
    others = {p: x for p, x in complete_loads(spark, root).items() if p != project}
    fs.write_text(spark, _state_path(root), json.dumps(others))
    rows = (src.where((F.col("file.project") == F.lit(project))
                      & (F.col("timestamp") > ts_lit(start)) & (F.col("timestamp") <= ts_lit(end)))
            .withColumn("load_id", F.lit(load_id)))
    replace_partition(rows, root, "landing_project", project, ["load_id"])
    fs.write_text(spark, _state_path(root), json.dumps(others | {project: load_id}))


def union_project_tables(spark: SparkSession, root: str, schema: T.StructType | None = None,
                         partition_cols: list[str] | None = None) -> DataFrame:
    """All per-project landing tables under ``root`` as one DataFrame.

    Tables are discovered by listing the root, so projects no longer configured
    are included.  It is a single scan of the root (one task per file split),
    not a union of one plan per table.  Columns are matched by name; a column
    a table lacks reads as NULL.  Duplicates stay.  With ``schema`` no file
    footers are read; without it the footers' schemas are merged.  Partition
    directory values (``partition_cols``) are read as text.
    """
    parts = list(partition_cols or ["landing_project"])
    subdirs = fs.list_subdirs(spark, root)
    if subdirs and not all("=" in d for d in subdirs):
        return _union_named_tables(spark, root, subdirs, schema, parts[0])
    reader = spark.read
    if schema is not None:
        fields = [f for f in schema.fields if f.name not in parts]
        reader = reader.schema(T.StructType(
            fields + [T.StructField(c, T.StringType()) for c in parts]))
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(root)


def _union_named_tables(spark: SparkSession, root: str, tables: list[str],
                        schema: T.StructType | None, name_col: str) -> DataFrame:
    """Per-project tables stored as ``root/<project>/``: one scan over all of
    them, the project taken from each file's folder name."""
    paths = [f"{root.rstrip('/')}/{t}" for t in tables]
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    df = reader.parquet(*paths)
    folder = F.regexp_extract(df["_metadata.file_path"], r"/([^/]+)/[^/]+$", 1)
    return df.withColumn(name_col, F.url_decode(folder))
