"""Download landing and serving jobs.

Range scans, incremental landing per project, the unified downloads table,
the stored daily table, serving copies, per-day exports and day-window
backfills.  Jobs that write keep everything under a fresh run folder in the
shared root (``spark.checkpoint.dir``) unless given ``work_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators import downloads as dl
from uptake.operators import incremental as inc
from uptake.plans import config
from uptake.schemas import DOWNLOAD_SCHEMA, flatten_structs, leaf_paths
from uptake.session import new_run_dir
from uptake.sources import fs, landing, scans, sinks
from uptake.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_downloads")


def scan_project_range(spark: SparkSession, data_dir: str, project: str = "quillkit",
                       start=dt.datetime(2024, 12, 31), end=None) -> DataFrame:
    """One project's events in ``[start, end)`` (24 hours by default), leaves flattened."""
    return flatten_structs(scans.scan_project_range(_events(spark, data_dir), project, start, end))


def scan_projects_window(spark: SparkSession, data_dir: str,
                         projects=config.DOWNLOAD_PROJECTS + ("quillkit",),
                         start=dt.datetime(2024, 12, 1), end=dt.datetime(2025, 1, 1)) -> DataFrame:
    """Listed projects' events in ``[start, end)``, leaves flattened."""
    return flatten_structs(scans.scan_projects_window(_events(spark, data_dir), list(projects),
                                                      start, end))


def scan_calendar_days(spark: SparkSession, data_dir: str, project: str = "quillkit",
                       first=dt.date(2024, 12, 30), last=dt.date(2025, 1, 5)) -> DataFrame:
    """One project's events on calendar days ``first..last``, leaves flattened."""
    return flatten_structs(scans.scan_calendar_days(_events(spark, data_dir), project, first, last))


def _landing_result(df: DataFrame) -> DataFrame:
    return flatten_structs(df.drop("load_id"))


def ingest_downloads_incremental(spark: SparkSession, data_dir: str,
                                 projects=config.DOWNLOAD_PROJECTS,
                                 start=config.DEFAULT_START,
                                 ends=(config.FIRST_LOAD_END, config.LATEST_LOAD_END),
                                 work_dir: str | None = None) -> DataFrame:
    """Land the configured projects incrementally, one run per end bound, into a
    fresh landing table; return the whole landing table afterwards."""
    root = f"{work_dir or new_run_dir(spark, 'ingest')}/landing"
    src = _events(spark, data_dir)
    for end in ends:
        landing.ingest_incremental(spark, src, root, list(projects), start, end)
    return _landing_result(landing.read_landing(spark, root, src.schema))


def backfill_daily_windows(spark: SparkSession, data_dir: str,
                           projects=config.DOWNLOAD_PROJECTS,
                           cursor=dt.datetime(2025, 1, 20, 7, 30, 0, 123456),
                           now=dt.datetime(2025, 2, 2, 18, 0), windows_per_job: int | None = 1,
                           work_dir: str | None = None) -> DataFrame:
    """Backfill the projects from ``cursor`` to ``now`` in 24-hour windows."""
    root = work_dir or new_run_dir(spark, "backfill")
    return backfill_windows(spark, _events(spark, data_dir), list(projects), cursor, now, root,
                            windows_per_job)


def backfill_windows(spark: SparkSession, src: DataFrame, projects: list[str], cursor: dt.datetime,
                     now: dt.datetime, root: str, windows_per_job: int | None = None) -> DataFrame:
    """Land ``[cursor, now)`` in consecutive 24-hour windows anchored at the cursor.

    Windows are landed ``windows_per_job`` at a time (all at once when None):
    one scan assigns each row its window index by arithmetic and writes each
    window as its own partition (dynamic overwrite, so a restart rewrites a
    window rather than doubling it), and the cursor is stored after each such
    write.  A restart resumes at the first unfinished window.  Fewer, larger
    jobs cost less; smaller ones lose less work on a failure.  Returns one row
    per window with the rows landed in it.
    """
    state_path = f"{root}/_cursor"
    stored = fs.read_text(spark, state_path)
    resume = cursor
    if stored:
        # Restart from the start of the window holding the stored cursor, so a
        # window that an earlier, shorter run cut at its ``now`` is rewritten whole.
        done = (dt.datetime.fromisoformat(stored.strip()) - cursor) // dt.timedelta(days=1)
        resume = cursor + dt.timedelta(days=max(done, 0))
    windows = inc.day_windows(spark, cursor, now)
    step = dt.timedelta(days=windows_per_job) if windows_per_job else now - resume
    lo = resume
    while lo < now:
        hi = min(lo + step, now)
        rows = (scans.scan_projects_window(src, projects, lo, hi)
                .withColumn("window_index", inc.window_index("timestamp", cursor)))
        sinks.write_partitions(rows, f"{root}/landed", ["window_index"])
        fs.write_text(spark, state_path, hi.isoformat())
        lo = hi
    landed_schema = T.StructType(src.schema.fields + [T.StructField("window_index", T.IntegerType())])
    landed = spark.read.schema(landed_schema).parquet(f"{root}/landed") \
        if fs.exists(spark, f"{root}/landed") else None
    if landed is None:
        return windows.withColumn("downloads", F.lit(0).cast("long"))
    counts = landed.groupBy("window_index").agg(F.count(F.lit(1)).alias("downloads"))
    return (windows.join(counts, "window_index", "left")
            .select("window_index", "window_start", "window_end",
                    F.coalesce("downloads", F.lit(0)).cast("long").alias("downloads")))


def export_daily_parquet(spark: SparkSession, data_dir: str, project: str = "quillkit",
                         first=dt.date(2024, 12, 20), last=dt.date(2025, 1, 10),
                         work_dir: str | None = None) -> DataFrame:
    """Export one project's days as gzip Parquet and report rows per day."""
    root = f"{work_dir or new_run_dir(spark, 'export')}/export"
    return sinks.export_daily_parquet(_events(spark, data_dir), project, first, last, root)


def publish_serving_tables(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Publish daily, weekly and refresh-date serving tables; report their sizes."""
    root = f"{work_dir or new_run_dir(spark, 'serving')}/serving"
    return sinks.publish_serving(dl.daily_stats(_events(spark, data_dir)), root)


def run_download_assets(spark: SparkSession, data_dir: str, projects=config.DOWNLOAD_PROJECTS,
                        start=config.DEFAULT_START, end=config.LATEST_LOAD_END,
                        work_dir: str | None = None) -> DataFrame:
    """The whole download flow once: land incrementally, unify the landing
    tables, rebuild the daily table, publish the serving tables.

    Stages run in order and each starts only after the one before returned;
    an exception stops the flow.  Every stage is idempotent (landing rewrites
    its own load, later stages replace their outputs), so resuming after a
    stop is rerunning the flow with the same ``work_dir``.
    Returns the published daily table.
    """
    work = work_dir or new_run_dir(spark, "assets")
    src = _events(spark, data_dir)
    landing.ingest_incremental(spark, src, f"{work}/landing", list(projects), start, end)
    unified = landing.read_landing(spark, f"{work}/landing", src.schema)
    sinks.write_version(unified.select(*src.columns), f"{work}/downloads")
    downloads = sinks.read_current(spark, f"{work}/downloads", src.schema)
    sinks.write_version(dl.daily_stats(downloads), f"{work}/daily")
    daily = sinks.read_current(spark, f"{work}/daily")
    sinks.publish_serving(daily, f"{work}/serving")
    return sinks.read_current(spark, f"{work}/serving/daily")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the input tables (DuckDB dialect).

def _flat_select() -> str:
    cols = []
    for f in DOWNLOAD_SCHEMA.fields:
        if isinstance(f.dataType, T.StructType):
            for path in leaf_paths(f.dataType, (f.name,)):
                cols.append(f"{'.'.join(path)} AS {'_'.join(path)}")
        else:
            cols.append(f'"{f.name}"')
    return ", ".join(cols)


FLAT_DOWNLOAD_COLUMNS_SQL = _flat_select()

SCAN_PROJECT_RANGE_SQL = f"""
SELECT {FLAT_DOWNLOAD_COLUMNS_SQL} FROM file_downloads
WHERE project = 'quillkit' AND "timestamp" >= TIMESTAMP '2024-12-31 00:00:00'
  AND "timestamp" < TIMESTAMP '2025-01-01 00:00:00'
"""

SCAN_PROJECTS_WINDOW_SQL = f"""
SELECT {FLAT_DOWNLOAD_COLUMNS_SQL} FROM file_downloads
WHERE project IN ('quillkit', 'xelxel-ext', 'procorzen', 'tesdyn-core', 'staondflo-cli')
  AND "timestamp" >= TIMESTAMP '2024-12-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-01-01 00:00:00'
"""

SCAN_CALENDAR_DAYS_SQL = f"""
SELECT {FLAT_DOWNLOAD_COLUMNS_SQL} FROM file_downloads
WHERE project = 'quillkit'
  AND CAST("timestamp" AS DATE) BETWEEN DATE '2024-12-30' AND DATE '2025-01-05'
"""

INGEST_DOWNLOADS_INCREMENTAL_SQL = f"""
SELECT {FLAT_DOWNLOAD_COLUMNS_SQL}, file.project AS landing_project FROM file_downloads
WHERE file.project IN ('quillkit', 'xelxel-ext', 'procorzen', 'tesdyn-core', 'staondflo-cli')
  AND "timestamp" > TIMESTAMP '2024-09-01 00:00:00' AND "timestamp" <= TIMESTAMP '2025-02-03 00:00:00'
"""

BACKFILL_DAILY_WINDOWS_SQL = """
WITH w AS (
  SELECT CAST(i AS INTEGER) AS window_index,
         TIMESTAMP '2025-01-20 07:30:00.123456' + i * INTERVAL 1 DAY AS window_start,
         least(TIMESTAMP '2025-01-20 07:30:00.123456' + (i + 1) * INTERVAL 1 DAY,
               TIMESTAMP '2025-02-02 18:00:00') AS window_end
  FROM range(0, 14) t(i)
  WHERE TIMESTAMP '2025-01-20 07:30:00.123456' + i * INTERVAL 1 DAY < TIMESTAMP '2025-02-02 18:00:00')
SELECT window_index, window_start, window_end,
       CAST((SELECT count(*) FROM file_downloads
             WHERE project IN ('quillkit', 'xelxel-ext', 'procorzen', 'tesdyn-core', 'staondflo-cli')
               AND "timestamp" >= window_start AND "timestamp" < window_end) AS BIGINT) AS downloads
FROM w
"""

EXPORT_DAILY_PARQUET_SQL = """
SELECT project, CAST("timestamp" AS DATE) AS download_date, CAST(count(*) AS BIGINT) AS row_count
FROM file_downloads
WHERE project = 'quillkit'
  AND CAST("timestamp" AS DATE) BETWEEN DATE '2024-12-20' AND DATE '2025-01-10'
GROUP BY ALL
"""
