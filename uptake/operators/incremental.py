"""Cursors and incremental selection.

A cursor is a column plus a last value remembered between runs.  Marks are
always derived from data that is already stored, so a crash between writing
data and remembering the cursor can never skip rows.  Only cursor values (one
per configured project at most) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from uptake.functions.columns import as_col, ts_lit
from uptake.session import new_run_dir


def high_water_marks(spark: SparkSession, landed: DataFrame | None, projects: list[str],
                     default_start, project_col: str = "file.project",
                     ts_col: str = "timestamp") -> DataFrame:
    """Latest stored timestamp for each configured project, else ``default_start``.

    The project list is configuration (small); landed rows are aggregated per
    project before the join, so only one row per project crosses the shuffle.
    """
    names = sorted(set(projects))
    wanted = spark.createDataFrame([(p,) for p in names], "project string")
    if landed is None:
        return wanted.select("project", ts_lit(default_start).alias("mark"))
    latest = (landed.where(F.col(project_col).isin(names))
              .groupBy(F.col(project_col).alias("project"))
              .agg(F.max(ts_col).alias("latest")))
    return (wanted.join(F.broadcast(latest), "project", "left")
            .select("project", F.coalesce("latest", ts_lit(default_start)).alias("mark")))


def select_after_marks(src: DataFrame, marks: list[tuple[str, dt.datetime]], end,
                       project_col: str = "file.project", ts_col: str = "timestamp") -> DataFrame:
    """Rows of each project with ``mark < ts <= end``.

    ``marks`` is the collected (project, mark) list, one row per configured
    project, and is broadcast.  The project list and the overall time range are
    literals, so the Parquet scan skips row groups outside them.
    """
    if not marks:
        return src.limit(0)
    lo = min(m for _, m in marks)
    table = src.sparkSession.createDataFrame(marks, "_project string, _mark timestamp_ntz")
    in_range = (as_col(project_col).isin([p for p, _ in marks])
                & (F.col(ts_col) > ts_lit(lo)) & (F.col(ts_col) <= ts_lit(end)))
    return (src.where(in_range)
            .join(F.broadcast(table), (as_col(project_col) == F.col("_project"))
                  & (F.col(ts_col) > F.col("_mark")))
            .drop("_project", "_mark"))


def cursor_filter(df: DataFrame, cursor: Column | str, last=None, end=None,
                  direction: str = "max") -> DataFrame:
    """Keep rows whose cursor lies between ``last`` and ``end``.

    ``max`` keeps ``last <= c < end``; ``min`` keeps ``end < c <= last``.  Each
    bound applies on its own and a missing one leaves that side open; a NULL
    cursor never matches.
    """
    c = as_col(cursor)
    cond = c.isNotNull()
    if direction == "max":
        if last is not None:
            cond = cond & (c >= _lit_like(last))
        if end is not None:
            cond = cond & (c < _lit_like(end))
    elif direction == "min":
        if last is not None:
            cond = cond & (c <= _lit_like(last))
        if end is not None:
            cond = cond & (c > _lit_like(end))
    else:
        raise ValueError(f"direction must be 'max' or 'min', not {direction!r}")
    return df.where(cond)


def _lit_like(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, dt.datetime):
        return ts_lit(v)
    return F.lit(v)


def cursor_dedup(batch: DataFrame, previous: DataFrame, cursor: Column | str, last,
                 key: str = "id") -> DataFrame:
    """Drop batch rows that an inclusive lower bound reads again.

    ``previous`` holds the rows loaded by the last run; of those, only the keys
    whose cursor equals ``last`` can be read again, so only that slice is used
    in the anti join.
    """
    c = as_col(cursor)
    seen = previous.where(c == _lit_like(last)).select(key).distinct()
    return batch.join(seen, key, "left_anti")


def advance_cursor(batch: DataFrame, cursor: Column | str, old=None,
                   direction: str = "max", value_type: T.DataType = T.TimestampNTZType(),
                   aggregate=None) -> DataFrame:
    """One row with the next run's cursor: the greatest (or least) cursor value of
    the batch combined with the old value; an empty batch keeps the old value.

    ``aggregate`` replaces the built-in choice with a caller's aggregate
    (a function from the cursor Column to an aggregate Column, e.g. a
    percentile); its result is taken as is, or the old value when NULL.
    """
    c = as_col(cursor)
    if isinstance(old, Column):
        old_col = old
    elif isinstance(old, dt.datetime):
        old_col = ts_lit(old).cast(value_type)
    else:
        old_col = F.lit(old).cast(value_type)
    if aggregate is not None:
        return batch.agg(aggregate(c).alias("_new")).select(
            F.coalesce(F.col("_new").cast(value_type), old_col).alias("cursor"))
    if direction == "max":
        agg, pick = F.max(c), F.greatest
    elif direction == "min":
        agg, pick = F.min(c), F.least
    else:
        raise ValueError(f"direction must be 'max' or 'min', not {direction!r}")
    return batch.agg(agg.alias("_new")).select(pick(F.col("_new"), old_col).alias("cursor"))


def cursor_ordered_chunks(df: DataFrame, cursor: str, last=None, direction: str = "max",
                          row_order: list[str] | None = None, chunk_size: int = 50000,
                          chunks: int | None = None) -> DataFrame:
    """Rows from the cursor on, in cursor order (ties by ``row_order``), numbered
    with their 1-based position and chunk.  With ``chunks`` only the first
    ``chunks * chunk_size`` rows are kept: the limit counts chunks, not rows.
    ``min`` reverses the order.
    """
    rows = cursor_filter(df, cursor, last, None, direction)
    order = [cursor] + list(row_order or [])
    if direction == "min":
        sort_cols = [F.col(c).desc_nulls_last() for c in order]
    else:
        sort_cols = [F.col(c).asc_nulls_last() for c in order]
    if chunks is not None:
        rows = rows.orderBy(*sort_cols).limit(chunks * chunk_size)
    # A global ordinal needs one ordered pass; the sort is range-partitioned
    # and the numbering uses per-partition offsets (zipWithIndex-style), so no
    # single task holds all rows.
    ordered = rows.orderBy(*sort_cols)
    numbered = global_position(ordered)
    return numbered.withColumn("chunk", F.floor((F.col("position") - 1) / chunk_size).cast("long") + 1)


def global_position(ordered: DataFrame) -> DataFrame:
    """1-based position of each row of a sorted DataFrame.

    The rows are sorted once and written under the shared folder with their
    partition and their place in it; positions come from that one copy.  Sorting
    again for the partition sizes could split the rows at other borders.  Only
    one row per partition is aggregated and broadcast, so no task ever holds
    more than its own partition.
    """
    spark = ordered.sparkSession
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"))
    path = new_run_dir(spark, "ordered")
    tagged.write.parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)
    local = stored.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(*ordered.columns,
                    (F.col("_offset") + F.col("_local") + 1).cast("long").alias("position")))


def rank_in_groups(df: DataFrame, group_cols: list[str], order: list[Column]) -> DataFrame:
    """``rank`` (1-based ``row_number``) of each row within its group, with no
    limit on group size.

    A window would put a whole group in one task; instead rows are sorted
    globally by group and order (range partitioning spreads a large group over
    many tasks), numbered with ``global_position``, and each row's rank is its
    position minus the first position of its group.  The per-group first
    positions are an aggregate (one row per group) joined back; adaptive
    execution broadcasts it when small and splits skewed partitions otherwise.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols]
    pos = global_position(df.orderBy(*keys, *order))
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    first = (pos.groupBy(*[F.col(c).alias(r) for c, r in zip(group_cols, renamed)])
             .agg(F.min("position").alias("_first")))
    cond = None
    for c, r in zip(group_cols, renamed):
        term = F.col(c).eqNullSafe(F.col(r))
        cond = term if cond is None else cond & term
    return (pos.join(first, cond)
            .select(*df.columns, (F.col("position") - F.col("_first") + 1).cast("int").alias("rank")))


def day_windows(spark: SparkSession, cursor: dt.datetime, now: dt.datetime) -> DataFrame:
    """Consecutive 24-hour windows from ``cursor`` (anchored at its time of day)
    up to ``now``: ``[cursor + i days, min(cursor + (i + 1) days, now))``.
    Zone-less arithmetic, so no daylight-saving shift can enter."""
    count = max(0, -(-(now - cursor) // dt.timedelta(days=1)))
    c, n = ts_lit(cursor), ts_lit(now)
    return (spark.range(count).select(F.col("id").cast("int").alias("window_index"))
            .select("window_index",
                    (c + F.make_dt_interval(F.col("window_index"))).alias("window_start"),
                    F.least(c + F.make_dt_interval(F.col("window_index") + 1), n).alias("window_end")))


def window_index(ts: Column | str, cursor: dt.datetime) -> Column:
    """Index of the 24-hour window (anchored at ``cursor``) holding ``ts``."""
    micros = F.timestamp_diff("MICROSECOND", ts_lit(cursor), as_col(ts))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def late_rows_behind_mark(landed: DataFrame, batch: DataFrame,
                          project_col: str = "file.project", ts_col: str = "timestamp") -> DataFrame:
    """Rows of a new batch that an incremental load would skip: those at or
    before the latest timestamp already landed for their project.  Counted per
    project and UTC day; projects with nothing landed have no mark."""
    marks = (landed.where(as_col(project_col).isNotNull())
             .groupBy(as_col(project_col).alias("project"))
             .agg(F.max(ts_col).alias("mark")))
    rows = batch.select(as_col(project_col).alias("project"), F.col(ts_col).alias("ts"))
    return (rows.join(marks, "project")
            .where(F.col("ts") <= F.col("mark"))
            .groupBy("project", F.to_date("ts").alias("download_date"))
            .agg(F.count(F.lit(1)).alias("late")))
