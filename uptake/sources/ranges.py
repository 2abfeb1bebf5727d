"""Reading a database table in ranges: in parallel without given bounds, and only
where a stored copy differs from it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.sources.sinks import read_current, write_version, written_once

#: Reads the rows of the source that meet a condition, as a query of its own.
RangeReader = Callable[[Column], DataFrame]
#: A sketch of the values is off by at most one part in so many of the rows.
SKETCH_ACCURACY = 10_000
#: Keys of a coarse range, and of the fine ones that a differing coarse range is cut into.
COARSE_KEYS, FINE_KEYS = 65_536, 256


def split_points(table: DataFrame, column: str, count: int) -> list:
    """Values that cut the rows into at most ``count`` ranges of about the same size.

    A quantile sketch finds them in one pass over the column (numbers, dates or
    times).  A value that fills several ranges by itself is one split point.
    """
    if count < 2:
        return []
    shares = [i / count for i in range(1, count)]
    found = table.agg(F.percentile_approx(column, shares, SKETCH_ACCURACY * count)).first()[0]
    return sorted(set(found or []))


def range_conditions(column: str, points: list) -> list[Column]:
    """One condition per range between split points, each with its upper end, and one for NULL.
    Every row meets exactly one."""
    value = F.col(column)

    def literal(point) -> Column:
        return F.lit(point.isoformat(sep=" ")).cast("timestamp_ntz") if isinstance(point, dt.datetime) else F.lit(point)

    ends = [literal(p) for p in points]
    inner = [(value > low) & (value <= high) for low, high in zip(ends, ends[1:])]
    outer = [value <= ends[0], *inner, value > ends[-1]] if ends else [value.isNotNull()]
    return [*outer, value.isNull()]


def read_in_ranges(read: RangeReader, column: str, points: list) -> DataFrame:
    """The whole table, each range read by a query of its own, with its number as ``range_no``."""
    parts = [read(c).withColumn("range_no", F.lit(i)) for i, c in enumerate(range_conditions(column, points))]
    return reduce(DataFrame.unionByName, parts)


def range_sizes(rows: DataFrame, column: str) -> DataFrame:
    """Smallest and greatest value and number of rows of each range that has any, numbered in order."""
    sizes = rows.groupBy("range_no").agg(F.min(column).alias("lower"), F.max(column).alias("upper"), F.count("*").alias("row_count"))
    # At most one row per range, so sorting them all in one place is cheap.
    found = sorted(r["range_no"] for r in sizes.select("range_no").collect())
    number = F.array_position(F.array(*map(F.lit, found or [0])), F.col("range_no")) - 1
    return sizes.select(number.cast("int").alias("range_no"), "lower", "upper", "row_count")


def _fingerprints(rows: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    value = F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in columns]).cast("decimal(20,0)")
    return (rows.groupBy(F.floor(F.col(key) / width).cast("long").alias("_range"))
            .agg(F.count("*").alias("rows"), F.sum(value).alias("fingerprint")))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, width: int) -> DataFrame:
    """Ranges of ``width`` keys whose rows aren't the same on both sides."""
    a, b = (_fingerprints(side, key, source.columns, width) for side in (source, copy))
    joined = a.alias("a").join(b.alias("b"), "_range", "full")
    same = (F.col("a.rows") == F.col("b.rows")) & (F.col("a.fingerprint") == F.col("b.fingerprint"))
    return joined.where(~F.coalesce(same, F.lit(False))).select("_range")


def mirror_table(source: DataFrame, key: str, target: str) -> DataFrame:
    """Bring the stored copy at ``target`` in line with ``source`` and report what differed.

    Both sides are summed up by ranges of their whole-number ``key``, coarse ones
    first and fine ones only within those that differ.  Whole rows are read
    from the source only in fine ranges that differ; the copy keeps all others.
    Returns the key of each row that was inserted, deleted or changed, and which.
    Values are compared exactly, NULL equals NULL only, and NaN equals NaN.
    """
    spark = source.sparkSession
    copy = read_current(spark, target)
    copy = source.limit(0) if copy is None else copy.select(*source.columns)

    def within(rows: DataFrame, ranges: DataFrame, width: int, how: str = "left_semi") -> DataFrame:
        return rows.join(ranges, F.floor(F.col(key) / width).cast("long") == F.col("_range"), how)

    coarse = written_once(differing_ranges(source, copy, key, COARSE_KEYS), "coarse-ranges")
    fine = written_once(differing_ranges(*(within(side, coarse, COARSE_KEYS) for side in (source, copy)), key, FINE_KEYS), "fine-ranges")
    fresh = written_once(within(source, fine, FINE_KEYS), "differing-rows")
    row = F.struct(*[F.col(f"`{c}`") for c in source.columns])
    new, old = (side.select(F.col(key), row.alias(name)) for side, name in ((fresh, "new"), (within(copy, fine, FINE_KEYS), "old")))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    report = written_once(new.join(old, key, "full").select(key, change.alias("change")).where("change is not null"), "differences")
    if not fine.isEmpty():
        write_version(within(copy, fine, FINE_KEYS, "left_anti").unionByName(fresh), target)
    return report
