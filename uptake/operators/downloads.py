"""Download-event rollups: the daily table and the checks built on it.

The daily table is the one model every report reads.  It is a single scan
(nested columns pruned to the six leaves it needs) and a single shuffle: Spark
runs the count as a partial aggregate in each task before the exchange, so a
hot project that holds a large share of all rows never reaches one task as
raw rows.  The digest id is computed after aggregation, once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from uptake.functions.columns import python_minor, surrogate_key, week_start

DAILY_KEYS = ["download_date", "system_name", "system_release", "version", "project",
              "country_code", "cpu", "python_version"]

DAILY_COLUMNS = ["id"] + DAILY_KEYS + ["daily_download_sum"]

# Precision of the distinct-count sketches: 2^12 registers, about 1.6% standard
# error; small sets are counted exactly by the sketch's list mode.
SKETCH_LG_K = 12


def download_dimensions(events: DataFrame) -> DataFrame:
    """Project raw events onto the eight daily dimensions.

    ``download_date`` is the UTC date of ``timestamp``; nested leaves are NULL
    when they or an enclosing struct are NULL.
    """
    return events.select(
        F.to_date("timestamp").alias("download_date"),
        F.col("details.system.name").alias("system_name"),
        F.col("details.system.release").alias("system_release"),
        F.col("file.version").alias("version"),
        F.col("project"),
        F.col("country_code"),
        F.col("details.cpu").alias("cpu"),
        python_minor(F.col("details.python")).alias("python_version"),
    )


def with_daily_id(daily: DataFrame) -> DataFrame:
    """Add the digest ``id`` over the eight keys and order the columns."""
    return daily.select(surrogate_key(*DAILY_KEYS).alias("id"), *DAILY_KEYS,
                        F.col("daily_download_sum").cast("long").alias("daily_download_sum"))


def daily_stats(events: DataFrame) -> DataFrame:
    """Count downloads per day and eight dimensions; NULL keys form groups.

    Identical rows are real repeat downloads and all count.  ``id`` is the MD5
    of the non-NULL keys joined by ``|`` (distinct groups may share it).
    """
    counts = (download_dimensions(events)
              .groupBy(*DAILY_KEYS)
              .agg(F.count(F.lit(1)).alias("daily_download_sum")))
    return with_daily_id(counts)


def python_minor_versions(events: DataFrame) -> DataFrame:
    """Each raw ``details.python`` value (NULL and empty included), its minor
    version and how many downloads carry it."""
    return (events.groupBy(F.col("details.python").alias("python"))
            .agg(F.count(F.lit(1)).alias("downloads"))
            .select("python", python_minor("python").alias("python_version"), "downloads"))


def daily_id_collisions(daily: DataFrame) -> DataFrame:
    """Ids carried by two or more daily groups, with the groups' total."""
    return (daily.groupBy("id")
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.sum("daily_download_sum").cast("long").alias("downloads"))
            .where(F.col("groups") > 1))


def _distinct_estimate(c: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), SKETCH_LG_K))


def approx_distinct_versions(events: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL ``file.version`` values per project and day.

    One mergeable HLL sketch per group, built partially in every task, so the
    shuffle carries a few kilobytes per group whatever the group's size.
    """
    return (events.select("project", F.to_date("timestamp").alias("download_date"),
                          F.col("file.version").alias("version"))
            .groupBy("project", "download_date")
            .agg(F.coalesce(_distinct_estimate("version"), F.lit(0)).cast("long").alias("versions")))


def approx_country_reach(events: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL countries per project and Monday week."""
    return (events.select("project", week_start("timestamp").alias("week_start_date"),
                          "country_code")
            .groupBy("project", "week_start_date")
            .agg(F.coalesce(_distinct_estimate("country_code"), F.lit(0)).cast("long")
                 .alias("countries")))


def version_adoption(events: DataFrame, first_days: int = 7) -> DataFrame:
    """How fast each release of each project is picked up: per (project,
    version) the first UTC day it was downloaded, downloads in its first
    ``first_days`` days (that day included) and in total.

    Raw rows are first counted per (project, version, day), combined
    map-side; the first day is then a window minimum over those day rows (at
    most one row per day of a release's life, whatever its download count).
    """
    per_day = (events.select("project", F.col("file.version").alias("version"),
                             F.to_date("timestamp").alias("day"))
               .groupBy("project", "version", "day").agg(F.count(F.lit(1)).alias("n")))
    release = Window.partitionBy("project", "version")
    dated = per_day.withColumn("first_day", F.min("day").over(release))
    early = F.when(F.datediff(F.col("day"), F.col("first_day")) < first_days, F.col("n"))
    return (dated.groupBy("project", "version", "first_day")
            .agg(F.coalesce(F.sum(early), F.lit(0)).cast("long").alias("first_week_downloads"),
                 F.sum("n").cast("long").alias("downloads")))


def ci_download_share(events: DataFrame) -> DataFrame:
    """Per project and Monday week: all downloads, those made from CI systems
    (``details.ci`` true) and their share, separating automated from human
    adoption."""
    return (events.select("project", week_start("timestamp").alias("week_start_date"),
                          F.coalesce(F.col("details.ci"), F.lit(False)).alias("ci"))
            .groupBy("project", "week_start_date")
            .agg(F.count(F.lit(1)).alias("downloads"),
                 F.count(F.when(F.col("ci"), 1)).alias("ci_downloads"))
            .withColumn("ci_share", F.col("ci_downloads") / F.col("downloads")))
