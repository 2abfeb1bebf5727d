"""Structured Streaming load of repository events, one table per type.

Ids that were seen live in the stream's state, so a repeated listing is dropped
without reading what is stored.  The table is written by Spark's file sink:
readers see only the files of completed micro-batches, so a replayed one neither
doubles an event nor leaves rows of its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from uptake.functions.columns import utc_from_iso
from uptake.sources import fs

EVENT_SOURCE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("actor", T.StructType([T.StructField("id", T.LongType()),
                                         T.StructField("login", T.StringType())])),
    T.StructField("repo", T.StructType([T.StructField("id", T.LongType()),
                                        T.StructField("name", T.StringType())])),
    T.StructField("payload", T.StringType()), T.StructField("public", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

STORED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("actor_login", T.StringType()), T.StructField("repo_name", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("type", T.StringType()),
])


def event_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SOURCE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def parsed_events(events: DataFrame) -> DataFrame:
    return events.select("id", "type", utc_from_iso("created_at").alias("created_at"),
                         F.col("actor.login").alias("actor_login"),
                         F.col("repo.name").alias("repo_name"), "payload")


def unseen_events(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each event of the stream once, by id.

    Without ``lateness`` every id is remembered for good and no event is too
    late.  With it, such as ``"30 days"``, ids are forgotten once the newest
    creation time is that far ahead, which bounds the state; events that
    arrive later still are dropped.
    """
    rows = parsed_events(stream)
    if lateness is None:
        return rows.dropDuplicates(["id"])
    timed = rows.withColumn("_event_time", F.try_to_timestamp(F.concat(F.col("created_at").cast("string"), F.lit("Z"))))
    return timed.withWatermark("_event_time", lateness).dropDuplicatesWithinWatermark(["id"]).drop("_event_time")


def stream_repo_events(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                       lateness: str | None = None) -> StreamingQuery:
    """Append each unseen event once to the table of its type."""
    writer = (unseen_events(stream, lateness).select(*STORED_SCHEMA.names).writeStream.format("parquet")
              .option("path", root).option("checkpointLocation", checkpoint).partitionBy("type"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    if not fs.exists(spark, root):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(root)
