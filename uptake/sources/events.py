"""Repository-event store: incremental loads by creation time, one table per
event type, and normalisation of the open JSON payloads.

The store is one Parquet dataset partitioned by ``type``.  A run reads events
at or after the stored cursor (inclusive, so events sharing the cursor second
are not lost), drops ids it already stored (so a rerun, or a restart after a
half-written run, adds nothing twice, even if an event is listed again with
another creation time), appends, and only then stores the new cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions.columns import utc_from_iso
from uptake.operators import github as gh
from uptake.operators import incremental as inc
from uptake.operators.merge import latest_per_key
from uptake.operators.nested import normalize_nested
from uptake.sources import fs, sinks

STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("actor_login", T.StringType()), T.StructField("repo_name", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("type", T.StringType())])


def read_events(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root.rstrip('/')}/events"
    if not fs.exists(spark, path):
        return None
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def stored_cursor(spark: SparkSession, root: str):
    text = fs.read_text(spark, f"{root.rstrip('/')}/_cursor")
    return dt.datetime.fromisoformat(text.strip()) if text else None


def without_stored(batch: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """The rows of a batch whose keys are not stored yet.

    Ids grow with time, so the batch's range of ids lets the scan of the stored
    keys skip most older files by their statistics.
    """
    if stored is None:
        return batch
    least, most = batch.agg(F.min("id"), F.max("id")).first()
    return batch.join(stored.where(F.col("id").between(least, most)).select(*keys), keys, "left_anti")


def load_events(spark: SparkSession, src: DataFrame, root: str,
                initial: str = "1970-01-01T00:00:00Z") -> int:
    """One incremental run; returns the number of events added."""
    root = root.rstrip("/")
    last = stored_cursor(spark, root)
    if last is None:
        last = spark.range(1).select(utc_from_iso(F.lit(initial))).first()[0]
    rows = gh.event_rows(src)
    batch = without_stored(inc.cursor_filter(rows, "created_at", last, None, "max"), read_events(spark, root), ["id"])
    batch = sinks.written_once(latest_per_key(batch, ["id"], ["fetched_at"]).select(*STORE_SCHEMA.names), "new_events")
    added = batch.count()
    if added:
        batch.write.mode("append").partitionBy("type").parquet(f"{root}/events")
        new_last = inc.advance_cursor(batch, "created_at", last).first()["cursor"]
        fs.write_text(spark, f"{root}/_cursor", new_last.isoformat())
    return added


def payload_schema(events: DataFrame, payload_col: str = "payload") -> str | None:
    """A struct type (DDL) covering every payload, inferred in one distributed
    aggregation over the parsed JSON; ``None`` when no payload parses."""
    inferred = events.select(F.schema_of_variant_agg(F.try_parse_json(payload_col))).first()[0]
    if not inferred or not inferred.startswith("OBJECT<"):
        return None
    return inferred.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")


def normalize_events(events: DataFrame, max_nesting: int = 2) -> dict[str, DataFrame]:
    """Events with the payload parsed into columns (``payload__a__b``) and its
    lists split into child tables, at most ``max_nesting`` levels; anything
    deeper stays JSON text.  Child tables carry the event ``id``.  Accepts raw
    listed events or rows of the event store."""
    rows = gh.event_rows(events) if "actor" in events.columns else events
    rows = sinks.written_once(latest_per_key(rows, ["id"], ["fetched_at"]), "latest_events")
    ddl = payload_schema(rows)
    if ddl is not None:
        rows = rows.withColumn("payload", F.from_json("payload", ddl))
    return normalize_nested(rows, "events", ["id"], max_nesting=max_nesting)
