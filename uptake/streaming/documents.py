"""Structured Streaming load of issue and pull-request documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from uptake.sources.documents import latest_unless_stored, merge_documents


def stream_issue_documents(stream: DataFrame, root: str, checkpoint: str, name: str = "documents",
                           available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch by key into the tables under ``root``.

    Comments and reactions of a reloaded document are replaced.  Neither the
    order of arrival nor a replayed micro-batch changes the result.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_documents(latest_unless_stored(batch, root, name), root, name)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
