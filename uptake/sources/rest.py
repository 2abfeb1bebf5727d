"""Paged REST extraction as a table-to-table expansion.

A request table is expanded into a response-page table level by level: the
transport turns a table of requests into a table of responses, and the
paginator derives the next level's requests from the responses with column
expressions (page numbers, offsets, cursors or links read from the body or
headers).  Paging is sequential only within one request chain; all chains
advance together, one distributed step per page depth.  When the first page
reports the number of pages, every remaining page is requested in the next
step at once (``explode(sequence(...))``).

Each level's responses are written before they are used, so a retried task
never repeats a request whose answer was already landed, and the frontier
is never recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_COLUMNS = ["request_id", "page", "url", "cursor"]

Transport = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Paginator:
    """How the next page is found.

    ``kind`` is one of ``single``, ``page_number``, ``offset``, ``cursor``,
    ``json_link`` or ``header_link``.  ``total_path`` names the JSON path of
    the page count (``page_number``) or item count (``offset``);
    ``records_path`` the record list, whose emptiness ends a chain;
    ``next_path`` the JSON path of the next cursor or link.  ``stop`` is a SQL
    condition on a response that ends its chain, such as a record older than
    the stored cursor; with it pages are asked for one after the other.
    """
    kind: str = "single"
    total_path: str | None = None
    records_path: str | None = None
    next_path: str | None = None
    limit: int = 100
    stop: str | None = None

    def next_requests(self, responses: DataFrame, level: int) -> DataFrame:
        ok = responses.where(F.col("status").between(200, 299))
        if self.stop:
            ok = ok.where(~F.coalesce(F.expr(self.stop), F.lit(False)))
        body = F.col("body")
        nonempty = F.lit(True)
        if self.records_path:
            n = F.json_array_length(F.get_json_object(body, self.records_path))
            nonempty = F.coalesce(n > 0, F.lit(False))
        base = ok.select("request_id", "page", "url", "cursor", "body", "headers") \
            if "headers" in ok.columns else ok.select(
                "request_id", "page", "url", "cursor", "body",
                F.lit(None).cast("map<string,string>").alias("headers"))
        if self.kind == "single":
            return base.limit(0).select(*REQUEST_COLUMNS)
        if self.kind in ("page_number", "offset"):
            total = (F.get_json_object(body, self.total_path).try_cast("long")
                     if self.total_path else F.lit(None).cast("long"))
            pages = total if self.kind == "page_number" else F.ceil(total / F.lit(self.limit))
            known = base.where(pages > 1)
            one_by_one = (F.col("page") + 1 < pages) if self.stop else F.lit(False)
            unknown = base.where((pages.isNull() & nonempty) | one_by_one)
            out = unknown.select("request_id", (F.col("page") + 1).alias("page"), "url", "cursor")
            if level == 0 and not self.stop:
                # The first page reports how many pages there are: ask for all of them now.
                # (Only counts above one: sequence(1, 0) would count down.)
                expanded = known.select(
                    "request_id", "url", "cursor",
                    F.explode(F.sequence(F.lit(1), pages.cast("int") - 1)).alias("page"))
                out = out.unionByName(expanded.select(*REQUEST_COLUMNS))
            return out.select(*REQUEST_COLUMNS)
        if self.kind in ("cursor", "json_link"):
            nxt = F.get_json_object(body, self.next_path)
            rows = base.where(nxt.isNotNull() & (nxt != "") & nonempty)
            if self.kind == "cursor":
                return rows.select("request_id", (F.col("page") + 1).alias("page"), "url",
                                   nxt.alias("cursor"))
            return rows.select("request_id", (F.col("page") + 1).alias("page"), nxt.alias("url"),
                               "cursor")
        if self.kind == "header_link":
            link = F.regexp_extract(F.col("headers").getItem("Link"), r'<([^>]*)>\s*;\s*rel="next"', 1)
            rows = base.where(F.coalesce(link != "", F.lit(False)) & nonempty)
            return rows.select("request_id", (F.col("page") + 1).alias("page"), link.alias("url"),
                               "cursor")
        raise ValueError(f"unknown paginator kind {self.kind!r}")


def initial_requests(requests: DataFrame) -> DataFrame:
    """Requests as page 0 with no cursor unless given."""
    cols = []
    for c, t in (("request_id", "long"), ("page", "int"), ("url", "string"), ("cursor", "string")):
        if c in requests.columns:
            cols.append(F.col(c).cast(t).alias(c))
        else:
            cols.append((F.lit(0) if c == "page" else F.lit(None)).cast(t).alias(c))
    return requests.select(*cols)


def fetch_pages(spark: SparkSession, requests: DataFrame, transport: Transport,
                paginator: Paginator, landing: str, max_pages: int | None = None) -> DataFrame:
    """Expand requests into response pages, following the paginator until no
    chain has a next page or has given ``max_pages`` pages.  Returns every
    response of this run with its ``level`` (0 = first page); levels that an
    earlier, longer run left in the folder are not read."""
    frontier = initial_requests(requests)
    level = 0
    paths = []
    while not frontier.isEmpty():
        responses = transport(frontier)
        path = f"{landing.rstrip('/')}/level={level}"
        responses.write.mode("overwrite").parquet(path)
        paths.append(path)
        landed = spark.read.parquet(path)
        frontier = paginator.next_requests(landed, level).distinct()
        if max_pages is not None:
            frontier = frontier.where(F.col("page") < max_pages)
        # The next level is small (one row per open chain); land it so the
        # loop never re-derives it from earlier levels.
        frontier_path = f"{landing.rstrip('/')}/_frontier={level}"
        frontier.write.mode("overwrite").parquet(frontier_path)
        frontier = spark.read.parquet(frontier_path)
        level += 1
    if not paths:
        return transport(frontier).withColumn("level", F.lit(0))
    return spark.read.option("basePath", landing).parquet(*paths)


def replay_transport(recorded: DataFrame, keys: Sequence[str] = ("request_id", "page")) -> Transport:
    """A transport that answers from recorded responses (every recorded
    attempt of a request is returned), joined on ``keys``."""
    keys = list(keys)

    def send(requests: DataFrame) -> DataFrame:
        rec = recorded.select(*keys, *[c for c in recorded.columns
                                       if c not in keys and c not in ("url", "cursor")])
        return requests.join(rec, keys)
    return send


RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()), T.StructField("cursor", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])


def function_transport(fetch: Callable[[dict], dict], partitions: int = 8) -> Transport:
    """A transport calling ``fetch(request) -> {"status", "body", "headers"}``
    for each request row inside Arrow-batched tasks.  ``partitions`` bounds
    the number of concurrent callers (the load placed on the service)."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                resp = fetch(req)
                out.append({**req, "status": int(resp.get("status", 200)),
                            "body": resp.get("body"), "headers": resp.get("headers")})
            yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.names)

    def send(requests: DataFrame) -> DataFrame:
        return requests.repartition(partitions).mapInPandas(call, RESPONSE_SCHEMA)
    return send
