"""URL filtering by allow and block rules in a trie.

Rules hang in a trie over reversed host labels (org, example, www) and then path
segments, so one walk per URL meets every rule that fits and the last one met
is the longest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: (verdict, host, path)
DEFAULT_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]
#: Rules are broadcast, so their number has a bound.
MOST_RULES = 1_000_000


class RuleTrie:
    """Nested dicts; a node's rules wait under two keys that no label can equal."""

    HERE, PATHS = 0, 1

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for count, (verdict, host, path) in enumerate(rules, 1):
            if verdict not in (ALLOW, BLOCK) or count > MOST_RULES:
                raise ValueError(f"not a rule, or one too many: {verdict} {host}{path}")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(self.PATHS, {})
            *segments, rest = path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            # What follows the last slash may end within a segment of the URL.
            node.setdefault(self.HERE, []).append((rest, f"{host}{path}", verdict))
            node[self.HERE].sort(key=lambda rule: (-len(rule[0]), rule[2] == ALLOW))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict: more host labels first,
        then more of the path; of equal rules, the one that blocks."""
        node, found = self.root, (None, None)
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._along(node.get(self.PATHS), path) or found
        return found

    def _along(self, node: dict | None, path: str) -> tuple[str, str] | None:
        found, segments = None, path.split("/")
        for at, segment in enumerate(segments):
            if node is None:
                break
            found = next(((rule, verdict) for rest, rule, verdict in node.get(self.HERE, ()) if segment.startswith(rest)), found)
            node = node.get(segment) if at < len(segments) - 1 else None
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES, default: str = ALLOW) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (url).

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's.  Without a fitting rule, ``rule`` is NULL and the verdict is
    ``default``; so it is for URLs that are NULL or have no ``://``.  Columns
    with the names of the four results are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.match(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    host, path = host_and_path(F.col("url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    judged = pages.select(row, host.alias("host"), path.alias("path")).withColumn("found", match("host", "path"))
    return judged.select("row.*", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
