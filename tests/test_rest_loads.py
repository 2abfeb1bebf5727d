"""Paged REST loads answered in memory or from recorded pages (all pages are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from uptake.sources import rest

PAGES = "request_id long, page int, status int, body string"
HITS = rest.Paginator(kind="page_number", total_path="$.nbPages", records_path="$.hits")


def _recorded(spark, n=6, request_id=1):
    return spark.createDataFrame(
        [(request_id, p, 200, json.dumps({"hits": [{"at": 10 - p}], "nbPages": n})) for p in range(n)], PAGES)


def _fetched(spark, paginator, folder, recorded, **limits):
    asked = spark.createDataFrame([(1, "u")], "request_id long, url string")
    out = rest.fetch_pages(spark, asked, rest.replay_transport(recorded), paginator, folder, **limits)
    return sorted(r["page"] for r in out.collect())


def test_max_pages_counts_pages_and_older_levels_are_not_read(spark, scratch):
    recorded = _recorded(spark)
    assert _fetched(spark, HITS, scratch, recorded) == [0, 1, 2, 3, 4, 5]
    assert _fetched(spark, HITS, scratch, recorded, max_pages=2) == [0, 1]
    assert _fetched(spark, HITS, scratch, recorded, max_pages=1) == [0]


def test_paging_stops_at_the_page_that_passes_the_cursor(spark, scratch):
    stop = rest.Paginator(kind="page_number", total_path="$.nbPages", records_path="$.hits",
                          stop="cast(get_json_object(body, '$.hits[0].at') as int) < 9")
    assert _fetched(spark, stop, scratch, _recorded(spark)) == [0, 1, 2]


def test_header_links_end_at_an_empty_page(spark, scratch):
    def fetch(req):
        return {"body": "[1]" if req["page"] == 0 else "[]", "headers": {"Link": '<u>; rel="next"'}}

    asked = spark.createDataFrame([(1, "u")], "request_id long, url string")
    out = rest.fetch_pages(spark, asked, rest.function_transport(fetch, 1),
                           rest.Paginator(kind="header_link", records_path="$"), scratch)
    assert out.count() == 2


def _stories(spark):
    return spark.createDataFrame([(1, "One", "u1", 3), (2, "Two", None, 1), (3, "None", "u3", 0), (4, "?", "u4", None)],
                                 "story_id long, title string, url string, num_comments long")


def _comment(i, at, text):
    return {"comment_id": i, "created_at": at, "comment_text": text}
