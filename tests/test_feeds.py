"""Polling event feeds: made-up repositories whose pages hold two events each."""

from __future__ import annotations

import datetime as dt
import json

from uptake.sources import feeds
from uptake.sources.rest import replay_transport

DAY = dt.datetime(2025, 1, 1)


def _event(number: int, day: int, kind: str = "PushEvent") -> dict:
    return {"id": str(number), "type": kind, "created_at": f"2025-01-{day:02}T00:00:00Z", "actor": {"login": "a"}, "payload": "{}"}


def _served(spark, listed: dict[str, list[dict]]):
    """A transport over the pages of each repository, and the URLs it was asked for."""
    rows, asked = [], []
    for repo, events in listed.items():
        pages = [events[i:i + 2] for i in range(0, len(events), 2)] or [[]]
        for page, part in enumerate(pages):
            base = f"repos/{repo}/events"
            link = {"Link": f'<{base}?page={page + 2}>; rel="next"'} if page + 1 < len(pages) else None
            rows.append((base + (f"?page={page + 1}" if page else ""), page, 200, json.dumps(part), link))
    replay = replay_transport(spark.createDataFrame(rows, "url string, page int, status int, body string, headers map<string,string>"), ("url", "page"))

    def send(requests):
        asked.extend(r["url"] for r in requests.collect())
        return replay(requests)
    return send, asked


def _poll(spark, listed, root):
    send, asked = _served(spark, listed)
    names = spark.createDataFrame([(r,) for r in listed], "repo_name string")
    got = feeds.poll_feeds(names, send, root).collect()
    return {r["repo_name"]: tuple(r)[1:] for r in got}, asked


def test_each_feed_stops_at_its_own_cursor_and_loads_nothing_twice(spark, scratch):
    old = {"o/busy": [_event(i, i) for i in range(9, 0, -1)], "o/new": [], "o/quiet": [_event(50, 3)]}
    got, asked = _poll(spark, old, scratch)
    assert got == {"o/busy": (5, 9, DAY.replace(day=9)), "o/new": (0, 0, dt.datetime(1970, 1, 1)), "o/quiet": (1, 1, DAY.replace(day=3))}
    assert len(asked) == 7
    # Two newer events, and one more of the cursor's own moment.
    now = {"o/busy": [_event(12, 12, "ForkEvent"), _event(11, 11), _event(10, 9), *old["o/busy"]], "o/new": [_event(12, 2)], "o/quiet": old["o/quiet"]}
    got, asked = _poll(spark, now, scratch)
    assert got["o/busy"] == (3, 3, DAY.replace(day=12)) and got["o/new"] == (1, 1, DAY.replace(day=2)) and got["o/quiet"][1] == 0
    # The third page reaches an event before the cursor: no page after it is asked for.
    assert sorted(u for u in asked if "busy" in u) == ["repos/o/busy/events", "repos/o/busy/events?page=2", "repos/o/busy/events?page=3"]
    again, _ = _poll(spark, now, scratch)
    assert all(new == 0 for _, new, _ in again.values())
    stored = [(r["repo_name"], r["id"]) for r in feeds.stored_events(spark, scratch).collect()]
    assert len(stored) == len(set(stored)) == 14
