"""Range reads and mirrored tables on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from uptake.plans import downloads, sqlsource
from uptake.sources import ranges, sinks
from uptake.sources.tables import read_table


@pytest.mark.parametrize("count", [1, 4, 8])
def test_ranges_are_balanced_on_a_skewed_key(spark, count):
    # A fifth of the rows has one value, a few have none, the rest crowds near zero.
    rows = spark.range(4000).select(F.when(F.col("id") % 5 == 0, 7.0).when(F.col("id") % 97 != 0, F.pow(F.col("id") / 4000, F.lit(6)) * 100).alias("k"))
    asked = []

    def read(condition):
        asked.append(condition)
        return rows.where(condition)
    got = ranges.range_sizes(ranges.read_in_ranges(read, "k", ranges.split_points(rows, "k", count)), "k").collect()
    filled = sorted((r for r in got if r["lower"] is not None), key=lambda r: r["range_no"])
    known = rows.where("k is not null").count()
    assert sum(r["row_count"] for r in got) == 4000 and len(filled) <= count and len(asked) <= count + 1
    assert all(a["upper"] < b["lower"] for a, b in zip(filled, filled[1:]))
    assert all(r["row_count"] <= 1.25 * known / count + 800 for r in filled)
    assert [r["range_no"] for r in got if r["lower"] is None] == [len(filled)]


def test_family_ranges_cover_the_table(spark, odd_dir):
    got = sqlsource.balanced_table_ranges(spark, odd_dir).collect()
    assert sum(r["row_count"] for r in got) == read_table(spark, odd_dir, "db_family").count()
    assert sorted(r["range_no"] for r in got) == list(range(len(got)))


def test_a_mirror_follows_its_source_and_reads_only_what_differs(spark, scratch, monkeypatch):
    schema = "k long, v double, t string"
    rows = {k: (k, float(k), None) for k in range(0, 300_000, 500)} | {-5: (-5, float("nan"), "x")}
    frame = lambda values: spark.createDataFrame(list(values), schema)
    assert {r["change"] for r in ranges.mirror_table(frame(rows.values()), "k", scratch).collect()} == {"inserted"}
    changed = dict(rows)
    del changed[1000]
    changed |= {2000: (2000, None, None), 3000: (3000, 3000.0, ""), 7: (7, 7.0, "new")}
    read = []
    monkeypatch.setattr(ranges, "written_once", lambda df, name: read.append((name, df.count())) or sinks.written_once(df, name))
    got = {r["k"]: r["change"] for r in ranges.mirror_table(frame(changed.values()), "k", scratch).collect()}
    assert got == {1000: "deleted", 2000: "changed", 3000: "changed", 7: "inserted"}
    assert dict(read)["differing-rows"] <= 8
    assert sorted(map(str, sinks.read_current(spark, scratch).collect())) == sorted(map(str, frame(changed.values()).collect()))
    assert ranges.mirror_table(frame(changed.values()), "k", scratch).count() == 0


def test_report_totals(spark, odd_dir):
    assert_same(downloads.download_totals(spark, odd_dir), odd_dir, downloads.DOWNLOAD_TOTALS_SQL)
    nothing = read_table(spark, odd_dir, "file_downloads").limit(0)
    from uptake.operators.reports import download_totals
    assert [tuple(r) for r in download_totals(nothing).collect()] == [("all", None, None, 0)]
