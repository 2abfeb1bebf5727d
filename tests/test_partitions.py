"""Tables with a small partition for every project and day."""

from __future__ import annotations

import datetime as dt
import os

from tests.compare import rows_of_spark
from uptake.sources import sinks

SCHEMA = "project string, download_date date, batch_id long, url string, details struct<cpu:string>, at timestamp_ntz"


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def _files(root):
    return {os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root) for name in names
            if "download_date=" in folder}


def test_each_partition_is_one_file_in_the_folder_that_spark_names(spark, scratch):
    day, at = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5, 6)
    names = ["a", "A b", "x/y=z%", "[é]", "007", None]
    rows = spark.createDataFrame([(n, d, 1, f"u{i}", (None,), at) for i in range(3) for n in names for d in (day, None)], SCHEMA)
    by = ["project", "download_date"]
    sinks.write_days(rows, f"{scratch}/new", by)
    rows.write.partitionBy(*by).parquet(f"{scratch}/plain")
    files = _files(f"{scratch}/new")
    assert len(files) == 12
    assert {os.path.dirname(f) for f in files} == {os.path.dirname(f) for f in _files(f"{scratch}/plain")}
    assert _sorted(spark.read.schema(rows.schema).parquet(f"{scratch}/new").select(*rows.columns)) == _sorted(rows)


def test_a_table_that_spark_wrote_keeps_its_layout(spark, scratch):
    rows = spark.sql("select 'p' project, date'2025-01-01' download_date, 1 n")
    rows.write.partitionBy("project", "download_date").parquet(f"{scratch}/old")
    sinks.write_days(rows, f"{scratch}/old", ["project", "download_date"])
    assert spark.read.parquet(f"{scratch}/old").count() == 1
