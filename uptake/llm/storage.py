"""Written intermediate tables, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from uptake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage, so losing an executor later never repeats the work, and
    later steps read only the columns they need.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
