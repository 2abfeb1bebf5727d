"""Reading the stored input tables.

Each input table is a Parquet dataset named ``<name>.parquet`` under a data
folder.  Reads are lazy: Catalyst prunes nested columns and pushes filters
into the Parquet scan of whatever the job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_by_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its file position attached as ``_file`` and ``_row``.

    File name plus row index inside the file is the order in which rows were
    written, which incremental jobs use to replay history.  Both come from the
    Parquet reader's metadata columns, so no extra pass is needed.
    """
    df = read_table(spark, data_dir, name)
    return df.select("*", df["_metadata.file_name"].alias("_file"),
                     df["_metadata.row_index"].alias("_row"))
