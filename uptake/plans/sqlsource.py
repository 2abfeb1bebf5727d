"""Source-database jobs over the copied ``db_family`` table.

The table stands for a relational source: jobs read it through the same
``read_sql_table`` path a JDBC table takes (cursor bounds become pushed
filters), conform its types, and store it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators import conform as cf
from uptake.operators import incremental as inc
from uptake.session import new_run_dir
from uptake.sources import ranges, sql
from uptake.sources.tables import read_table

# The family table as its source database describes it.
FAMILY_COLUMNS = [
    cf.SourceColumn("family_acc", "varchar", length=16),
    cf.SourceColumn("family_id", "varchar", length=64),
    cf.SourceColumn("description", "text"),
    cf.SourceColumn("author", "text"),
    cf.SourceColumn("seed_count", "integer"),
    cf.SourceColumn("full_count", "bigint"),
    cf.SourceColumn("gathering_cutoff", "numeric", precision=10, scale=2),
    cf.SourceColumn("trusted_cutoff", "double"),
    cf.SourceColumn("clan_info", "json"),
    cf.SourceColumn("curation_time", "time"),
    cf.SourceColumn("created", "timestamp"),
    cf.SourceColumn("updated", "timestamp"),
    cf.SourceColumn("notes", None),
    cf.SourceColumn("checksum", "varbinary"),
]

FAMILY_KEY = ["family_acc"]
UNTYPED_CANDIDATES = ["notes", "clan_info", "description"]


def _family(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "db_family")


def balanced_table_ranges(spark: SparkSession, data_dir: str, column: str = "updated", count: int = 8) -> DataFrame:
    """Read the family table in ranges of similar size and report what each holds."""
    family = _family(spark, data_dir)
    points = ranges.split_points(family, column, count)
    return ranges.range_sizes(ranges.read_in_ranges(family.where, column, points), column)


def load_sql_table_incremental(spark: SparkSession, data_dir: str,
                               initial=dt.datetime(2024, 6, 1), runs: int = 2,
                               work_dir: str | None = None) -> DataFrame:
    """Copy the family table incrementally by ``updated``, merging by key;
    run ``runs`` times over the unchanged source (later runs add nothing)."""
    target = f"{work_dir or new_run_dir(spark, 'sql_table')}/db_family"
    out = None
    for _ in range(runs):
        out = sql.load_table_incremental(spark, _family(spark, data_dir), target, FAMILY_KEY,
                                         "updated", initial)
    return out.select(*_family(spark, data_dir).columns)


def copy_sql_database(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Copy the source tables (here: the family table, keyed by accession) into
    stored tables; one row per copied table with its stored row count."""
    dest = f"{work_dir or new_run_dir(spark, 'copy_db')}/db"
    tables = {"db_family": sql.TableSpec(_family(spark, data_dir), FAMILY_KEY)}
    return sql.copy_database(spark, tables, dest)


def bulk_transfer(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage the family table as bulk-load CSV files; return the staged rows."""
    stage = f"{work_dir or new_run_dir(spark, 'bulk')}/stage"
    return sql.bulk_transfer(_family(spark, data_dir), stage, "csv")


def cursor_ordered_chunks(spark: SparkSession, data_dir: str, last=dt.datetime(2024, 6, 1),
                          chunk_size: int = 1000, chunks: int | None = None) -> DataFrame:
    """Rows from the cursor on in cursor order, numbered into chunks."""
    out = inc.cursor_ordered_chunks(_family(spark, data_dir), "updated", last, "max",
                                    ["family_acc"], chunk_size, chunks)
    return out.select("family_acc", "updated", "position", "chunk")


def conform_types(spark: SparkSession, data_dir: str, level: str = "full_with_precision") -> DataFrame:
    """The family table cast to its source types at a reflection level."""
    return cf.conform_types(_family(spark, data_dir), FAMILY_COLUMNS, level)


def coerce_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``gathering_cutoff`` as decimal(10,2); non-numbers become NULL."""
    df = _family(spark, data_dir).select("family_acc", "gathering_cutoff")
    return cf.coerce_decimals(df, {"gathering_cutoff": T.DecimalType(10, 2)})


def drop_untyped_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family table without untyped columns that are NULL everywhere."""
    return cf.drop_untyped_null_columns(_family(spark, data_dir), UNTYPED_CANDIDATES)


def unwrap_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clan_info`` with extra quoting removed and the text null as NULL."""
    return _family(spark, data_dir).select("family_acc",
                                           cf.unwrap_json(F.col("clan_info")).alias("clan_info"))


def select_columns(spark: SparkSession, data_dir: str,
                   keep=("family_acc", "family_id", "updated", "seed_count"),
                   drop=None) -> DataFrame:
    """Only the chosen columns of the family table (the rest are not read)."""
    return cf.select_columns(_family(spark, data_dir), list(keep) if keep else None,
                             list(drop) if drop else None)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the input tables (DuckDB dialect).

LOAD_SQL_TABLE_INCREMENTAL_SQL = """
SELECT * FROM db_family WHERE updated >= TIMESTAMP '2024-06-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY family_acc ORDER BY updated DESC) = 1
"""

COPY_SQL_DATABASE_SQL = """
SELECT 'db_family' AS table_name, 'family_acc' AS primary_key,
       CAST(count(DISTINCT family_acc) AS BIGINT) AS rows
FROM db_family
"""

BULK_TRANSFER_SQL = "SELECT * FROM db_family"

CURSOR_ORDERED_CHUNKS_SQL = """
SELECT family_acc, updated, position, CAST(ceil(position / 1000.0) AS BIGINT) AS chunk
FROM (SELECT family_acc, updated,
             CAST(row_number() OVER (ORDER BY updated ASC, family_acc ASC) AS BIGINT) AS position
      FROM db_family WHERE updated >= TIMESTAMP '2024-06-01 00:00:00')
"""

COERCE_DECIMALS_SQL = """
SELECT family_acc, TRY_CAST(gathering_cutoff AS DECIMAL(10, 2)) AS gathering_cutoff FROM db_family
"""

DROP_UNTYPED_NULL_COLUMNS_SQL = """
SELECT family_acc, family_id, description, author, seed_count, full_count, gathering_cutoff,
       trusted_cutoff, clan_info, curation_time, created, updated, checksum
FROM db_family
"""

UNWRAP_JSON_SQL = """
SELECT family_acc,
       CASE WHEN clan_info = 'null' THEN NULL
            WHEN length(clan_info) >= 2 AND starts_with(clan_info, '"') AND ends_with(clan_info, '"')
              THEN coalesce(json_extract_string(clan_info, '$'), clan_info)
            ELSE clan_info END AS clan_info
FROM db_family
"""

SELECT_COLUMNS_SQL = "SELECT family_acc, family_id, updated, seed_count FROM db_family"

CONFORM_TYPES_SQL = """
SELECT family_acc, family_id, description, author, TRY_CAST(seed_count AS INTEGER) AS seed_count,
       full_count, TRY_CAST(gathering_cutoff AS DECIMAL(10, 2)) AS gathering_cutoff, trusted_cutoff,
       clan_info, curation_time, created, updated, notes, checksum
FROM db_family
"""
