"""File-system look-ups through Hadoop's FileSystem API.

Works for any store the cluster can read (local, HDFS, object stores), and
only touches directory listings, never row data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Characters Spark percent-encodes in partition directory names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path`` (hidden ones skipped)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a state marker), replacing any previous one.

    The text is complete under another name before it takes the old file's
    place, so a writer that dies midway leaves the old file as it was.
    """
    fs, p = _path(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fresh = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{uuid.uuid4().hex}.tmp")
    out = fs.create(fresh, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(fresh), fs.makeQualified(p), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def partition_dir(column: str, value: str | None) -> str:
    """Directory name Spark uses for a partition value."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    enc = "".join(f"%{ord(ch):02X}" if (ch in _ESCAPED or ord(ch) < 0x20) else ch
                  for ch in value)
    return f"{column}={enc}"
