"""Where jobs keep the tables they write.

Stored tables (report history, rival tables, session state, progress records)
live under the shared folder the cluster names in ``spark.checkpoint.dir``,
so they survive executor loss and are visible to every node. The folder is
read from the session; callers may also pass an explicit location.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    raise RuntimeError(
        "no shared folder for stored tables: set spark.checkpoint.dir or pass a location"
    )


def store_location(spark: SparkSession, job: str, data_dir: str, location: str | None = None) -> str:
    """Folder of one job's stored tables for one input directory."""
    if location:
        return location
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{shared_root(spark).rstrip('/')}/marquee/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file atomically enough for commit records."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small marker file (read through the Hadoop file system, since
    Spark's file sources skip names starting with '_')."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines).strip()
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
