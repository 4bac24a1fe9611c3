"""Versioned folders: publish a table as a new version, read the newest complete one.

Writers never overwrite what readers may be reading: every refresh or
micro-batch writes ``<folder>/v=<number>``; Spark's committer marks a finished
write with ``_SUCCESS``, and readers take the highest finished version.  A
re-run of the same version number overwrites only that version, which makes a
retried micro-batch or refresh idempotent.  Works on any Hadoop-compatible
file system (HDFS, object stores, local disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/{PREFIX}{version}"


def write_version(df: DataFrame, folder: str, version: int) -> str:
    path = version_path(folder, version)
    df.write.mode("overwrite").parquet(path)
    return path


def finished_versions(spark: SparkSession, folder: str) -> list[int]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    versions = [v for v in finished_versions(spark, folder) if before is None or v < before]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(folder, version))
