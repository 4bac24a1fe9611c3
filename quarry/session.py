"""Spark session settings used by the jobs and the tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for dates and
# timestamps, adaptive execution for skew and partition sizing, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every key it has seen: keep that state in
    # RocksDB on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster leave ``master`` unset so that the launcher decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The cluster names the folder in ``spark.checkpoint.dir``; it must be on
    storage every executor can reach.  ``fallback`` is used only where the
    setting is absent (for example in a local test run).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    folder = configured or fallback
    if not folder:
        raise ValueError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage"
        )
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df, fallback_dir: str | None = None):
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder.

    Used where one intermediate result feeds several passes (sampling, counting
    and the main computation), so that it is computed once and survives the
    loss of executors.  The rows are written as Parquet under a new folder
    (columnar and compressed, cheaper than a row checkpoint) and read back.
    """
    path = new_folder(df.sparkSession, "materialized", fallback_dir)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_folder(spark: SparkSession, purpose: str, fallback_dir: str | None = None) -> str:
    """Path of a folder of its own for one run, on the shared checkpoint storage.

    ``release_materialized`` deletes it with the intermediate results.
    """
    path = f"{checkpoint_dir(spark, fallback_dir).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _MATERIALIZED.append(path)
    return path


# Folders named by ``new_folder`` in this process, oldest first.
_MATERIALIZED: list[str] = []


def release_materialized(spark: SparkSession) -> int:
    """Delete the folders that ``new_folder`` named in this process, those of ``materialize`` included.

    Call it once the results that depend on them have been written or
    collected; DataFrames built on them cannot be used afterwards.  Returns the
    number of folders removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _MATERIALIZED:
        path = jvm.org.apache.hadoop.fs.Path(_MATERIALIZED.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.delete(path, True):
            removed += 1
    return removed
