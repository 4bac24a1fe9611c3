"""Row changes to large stored tables that write only the files they touch.

A stored table is a folder.  Its ``data`` part holds Parquet files that never
change once written; each numbered version is a list of the files that make up
the table.  A change writes the files that hold affected rows anew, then
publishes a list that names these beside the untouched ones.  Readers see the
former list until the new one is complete, so a stop half-way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.adhoc import Delete, Insert, Update
from quarry.session import materialize
from quarry.sources.versions import PREFIX, is_directory, latest_version, read_version, subfolders, version_path

FILE = "__file"
GONE = "__gone"


def _write_files(df: DataFrame, folder: str) -> list[str]:
    """Write rows as new files of the table; their names below its data folder."""
    batch = uuid.uuid4().hex
    path = f"{folder}/data/{batch}"
    df.write.parquet(path)
    return [f"{batch}/{name.rsplit('/', 1)[1]}" for name in df.sparkSession.read.parquet(path).inputFiles()]


def _next_version(spark: SparkSession, folder: str) -> int:
    """The number after all lists, unfinished ones included."""
    names = [p.rstrip("/").rsplit("/", 1)[1] for p in subfolders(spark, folder)] if is_directory(spark, folder) else []
    return max((int(n[len(PREFIX):]) for n in names if n.startswith(PREFIX)), default=-1) + 1


def _publish(spark: SparkSession, folder: str, files: Sequence[str], version: int) -> int:
    """Publish a list of files; fails if another writer took the same number meanwhile."""
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(version_path(folder, version))
    return version


def _files(spark: SparkSession, folder: str, version: int | None = None) -> list[str]:
    version = latest_version(spark, folder) if version is None else version
    if version is None:
        raise ValueError(f"no stored table in {folder}")
    return [r.file for r in read_version(spark, folder, version).collect()]


def _read(spark: SparkSession, folder: str, files: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/data/{f}" for f in files])


def store_table(df: DataFrame, folder: str) -> int:
    """Store all rows of ``df`` as the next version of the table; its number."""
    version = _next_version(df.sparkSession, folder)
    return _publish(df.sparkSession, folder, _write_files(df, folder), version)


def read_stored_table(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The table as of a version, the latest by default."""
    return _read(spark, folder, _files(spark, folder, version))


def _hit(step: int) -> str:
    return f"__hit_{step}"


def _changed(rows: DataFrame, changes: Sequence[Insert | Update | Delete], first: int = 0) -> DataFrame:
    """Rows after the updates and deletes from step ``first`` on, marked by each step that touched them."""
    types = {f.name: f.dataType for f in rows.schema}
    rows = rows.withColumn(GONE, F.lit(False))
    for step, change in enumerate(changes):
        if isinstance(change, Insert):
            continue
        where = F.coalesce(change.where, F.lit(False)) if step >= first else F.lit(False)
        rows = rows.withColumn(_hit(step), ~F.col(GONE) & where)
        if isinstance(change, Delete):
            rows = rows.withColumn(GONE, F.col(GONE) | F.col(_hit(step)))
        else:
            rows = rows.withColumns(
                {c: F.when(F.col(_hit(step)), v).otherwise(F.col(c)).cast(types[c]) for c, v in change.set.items()}
            )
    return rows


def change_stored_table(
    spark: SparkSession, folder: str, changes: Sequence[Insert | Update | Delete]
) -> list[tuple[str, int]]:
    """Apply inserts, updates and deletes in order; each with the number of rows it touched.

    As in SQL, a change sees the rows as the changes before it left them, and a
    condition that is NULL for a row leaves that row alone.  Conditions and new
    values must be deterministic, since rows are first counted, then written.
    One pass counts the rows touched in each file; a second reads only the
    files with such rows.  Without any touched row no version is published.  Of
    two writers that change the table at once, the later one fails.
    """
    version = _next_version(spark, folder)
    files = _files(spark, folder)
    table = _read(spark, folder, files)
    steps = [i for i, c in enumerate(changes) if not isinstance(c, Insert)]
    hits = [F.count_if(F.col(_hit(i))).alias(_hit(i)) for i in steps]
    counts = [0] * len(changes)

    touched = []
    if steps:
        name = F.regexp_extract(F.col("_metadata.file_path"), "[^/]+/[^/]+$", 0)
        per_file = (
            _changed(table.withColumn(FILE, name), changes)
            .groupBy(FILE)
            .agg(*hits)
            .filter(" OR ".join(f"{_hit(i)} > 0" for i in steps))
            .collect()  # one row for each file with touched rows
        )
        touched = [r[FILE] for r in per_file]
        for i in steps:
            counts[i] = sum(r[_hit(i)] for r in per_file)

    written = [_changed(_read(spark, folder, touched), changes)] if touched else []
    for step, change in enumerate(changes):
        if isinstance(change, Insert):
            typed = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in table.schema]
            rows = _changed(materialize(change.rows.select(*typed)), changes, first=step + 1)
            found = rows.agg(F.count(F.lit(1)).alias("added"), *hits).first()
            counts[step] = found.added
            for i in steps:
                counts[i] += found[_hit(i)]
            if found.added:
                written.append(rows)

    if written:
        new = written[0]
        for rows in written[1:]:
            new = new.unionByName(rows)
        kept = sorted(set(files) - set(touched))
        added = _write_files(new.filter(~F.col(GONE)).select(*[f"`{c}`" for c in table.columns]), folder)
        _publish(spark, folder, kept + added, version)
    return [(type(c).__name__.lower(), counts[i]) for i, c in enumerate(changes)]
