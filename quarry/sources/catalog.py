"""Writing to tables: catalog tables, Parquet folders and JDBC databases.

A *target* names where rows go: ``{"table": "db.name"}`` for a catalog table,
``{"path": "/shared/folder"}`` for a Parquet folder, or
``{"jdbc": url, "table": name, "properties": {...}}`` for a database reached
over JDBC (the driver jar must be on the classpath).  Appends to JDBC go in
batches of ``batch_size`` rows per statement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.versions import is_directory


@dataclass(frozen=True)
class WriteOutcome:
    target: str
    ok: bool
    rows: int
    error: str | None = None


def create_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")


def describe_target(target: Mapping) -> str:
    if "jdbc" in target:
        return f"{target['jdbc']}#{target['table']}"
    return str(target.get("table") or target.get("path"))


def append_rows(df: DataFrame, target: Mapping, batch_size: int = 1000) -> None:
    """Append ``df`` to one target, creating the namespace and table if absent."""
    spark = df.sparkSession
    if "jdbc" in target:
        writer = df.write.mode("append").option("batchsize", batch_size)
        writer.jdbc(target["jdbc"], target["table"], properties=dict(target.get("properties", {})))
    elif "table" in target:
        name = target["table"]
        if "." in name:
            create_namespace(spark, name.split(".")[0])
        df.write.mode("append").format("parquet").saveAsTable(name)
    else:
        df.write.mode("append").parquet(target["path"])


def read_target(spark: SparkSession, target: Mapping) -> DataFrame | None:
    """The rows of a table or folder target so far; None where it does not exist yet."""
    if "jdbc" in target:
        return read_jdbc(spark, target["jdbc"], target["table"], target.get("properties"))
    if "table" in target:
        return spark.table(target["table"]) if spark.catalog.tableExists(target["table"]) else None
    return spark.read.parquet(target["path"]) if is_directory(spark, target["path"]) else None


def write_many(
    df: DataFrame, targets: Sequence[Mapping], batch_size: int = 500
) -> list[WriteOutcome]:
    """Append the same rows to several targets, one after another.

    The rows are computed once (checkpointed by the caller if they must be
    identical across targets) and each target's outcome is reported on its
    own: a failing target does not stop the others.
    """
    rows = df.count()
    outcomes = []
    for t in targets:
        try:
            append_rows(df, t, batch_size)
            outcomes.append(WriteOutcome(describe_target(t), True, rows))
        except Exception as exc:  # reported per target
            outcomes.append(WriteOutcome(describe_target(t), False, 0, str(exc)))
    return outcomes


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table, split into parallel range reads when a numeric
    ``partition_column`` and its bounds are given (each executor reads one range)."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 1,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Run a query on a database over JDBC and return its rows as a DataFrame.

    Filters and projections that Spark adds later are pushed into the query
    where the dialect allows.  JDBC reads take no bind parameters; for
    parameterised SQL register the tables and use ``quarry.plans.adhoc.run_sql``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def create_table(
    spark: SparkSession, name: str, schema: str, location: str | None = None
) -> None:
    """Create a Parquet table with a declared schema if it does not exist.

    Keys and NOT NULL rules are not enforced by Parquet tables; check them with
    ``quarry.plans.quality.check_constraints`` before writing.
    """
    if "." in name:
        create_namespace(spark, name.split(".")[0])
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{where}")


def list_tables(
    spark: SparkSession, namespace: str | None = None, with_rows: bool = False
) -> DataFrame:
    """Tables of a namespace (the current one by default) with their type.

    ``with_rows`` adds each table's row count (one counting job per table).
    """
    ns = namespace or spark.catalog.currentDatabase()
    tables = spark.catalog.listTables(ns)
    rows = []
    for t in tables:
        count = None
        if with_rows:
            name = t.name if t.isTemporary else f"{ns}.{t.name}"
            count = spark.table(name).count()
        rows.append((ns, t.name, t.tableType, bool(t.isTemporary), count))
    return spark.createDataFrame(
        rows,
        "namespace string, table_name string, table_type string, is_temporary boolean, "
        "row_count bigint",
    )


def list_columns(
    df: DataFrame, primary_key: Sequence[str] = (), identity: Sequence[str] = ()
) -> DataFrame:
    """Columns in order: name, type, nullability, and key and identity flags from a spec."""
    rows = [
        (
            i + 1,
            f.name,
            f.dataType.simpleString(),
            bool(f.nullable),
            f.name in primary_key,
            f.name in identity,
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "position int, column_name string, data_type string, nullable boolean, "
        "primary_key boolean, identity boolean",
    )


def table_ddl(spark: SparkSession, name: str) -> str:
    """The ``CREATE TABLE`` statement of a catalog table."""
    return spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
