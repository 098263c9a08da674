"""Catalog tables: create, append, truncate, drop, replace, statistics and
metadata refresh.

Everything goes through the DataFrame writer and Spark SQL DDL, so rows are
written by the executors in parallel and never pass through the driver.
"""

from __future__ import annotations

import functools
import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartera.session import open_folders


def default_location(spark: SparkSession, name: str) -> str:
    """Folder for an external table named ``name``: under the session's
    warehouse, beside the managed tables."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "external", name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _describe(spark: SparkSession, name: str, column: str | None = None) -> dict[str, str]:
    target = f"{name} {column}" if column else name
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
    if column:
        return {r["info_name"]: r["info_value"] for r in rows}
    return {r["col_name"]: r["data_type"] for r in rows}


def table_type(spark: SparkSession, name: str) -> str:
    """``MANAGED`` or ``EXTERNAL``."""
    return _describe(spark, name)["Type"].upper()


def table_location(spark: SparkSession, name: str) -> str:
    return _describe(spark, name)["Location"]


def _path(p: str) -> str:
    u = urlparse(p)
    return (u.path if u.scheme in ("file", "") else p).rstrip("/")


def reads_location(df: DataFrame, location: str) -> bool:
    """Whether any input file of ``df`` lies under ``location``."""
    # Spark names input files in encoded form, a folder may be given in either.
    folders = tuple(unquote(p) + "/" for p in {_path(location), location.rstrip("/")})
    return any((unquote(_path(f)) + "/").startswith(folders) for f in df.inputFiles())


def refuse_self_overwrite(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> None:
    """Raise when ``df`` reads the table it is about to replace."""
    locations = [path] if path else []
    if table_exists(spark, name):
        locations.append(table_location(spark, name))
    for loc in locations:
        if reads_location(df, loc):
            raise ValueError(f"the query reads {name!r}, the table it would replace")


def check_same_columns(expected: StructType, got: StructType, what: str = "frame") -> None:
    """Raise unless both schemas have the same column names with the same
    types, in any order."""
    e = {f.name: f.dataType for f in expected.fields}
    g = {f.name: f.dataType for f in got.fields}
    if set(e) != set(g):
        raise ValueError(f"{what} columns {sorted(g)} differ from {sorted(e)}")
    bad = [c for c in e if e[c] != g[c]]
    if bad:
        raise ValueError(
            f"{what} column types differ: "
            + ", ".join(f"{c}: {g[c].simpleString()} vs {e[c].simpleString()}" for c in bad)
        )


def clear_folder(spark: SparkSession, path: str) -> None:
    """Replace a folder's data by nothing.  A partitioned write without rows
    leaves no file, not even one with the schema."""
    (
        spark.createDataFrame([], "valor int, parte int")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("parte")
        .parquet(path)
    )


def create_table(spark: SparkSession, name: str, schema: StructType, path: str) -> DataFrame:
    """Create an empty, typed, external Parquet table at ``path``.

    An existing table of that name is dropped first, and the folder's data is
    replaced by an empty write, so the new table starts with no rows and no
    data files.
    """
    drop_table(spark, name)
    clear_folder(spark, path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Insert rows into an existing table, matching columns by name.

    A batch whose column names or types differ from the table raises before
    anything is written.
    """
    check_same_columns(spark.table(name).schema, df.schema, "batch")
    df.write.mode("append").saveAsTable(name)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Empty a table if it exists, keeping its definition.

    Managed tables use ``TRUNCATE TABLE``; Spark refuses that on external
    tables, which get an overwrite with no rows instead, clearing their folder.
    """
    if not table_exists(spark, name):
        return
    if table_type(spark, name) == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {name}")
    else:
        schema = spark.table(name).schema
        spark.createDataFrame([], schema).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_external(spark: SparkSession, df: DataFrame, name: str, path: str) -> None:
    """Replace an external Parquet table with a query result in one overwrite.

    The table stays external at ``path``; earlier files there are replaced.
    A query that reads the target is refused.
    """
    refuse_self_overwrite(spark, df, name, path)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def replace_external_split(
    spark: SparkSession,
    df: DataFrame,
    route: str,
    targets: dict[str, tuple[str, list[str]]],
    path: str,
) -> None:
    """Replace several external tables from one query in a single pass.

    ``route`` is a column of ``df`` holding, for every row, a key of
    ``targets``; each target is (table name, columns).  Rows are written once,
    partitioned by the route, under ``path``; each table is then defined over
    its own partition folder with its own columns.  A route without rows gets
    an empty folder, so every table exists afterwards.
    """
    refuse_self_overwrite(spark, df, next(iter(targets.values()))[0], path)
    for name, _ in targets.values():
        if table_exists(spark, name):
            refuse_self_overwrite(spark, df, name)
    with open_folders(df.sparkSession, len(targets)):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(route).parquet(path)
    for value, (name, columns) in targets.items():
        folder = os.path.join(path, f"{route}={value}")
        schema = StructType([df.schema[c] for c in columns])
        if spark.read.schema(df.schema).parquet(path).where(f"{route} = '{value}'").limit(1).count() == 0:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)
        drop_table(spark, name)
        spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)


def replace_managed(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace a managed table with a query result; a query that reads the
    target is refused.

    With a catalog that does not outlive the session (Spark's in-memory
    catalog), a managed table's folder stays behind when the session ends and
    Spark refuses to create a managed table of that name again.  Tables that
    repeated jobs rewrite are better kept external (:func:`replace_external`).
    """
    refuse_self_overwrite(spark, df, name)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def compute_stats(spark: SparkSession, name: str) -> None:
    """Gather table and column statistics for the cost-based planner."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def recorded_row_count(spark: SparkSession, name: str) -> int | None:
    """Row count held in the catalog statistics, if any."""
    stats = _describe(spark, name).get("Statistics")
    if not stats or "rows" not in stats:
        return None
    return int(stats.split(",")[1].strip().split(" ")[0])


def recorded_null_count(spark: SparkSession, name: str, column: str) -> int | None:
    """Null count of ``column`` held in the catalog statistics, if any."""
    v = _describe(spark, name, column).get("num_nulls")
    return None if v in (None, "NULL") else int(v)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Invalidate cached metadata and file lists so readers see new files."""
    spark.catalog.refreshTable(name)


def union_tables(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, duplicates kept.  Frames whose
    column names or types differ raise instead of being widened or cast."""
    if not frames:
        raise ValueError("no frames to union")
    first = frames[0]
    for i, f in enumerate(frames[1:], start=2):
        check_same_columns(first.schema, f.schema, f"frame {i}")
    return functools.reduce(lambda a, b: a.unionByName(b), frames)
