"""A history of the rows that successive full extracts of a table held.

Each distinct row has a period for every stretch of extracts that held it equally
often.  An extract writes the periods that it ended and all that are open since,
each into a folder of its own; what earlier extracts ended is never written again.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartera.functions.dates import date_literal
from cartera.sinks.catalog import reads_location

PERIOD = StructType().add("filas", "long").add("desde", "date").add("hasta", "date").add("abierta", "boolean")
FOLDER = "extracto"  # each extract writes below a folder of this name and its date


def _read(spark: SparkSession, columns: StructType, path: str, dates: list[str]) -> DataFrame:
    """The periods that the extracts of these dates wrote."""
    schema = StructType([*columns, *PERIOD]).add(FOLDER, "string")
    if not dates:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, "periodos")).where(F.col(FOLDER).isin(dates))


def extract_dates(spark: SparkSession, path: str) -> list[str]:
    """Dates of the extracts in the history, in order."""
    try:
        return sorted({r.fecha for r in spark.read.schema("fecha string").json(os.path.join(path, "extractos")).collect()})
    except AnalysisException:  # nothing is there yet
        return []


def bring_in(extract: DataFrame, date: str | _dt.date, path: str) -> None:
    """Add a table's full extract of ``date`` to the history below ``path``.

    Rows are the same if all columns are equal, NULL equalling NULL.  Extracts
    come in the order of their dates.  Bringing in the newest one again replaces
    what it wrote before, and so does one that was interrupted.
    """
    spark, date, columns = extract.sparkSession, str(date), extract.columns
    if reads_location(extract, path):
        raise ValueError(f"the extract reads {path!r}, the history it would change")
    dates = extract_dates(spark, path)
    if dates and dates[-1] > date:
        raise ValueError(f"{path!r} already has an extract later than {date}")
    earlier = [d for d in dates if d < date][-1:]
    # Grouped, not joined, as grouping treats NULLs as equal.
    before = _read(spark, extract.schema, path, earlier).where("abierta").select(*columns, "filas", "desde")
    now = extract.groupBy(*columns).agg(F.count("*").alias("ahora"))
    both = before.unionByName(now, allowMissingColumns=True).groupBy(*columns)
    rows = both.agg(*(F.max(c).alias(c) for c in ("filas", "desde", "ahora")))
    same = F.col("filas").eqNullSafe(F.col("ahora"))
    period = lambda rows, since, until, open_: F.struct(
        *(c.alias(f.name) for c, f in zip((rows, since, until, open_), PERIOD, strict=True))
    )
    none, today = F.lit(None).cast("date"), date_literal(date)
    ended = F.when(~same & F.col("filas").isNotNull(), period(F.col("filas"), F.col("desde"), date_literal(earlier[0]) if earlier else none, F.lit(False)))
    current = F.when(F.col("ahora").isNotNull(), period(F.col("ahora"), F.when(same, F.col("desde")).otherwise(today), none, F.lit(True)))
    periods = rows.select(*columns, F.inline(F.array_compact(F.array(ended, current))))
    periods.write.mode("overwrite").partitionBy("abierta").parquet(os.path.join(path, "periodos", f"{FOLDER}={date}"))
    if date not in dates:
        spark.createDataFrame([(date,)], "fecha string").write.mode("append").json(os.path.join(path, "extractos"))


def read_periods(spark: SparkSession, columns: StructType, path: str) -> DataFrame:
    """Every row with how often each extract of a period held it (``filas``), and
    the first and last of these; ``hasta`` is NULL while the period goes on."""
    dates = extract_dates(spark, path)
    ended, current = _read(spark, columns, path, dates).where("NOT abierta"), _read(spark, columns, path, dates[-1:]).where("abierta")
    return ended.union(current).drop("abierta", FOLDER)


def extract_of(periods: DataFrame, date: str | _dt.date) -> DataFrame:
    """The extract of a date, rebuilt from the history."""
    day = date_literal(date)
    valid = periods.where((F.col("desde") <= day) & (F.col("hasta").isNull() | (F.col("hasta") >= day)))
    return valid.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "filas"))).drop("col", "filas", "desde", "hasta")
