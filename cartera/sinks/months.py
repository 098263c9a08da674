"""A balance history stored by month, renewed month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.dates import parse_date
from cartera.sinks.catalog import reads_location

MONTH = "mes"


def with_month(rachas: DataFrame) -> DataFrame:
    """Add the month (``yyyy-MM``) of the cut-off; NULL where it is no date."""
    return rachas.withColumn(MONTH, F.date_format(parse_date("corte_mes"), "yyyy-MM"))


def _gathered(dated: DataFrame) -> DataFrame:
    """Bring each month's rows together, in as many tasks as their size asks for,
    so that not every task writes a file into every month."""
    return dated.hint("rebalance", MONTH)


def write_history(rachas: DataFrame, path: str) -> None:
    """Store a whole history below ``path``, one folder per month."""
    _gathered(with_month(rachas)).write.mode("errorifexists").partitionBy(MONTH).parquet(path)


def replace_months(extract: DataFrame, path: str) -> None:
    """Put an extract in the place of the stored rows of its months.

    Other months' files are not touched, and bringing an extract in again
    changes nothing.  An extract with an unreadable cut-off belongs to no
    month and fails before anything is replaced, as does one that reads the
    history itself.
    """
    if reads_location(extract, path):
        raise ValueError(f"the extract reads {path!r}, the history it would replace")
    unread = F.raise_error(F.concat(F.lit("cut-off is no date: "), F.coalesce("corte_mes", F.lit("NULL"))))
    (
        _gathered(with_month(extract).withColumn(MONTH, F.coalesce(MONTH, unread.cast("string"))))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history with its month as text."""
    schema = "identificacion bigint, corte_mes string, saldo decimal(20,5), mes string"
    return spark.read.schema(schema).parquet(path)
