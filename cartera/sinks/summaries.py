"""Monthly summaries of purchases, from which any span of months is profiled.

A summary is one row of counts, extremes and two sketches of a few kilobytes: one
estimates how many customers there were, the other any quantile of the amounts.
Both can be merged, so purchases are read again only for months that changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.dates import parse_date

MONTH = "mes"
SCHEMA = (
    "filas long, con_valor long, minimo decimal(20,5), maximo decimal(20,5), clientes binary, montos binary, "
    "huella decimal(38,0), mes string"
)
# Sizes of the sketches: customers to about 0.8 %, ranks of amounts to about 0.3 %.
CUSTOMERS_LG_K, AMOUNTS_K = 14, 1000
QUANTILES = {"mediana_aprox": 0.5, "p95_aprox": 0.95}


def _dated(purchases: DataFrame) -> DataFrame:
    month = F.date_format(parse_date("fecha_transaccion"), "yyyy-MM")
    return purchases.select(month.alias(MONTH), "identificacion", "valor_compra").where(F.col(MONTH).isNotNull())


def _fingerprint() -> Column:
    """A sum over the rows, so that their order doesn't matter but repeats do."""
    row = F.xxhash64("identificacion", F.isnull("identificacion"), "valor_compra")
    return F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("huella")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per month."""
    return spark.read.schema(SCHEMA).parquet(path).where("filas > 0")


def changed_months(purchases: DataFrame, path: str) -> list[str]:
    """Months whose purchases are no longer those that their summary stands for."""
    now = _dated(purchases).groupBy(MONTH).agg(F.count("*").alias("filas"), _fingerprint())
    try:
        stored = read_summaries(purchases.sparkSession, path).select(MONTH, "filas", "huella")
    except AnalysisException:  # nothing is there yet
        stored = now.limit(0)
    # Rows that only one side has; there is one per month.
    differing = now.exceptAll(stored).union(stored.exceptAll(now))
    return sorted(r[MONTH] for r in differing.select(MONTH).distinct().collect())


def renew_summaries(purchases: DataFrame, path: str, months: list[str] | None = None) -> list[str]:
    """Write the summaries of the months that changed, each in a folder of its own.

    ``months`` (``yyyy-MM``) names them if they are known, as after loading a
    monthly extract; otherwise a checksum of each month's rows tells.  A month
    that lost all its rows gets an empty summary.  Returns the months written.
    Purchases without a readable date belong to no month.
    """
    spark = purchases.sparkSession
    months = changed_months(purchases, path) if months is None else sorted(set(months))
    if not months:
        return months
    amount = F.col("valor_compra").cast("double")
    summaries = (
        _dated(purchases)
        .where(F.col(MONTH).isin(months))
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("filas"),
            F.count("valor_compra").alias("con_valor"),
            F.min("valor_compra").alias("minimo"),
            F.max("valor_compra").alias("maximo"),
            F.hll_sketch_agg("identificacion", CUSTOMERS_LG_K).alias("clientes"),
            F.kll_sketch_agg_double(amount, AMOUNTS_K).alias("montos"),
            _fingerprint(),
        )
    )
    every = spark.createDataFrame([(m,) for m in months], f"{MONTH} string")
    (
        every.join(summaries, MONTH, "left")
        .fillna(0, ["filas", "con_valor"])
        .repartition(MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )
    return months


def _merged() -> list[Column]:
    """One profile from several summaries."""
    amounts = F.kll_merge_agg_double(F.when(F.col("con_valor") > 0, F.col("montos")))
    filled = F.sum("con_valor") > 0
    return [
        F.sum("filas").alias("filas"),
        F.sum("con_valor").alias("con_valor"),
        F.min("minimo").alias("minimo"),
        F.max("maximo").alias("maximo"),
        F.hll_sketch_estimate(F.hll_union_agg("clientes")).cast("double").alias("clientes_aprox"),
        *(F.when(filled, F.kll_sketch_get_quantile_double(amounts, F.lit(q))).alias(n) for n, q in QUANTILES.items()),
    ]


def span_profile(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Profile the purchases from month ``first`` to ``last`` (``yyyy-MM``): a row,
    or none if there were no purchases."""
    span = summaries.where(F.col(MONTH).between(first, last))
    return span.groupBy(F.lit(first).alias("desde"), F.lit(last).alias("hasta")).agg(*_merged())


def rolling_profiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each month with purchases, profile the ``months`` months that end with it."""
    start = F.to_date(F.concat(MONTH, F.lit("-01")))
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.date_format(F.add_months(start, i), "yyyy-MM")
    )
    counted = summaries.withColumn(MONTH, F.explode(ends))
    return counted.join(summaries.select(MONTH), MONTH, "left_semi").groupBy(MONTH).agg(*_merged())
