"""Data-quality checks: repeated keys and purchase quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.functions.dates import parse_date

ID = "identificacion"

# Quarantine reasons, in the order they are checked.
REASONS = ["fecha", "cliente", "categoria", "id"]


def duplicate_transaction_ids(purchases: DataFrame) -> DataFrame:
    """Transaction numbers used by two or more rows: row count and number of
    distinct versions (all columns compared, NULLs equal).

    Rows are first counted per distinct full row, a partial aggregate that
    folds resends map-side; the second aggregate is per number.
    """
    cols = purchases.columns
    versions = (
        purchases.where(F.col("id_transaccion").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy("id_transaccion")
        .agg(F.sum("_n").cast("bigint").alias("filas"), F.count(F.lit(1)).cast("bigint").alias("versiones"))
        .where(F.col("filas") >= 2)
    )


def _distinct_with_null(col: str):
    """Distinct values of ``col`` with NULL counted as one more value."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def balance_duplicates(rachas: DataFrame, retiros: DataFrame) -> DataFrame:
    """(customer, cut-off) pairs with several balance rows, and customers with
    several leaving rows; rows with a NULL ID or unreadable date are left out.
    ``valores`` counts distinct balances (NULL as one value) or leaving dates."""
    r = (
        rachas.select(ID, parse_date("corte_mes").alias("fecha"), "saldo")
        .where(F.col(ID).isNotNull() & F.col("fecha").isNotNull())
        .groupBy(ID, "fecha")
        .agg(F.count(F.lit(1)).alias("filas"), _distinct_with_null("saldo").alias("valores"))
        .where(F.col("filas") >= 2)
        .select(F.lit("rachas").alias("tabla"), ID, "fecha", "filas", "valores")
    )
    x = (
        retiros.select(ID, parse_date("fecha_retiro").alias("d"))
        .where(F.col(ID).isNotNull() & F.col("d").isNotNull())
        .groupBy(ID)
        .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("d").alias("valores"))
        .where(F.col("filas") >= 2)
        .select(F.lit("retiros").alias("tabla"), ID, F.lit(None).cast("date").alias("fecha"), "filas", "valores")
    )
    return r.unionByName(x).select(
        "tabla", ID, "fecha", F.col("filas").cast("bigint"), F.col("valores").cast("bigint")
    )


def classify_purchases(purchases: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Every purchase with ``motivo``, the first failing check: unreadable
    date, unknown customer, unknown category, missing transaction number;
    NULL when all pass.  Repeated rows are not a reason.

    Known IDs and codes are distinct key sets joined to the purchases; each
    is broadcast when Spark finds it small.  Otherwise purchases are the preserved side of a
    shuffled join, so adaptive execution can split the partition of a
    dominant customer, or of the NULL IDs, which all hash to one partition.
    """
    known_ids = customers.where(F.col(ID).isNotNull()).select(ID).distinct().withColumn("_cli", F.lit(True))
    known_codes = (
        categories.where(F.col("codigo_categoria").isNotNull())
        .select("codigo_categoria")
        .distinct()
        .withColumn("_cat", F.lit(True))
    )
    j = purchases.join(known_codes, "codigo_categoria", "left").join(
        known_ids, ID, "left"
    )
    motivo = (
        F.when(parse_date("fecha_transaccion").isNull(), F.lit("fecha"))
        .when(F.col("_cli").isNull(), F.lit("cliente"))
        .when(F.col("_cat").isNull(), F.lit("categoria"))
        .when(F.col("id_transaccion").isNull(), F.lit("id"))
    )
    return j.select(*purchases.columns, motivo.alias("motivo"))


def compare_extracts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that occur a different number of times in two extracts.

    No column identifies a row, so whole rows are compared, NULL equalling
    NULL: a changed row is one row removed and one added.  ``filas_antes``
    and ``filas_despues`` count the row in each extract.
    """
    both = before.select("*", F.lit(1).alias("_antes"), F.lit(0).alias("_despues")).unionByName(
        after.select("*", F.lit(0).alias("_antes"), F.lit(1).alias("_despues")))
    return (
        both.groupBy(before.columns)
        .agg(F.sum("_antes").alias("filas_antes"), F.sum("_despues").alias("filas_despues"))
        .where("filas_antes != filas_despues")
    )
