"""Spending jobs over a folder of stored tables (``<folder>/<table>.parquet``).

Each job reads the customer, purchase and category tables and returns a lazy
``DataFrame``; nothing runs until the caller acts on it.  The ``*_SQL``
constants state the same results in DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartera.operators import ranking
from cartera.plans.sqlparts import parse_date_sql
from cartera.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "clientes"),
        read_table(spark, folder, "transacciones"),
        read_table(spark, folder, "categorias_consumo"),
    )


def top_categories(spark: SparkSession, folder: str, n: int = 2, op: str = "<=") -> DataFrame:
    """Each customer's ``n`` most frequent categories over all purchases."""
    c, t, k = _inputs(spark, folder)
    return ranking.top_categories(c, t, k, n=n, op=op)


def top_categories_in_period(
    spark: SparkSession, folder: str, start: str = "2023-01-01", end: str = "2023-06-30",
    n: int = 2, op: str = "<=",
) -> DataFrame:
    """Top categories counting only purchases dated in ``[start, end]``."""
    c, t, k = _inputs(spark, folder)
    return ranking.top_categories(c, t, k, n=n, op=op, start=start, end=end)


def top_categories_rank_equals(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Each customer's category at exactly rank ``n``."""
    return top_categories(spark, folder, n=n, op="=")


def top_categories_rank_at_least(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each customer's categories from rank ``n`` down: the long tail."""
    return top_categories(spark, folder, n=n, op=">=")


def top_categories_by_amount(spark: SparkSession, folder: str, n: int = 2, op: str = "<=") -> DataFrame:
    """Each customer's ``n`` favourite categories by approved spend."""
    c, t, k = _inputs(spark, folder)
    return ranking.top_categories_by_amount(c, t, k, n=n, op=op)


def monthly_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Approved spend and purchase count per month and category."""
    _, t, k = _inputs(spark, folder)
    return ranking.monthly_category_spend(t, k)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase count and latest date per customer and category, unranked."""
    c, t, k = _inputs(spark, folder)
    return ranking.category_counts(c, t, k)


def customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row beside each purchase of its ID."""
    c, t, _ = _inputs(spark, folder)
    return ranking.customer_purchases(c, t)


def purchases_with_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with its category name and city."""
    _, t, k = _inputs(spark, folder)
    return ranking.purchases_with_category(t, k)


def _counts_sql(where: str = "") -> str:
    return f"""
WITH c AS (
  SELECT nombre, identificacion, lower(tipo_documento) AS tipo_documento FROM clientes
), t AS (
  SELECT identificacion, id_transaccion, codigo_categoria,
         {parse_date_sql('fecha_transaccion')} AS fecha
  FROM transacciones {where}
), j AS (
  SELECT c.nombre, c.identificacion, c.tipo_documento, k.nombre_categoria,
         t.id_transaccion, t.fecha
  FROM c
  LEFT JOIN t ON c.identificacion = t.identificacion
  LEFT JOIN categorias_consumo k ON t.codigo_categoria = k.codigo_categoria
)
SELECT nombre, identificacion, tipo_documento, nombre_categoria,
       count(id_transaccion) AS cantidad_compras, max(fecha) AS maxima_fecha_transaccion
FROM j GROUP BY ALL"""


def _top_sql(cut: str, where: str = "") -> str:
    return f"""
WITH counts AS ({_counts_sql(where)}
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY identificacion, tipo_documento
      ORDER BY cantidad_compras DESC NULLS LAST, maxima_fecha_transaccion DESC NULLS LAST,
               nombre_categoria ASC NULLS LAST, nombre ASC NULLS LAST) AS ranking
  FROM counts
)
SELECT nombre, identificacion, tipo_documento, nombre_categoria, cantidad_compras,
       maxima_fecha_transaccion, CAST(ranking AS BIGINT) AS ranking
FROM ranked WHERE ranking {cut}
ORDER BY identificacion, ranking"""


CATEGORY_COUNTS_SQL = _counts_sql()
TOP_CATEGORIES_SQL = _top_sql("<= 2")
TOP_CATEGORIES_RANK_EQUALS_SQL = _top_sql("= 2")
TOP_CATEGORIES_RANK_AT_LEAST_SQL = _top_sql(">= 3")
TOP_CATEGORIES_IN_PERIOD_SQL = _top_sql(
    "<= 2",
    f"WHERE {parse_date_sql('fecha_transaccion')} BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'",
)

CUSTOMER_PURCHASES_SQL = """
SELECT c.nombre, c.identificacion, lower(c.tipo_documento) AS tipo_documento,
       t.id_transaccion, t.fecha_transaccion, t.codigo_categoria, t.valor_compra
FROM clientes c LEFT JOIN transacciones t ON c.identificacion = t.identificacion"""

PURCHASES_WITH_CATEGORY_SQL = """
SELECT t.identificacion, t.id_transaccion, t.fecha_transaccion, t.codigo_categoria,
       t.estado, t.valor_compra, k.nombre_categoria, k.ciudad
FROM transacciones t LEFT JOIN categorias_consumo k ON t.codigo_categoria = k.codigo_categoria"""

TOP_CATEGORIES_BY_AMOUNT_SQL = """
WITH c AS (
  SELECT nombre, identificacion, lower(tipo_documento) AS tipo_documento FROM clientes
), t AS (
  SELECT identificacion, id_transaccion, codigo_categoria, valor_compra FROM transacciones
  WHERE lower(trim(estado)) = 'aprobada'
), j AS (
  SELECT c.nombre, c.identificacion, c.tipo_documento, k.nombre_categoria, t.id_transaccion, t.valor_compra
  FROM c
  LEFT JOIN t ON c.identificacion = t.identificacion
  LEFT JOIN categorias_consumo k ON t.codigo_categoria = k.codigo_categoria
), g AS (
  SELECT nombre, identificacion, tipo_documento, nombre_categoria,
         CAST(coalesce(sum(valor_compra), 0) AS DECIMAL(38,5)) AS monto_total,
         count(id_transaccion) AS cantidad_compras
  FROM j GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY identificacion, tipo_documento
      ORDER BY monto_total DESC NULLS LAST, cantidad_compras DESC NULLS LAST,
               nombre_categoria ASC NULLS LAST, nombre ASC NULLS LAST) AS ranking
  FROM g
)
SELECT nombre, identificacion, tipo_documento, nombre_categoria, monto_total, cantidad_compras,
       CAST(ranking AS BIGINT) AS ranking
FROM ranked WHERE ranking <= 2"""

MONTHLY_CATEGORY_SPEND_SQL = f"""
SELECT date_trunc('month', t.fecha)::DATE AS mes, k.nombre_categoria,
       CAST(sum(t.valor_compra) AS DECIMAL(38,5)) AS monto_total, count(t.id_transaccion) AS cantidad_compras
FROM (SELECT *, {parse_date_sql('fecha_transaccion')} AS fecha FROM transacciones
      WHERE lower(trim(estado)) = 'aprobada') t
LEFT JOIN categorias_consumo k ON t.codigo_categoria = k.codigo_categoria
WHERE t.fecha IS NOT NULL
GROUP BY ALL"""
