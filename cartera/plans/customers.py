"""Customer jobs over a folder of stored tables: one row per person, shared
tastes, unusual purchases, balances at each purchase, the risk of leaving, debts
after leaving and tables for sharing.

The ``*_SQL`` constants state the same results in DuckDB.  Tables are
written as external Parquet tables under the warehouse.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.text import NULL_TOKENS
from cartera.operators import customers, timeline
from cartera.operators.sharing import pseudonymize
from cartera.plans import sheets
from cartera.plans.sqlparts import level_sql, parse_date_sql
from cartera.sinks import catalog
from cartera.sources.tables import read_table

SHARED_TABLES = ["clientes", "transacciones", "rachas", "retiros"]


def _saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    catalog.replace_external(spark, df, name, catalog.default_location(spark, name))
    catalog.refresh_table(spark, name)
    return spark.table(name)


def customer_master(spark: SparkSession, folder: str, target: str = "personas",
                    unnamed: str = "clientes_sin_id") -> DataFrame:
    """Write one row per person to ``target`` and the card rows without an ID
    to ``unnamed``; returns the persons."""
    clientes = read_table(spark, folder, "clientes")
    _saved(spark, clientes.where("identificacion IS NULL"), unnamed)
    return _saved(spark, customers.customer_master(clientes), target)


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in common and lift of every pair of spending categories."""
    return customers.category_affinity(*(read_table(spark, folder, t) for t in ("transacciones", "categorias_consumo")))


def unusual_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Approved purchases of over 20 times the customer's median amount."""
    return customers.unusual_purchases(read_table(spark, folder, "transacciones"))


def balance_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the customer's latest balance on or before its date."""
    return timeline.balance_at_purchase(read_table(spark, folder, "transacciones"), read_table(spark, folder, "rachas"))


def exit_risk(spark: SparkSession, folder: str, corte: str = "2024-06-30", plazo: int = 90) -> DataFrame:
    """How likely each current customer is to leave within ``plazo`` days of
    ``corte``, beside whether it did."""
    return timeline.exit_risk(*(read_table(spark, folder, t) for t in ("rachas", "retiros", "transacciones")), corte, plazo)


def debt_after_exit(spark: SparkSession, folder: str, target: str = "cobranza_retirados") -> DataFrame:
    """Load the raw card sheet, then write the accounts of departed customers
    that still owe to ``target``."""
    tarjetas = sheets.load_sheet_table(spark, folder)
    return _saved(spark, customers.debt_after_exit(tarjetas, read_table(spark, folder, "retiros")), target)


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers still there after each month, by starting level."""
    return customers.customer_survival(read_table(spark, folder, "rachas"), read_table(spark, folder, "retiros"))


def pseudonymize_tables(spark: SparkSession, folder: str, secret: str | None = None, prefix: str = "compartir_") -> DataFrame:
    """Write the customer tables without names and with pseudonyms for IDs;
    returns how many rows of each table every pseudonym has.

    The secret is the argument or the setting ``spark.cartera.sharing.secret``.
    Without either, a random one serves this run alone.
    """
    secret = secret or spark.conf.get("spark.cartera.sharing.secret", None) or secrets.token_hex(32)
    written = [
        _saved(spark, pseudonymize(read_table(spark, folder, t), secret), prefix + t)
        .where("identificacion IS NOT NULL")
        .select(F.col("identificacion").alias("seudonimo"), F.lit(t).alias("tabla"))
        for t in SHARED_TABLES
    ]
    rows = written[0]
    for more in written[1:]:
        rows = rows.union(more)
    return rows.groupBy("seudonimo").agg(*(F.count_if(F.col("tabla") == t).alias(f"filas_{t}") for t in SHARED_TABLES))


CUSTOMER_MASTER_SQL = f"""
WITH cards AS (
  SELECT DISTINCT * FROM clientes WHERE identificacion IS NOT NULL
), named AS (
  SELECT identificacion, lower(trim(tipo_documento)) AS tipo_documento, nombre, count(*) AS n
  FROM cards WHERE nombre IS NOT NULL GROUP BY identificacion, lower(trim(tipo_documento)), nombre
  QUALIFY row_number() OVER (PARTITION BY identificacion, lower(trim(tipo_documento)) ORDER BY n DESC, nombre) = 1
), people AS (
  SELECT identificacion, lower(trim(tipo_documento)) AS tipo_documento, count(*) AS tarjetas,
         count(*) FILTER (lower(trim(estado_tarjeta)) IN ('activa', 'açtiva')) AS tarjetas_activas,
         min({parse_date_sql('fecha_apertura_tarjeta')}) AS primera_apertura
  FROM cards GROUP BY ALL
)
SELECT p.identificacion, p.tipo_documento, n.nombre, p.tarjetas, p.tarjetas_activas, p.primera_apertura
FROM people p LEFT JOIN named n
  ON p.identificacion = n.identificacion AND p.tipo_documento IS NOT DISTINCT FROM n.tipo_documento"""
CATEGORY_AFFINITY_SQL = """
WITH used AS (
  SELECT DISTINCT t.identificacion, lower(trim(c.nombre_categoria)) AS categoria
  FROM transacciones t JOIN categorias_consumo c USING (codigo_categoria)
  WHERE t.identificacion IS NOT NULL AND c.nombre_categoria IS NOT NULL
), sizes AS (SELECT categoria, count(*) AS n FROM used GROUP BY categoria),
pairs AS (
  SELECT a.categoria AS categoria_a, b.categoria AS categoria_b, count(*) AS ambos
  FROM used a JOIN used b ON a.identificacion = b.identificacion AND a.categoria < b.categoria GROUP BY ALL
)
SELECT categoria_a, categoria_b, a.n AS clientes_a, b.n AS clientes_b, ambos,
       ambos * (SELECT count(DISTINCT identificacion) FROM used) / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.categoria = categoria_a JOIN sizes b ON b.categoria = categoria_b"""
UNUSUAL_PURCHASES_SQL = """
WITH purchases AS (
  SELECT DISTINCT * FROM transacciones
  WHERE lower(trim(estado)) = 'aprobada' AND identificacion IS NOT NULL AND valor_compra > 0
), ranked AS (
  SELECT identificacion, valor_compra, count(*) OVER (PARTITION BY identificacion) AS n,
         row_number() OVER (PARTITION BY identificacion ORDER BY valor_compra) AS i
  FROM purchases
)
SELECT p.*, r.valor_compra AS mediana
FROM purchases p JOIN ranked r ON p.identificacion = r.identificacion AND r.i = (r.n + 1) // 2 AND r.n >= 10
WHERE p.valor_compra > 20 * r.valor_compra"""
BALANCE_AT_PURCHASE_SQL = f"""
WITH levels AS (
  SELECT identificacion, {parse_date_sql('corte_mes')} AS corte_mes, max(saldo) AS saldo
  FROM rachas WHERE identificacion IS NOT NULL GROUP BY ALL HAVING corte_mes IS NOT NULL
)
SELECT t.*, l.corte_mes, l.saldo, CASE WHEN l.corte_mes IS NOT NULL THEN {level_sql('l.saldo')} END AS nivel
FROM transacciones t ASOF LEFT JOIN levels l
  ON t.identificacion = l.identificacion AND {parse_date_sql('t.fecha_transaccion')} >= l.corte_mes"""
DEBT_AFTER_EXIT_SQL = f"""
WITH cards AS (
  SELECT try_cast(identificacion AS BIGINT) AS identificacion,
         CASE WHEN numero_cuenta NOT IN ({', '.join(f"'{m}'" for m in sorted(NULL_TOKENS))}) THEN replace(numero_cuenta, '|', ' ') END AS numero_cuenta,
         {parse_date_sql('fecha_corte')} AS fecha_corte, try_cast(saldo_mora AS DECIMAL(20, 5)) AS saldo_mora
  FROM tarjetas_crudas
), latest AS (
  SELECT identificacion, numero_cuenta, fecha_corte, max(saldo_mora) AS saldo_mora
  FROM cards WHERE identificacion IS NOT NULL AND fecha_corte IS NOT NULL
  GROUP BY identificacion, numero_cuenta, fecha_corte
  QUALIFY row_number() OVER (PARTITION BY identificacion, numero_cuenta ORDER BY fecha_corte DESC) = 1
), exits AS (
  SELECT identificacion, max({parse_date_sql('fecha_retiro')}) AS fecha_retiro FROM retiros GROUP BY identificacion
)
SELECT identificacion, numero_cuenta, fecha_retiro, fecha_corte, saldo_mora
FROM latest JOIN exits USING (identificacion)
WHERE fecha_corte >= fecha_retiro AND saldo_mora > 0"""
CUSTOMER_SURVIVAL_SQL = f"""
WITH dated AS (
  SELECT identificacion, {parse_date_sql('corte_mes')} AS corte, saldo FROM rachas
), study AS (SELECT max(corte) AS fin FROM dated),
starts AS (
  SELECT identificacion, corte AS entrada, max(saldo) AS saldo
  FROM dated WHERE identificacion IS NOT NULL AND corte IS NOT NULL GROUP BY identificacion, corte
  QUALIFY row_number() OVER (PARTITION BY identificacion ORDER BY corte) = 1
), exits AS (
  SELECT identificacion, max({parse_date_sql('fecha_retiro')}) AS salida FROM retiros GROUP BY identificacion
), times AS (
  SELECT {level_sql('saldo')} AS nivel_inicial, date_diff('month', entrada, least(coalesce(salida, fin), fin)) AS t,
         coalesce(salida <= fin, false) AS salio
  FROM starts LEFT JOIN exits USING (identificacion), study
  WHERE salida IS NULL OR salida >= entrada
), months AS (
  SELECT nivel_inicial, unnest(range(max(t) + 1)) AS meses FROM times GROUP BY nivel_inicial
), risk AS (
  SELECT nivel_inicial, meses, count(*) AS en_riesgo, count(*) FILTER (t = meses AND salio) AS retiros
  FROM months JOIN times USING (nivel_inicial) WHERE t >= meses GROUP BY ALL
)
SELECT *, product(1 - retiros / en_riesgo) OVER (PARTITION BY nivel_inicial ORDER BY meses) AS supervivencia
FROM risk"""
