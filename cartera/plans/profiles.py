"""Profiling, cleaning and quality jobs over a folder of stored tables.

The ``*_SQL`` constants state the same results in DuckDB over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.operators import keys, profiling, quality
from cartera.plans.sqlparts import parse_date_sql
from cartera.sinks import catalog, summaries
from cartera.sources.tables import DOMAIN_TABLES, read_table

SPENDING_TABLES = ["clientes", "transacciones", "categorias_consumo"]


def _tables(spark: SparkSession, folder: str, names=SPENDING_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, non-null, exact distinct, minimum and maximum per column."""
    return profiling.profile_tables(_tables(spark, folder), distinct="exact")


def approx_profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The profile with sketched distinct counts: one pass, no wide shuffle."""
    return profiling.profile_tables(_tables(spark, folder), distinct="approx")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count beside each column's non-null count."""
    return profiling.null_profile(_tables(spark, folder))


def column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored values of the categorical columns, with row counts."""
    return profiling.column_domains(_tables(spark, folder))


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes of the opening date, purchase date and amount, as stored."""
    t = _tables(spark, folder)
    return profiling.value_ranges(t["clientes"], t["transacciones"])


def customer_names_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct holder names per customer ID."""
    return profiling.distinct_per_key(read_table(spark, folder, "clientes"), ["identificacion"], "nombre")


def names_per_id_doc_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest count of names for any (ID, document type) as stored."""
    return profiling.check_dependency(
        read_table(spark, folder, "clientes"), ["identificacion", "tipo_documento"], "nombre"
    )


def category_names_per_code_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest count of names for any category code."""
    return profiling.check_dependency(
        read_table(spark, folder, "categorias_consumo"), ["codigo_categoria"], "nombre_categoria"
    )


def key_discovery(spark: SparkSession, folder: str, tolerancia: float = keys.TOLERANCE) -> DataFrame:
    """The smallest sets of columns that determine each other column of a table,
    but for the share ``tolerancia`` of its rows."""
    found = [
        (name, *row)
        for name in [*SPENDING_TABLES, "rachas", "retiros"]
        for row in keys.determining_sets(read_table(spark, folder, name), tolerancia)
    ]
    return spark.createDataFrame(found, "tabla string, columnas string, determina string, excepciones long")


def monthly_profile_rollup(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Purchases of the last twelve months, profiled for every month.

    Monthly summaries are kept under ``path`` (by default under the warehouse);
    only those of months whose purchases changed are written again.
    """
    path = path or catalog.default_location(spark, "resumen_transacciones")
    summaries.renew_summaries(read_table(spark, folder, "transacciones"), path)
    return summaries.rolling_profiles(summaries.read_summaries(spark, path))


def transaction_id_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null transaction numbers beside distinct ones."""
    return profiling.check_unique(read_table(spark, folder, "transacciones"), "id_transaccion")


def approx_transaction_id_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null transaction numbers beside an estimate of distinct ones."""
    return profiling.check_unique(read_table(spark, folder, "transacciones"), "id_transaccion", approx=True)


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Column positions and stored types of the six domain tables."""
    return profiling.describe_tables(spark, _tables(spark, folder, DOMAIN_TABLES))


def doc_type_domain_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lowercased document types."""
    return profiling.doc_type_domain_lower(read_table(spark, folder, "clientes"))


def card_status_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Card status per customer row, typos corrected."""
    return profiling.card_status_fixed(read_table(spark, folder, "clientes"))


def clean_customers(spark: SparkSession, folder: str, target: str = "clientes_limpios") -> DataFrame:
    """Write the cleaned customer table ``target`` (external, under the
    warehouse) and read it back."""
    cleaned = profiling.clean_customers(read_table(spark, folder, "clientes"))
    catalog.replace_external(spark, cleaned, target, catalog.default_location(spark, target))
    catalog.refresh_table(spark, target)
    return spark.table(target)


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction numbers used by several rows, resends told from conflicts."""
    return quality.duplicate_transaction_ids(read_table(spark, folder, "transacciones"))


def balance_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (customer, cut-off) balances and repeated leaving rows."""
    return quality.balance_duplicates(read_table(spark, folder, "rachas"), read_table(spark, folder, "retiros"))


def quarantine_transactions(
    spark: SparkSession,
    folder: str,
    clean_table: str = "transacciones_limpias",
    quarantine_table: str = "transacciones_cuarentena",
    path: str | None = None,
) -> DataFrame:
    """Split purchases into a clean table and a quarantine table with the
    reason, then return both read back with ``motivo``.

    The classified purchases are written once, partitioned by destination,
    under ``path`` (by default under the warehouse); the two external tables
    are defined over the two partition folders.  One scan and one set of
    joins serve both tables, and nothing is cached.
    """
    t = _tables(spark, folder)
    classified = quality.classify_purchases(t["transacciones"], t["clientes"], t["categorias_consumo"])
    routed = classified.withColumn(
        "destino", F.when(F.col("motivo").isNull(), F.lit("limpias")).otherwise(F.lit("cuarentena"))
    )
    columns = t["transacciones"].columns
    catalog.replace_external_split(
        spark,
        routed,
        "destino",
        {"limpias": (clean_table, columns), "cuarentena": (quarantine_table, [*columns, "motivo"])},
        path or catalog.default_location(spark, "transacciones_clasificadas"),
    )
    return spark.table(clean_table).withColumn("motivo", F.lit(None).cast("string")).unionByName(
        spark.table(quarantine_table)
    )


# Stored column names and DuckDB types of the spending tables.
_SCHEMAS = {
    "clientes": ["nombre", "identificacion", "tipo_documento", "clasificacion", "tipo_tarjeta",
                 "fecha_apertura_tarjeta", "estado_tarjeta"],
    "transacciones": ["identificacion", "id_transaccion", "fecha_transaccion", "codigo_categoria",
                      "estado", "valor_compra"],
    "categorias_consumo": ["codigo_categoria", "nombre_categoria", "ciudad", "departamento"],
}


def _profile_sql(distinct: bool) -> str:
    parts = []
    for t, cols in _SCHEMAS.items():
        for c in cols:
            d = f"count(DISTINCT {c}) AS distintos, " if distinct else ""
            parts.append(
                f"SELECT '{t}' AS tabla, '{c}' AS columna, count(*) AS filas, count({c}) AS no_nulos, "
                f"{d}CAST(min({c}) AS VARCHAR) AS minimo, CAST(max({c}) AS VARCHAR) AS maximo FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


PROFILE_TABLES_SQL = _profile_sql(True)
NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tabla, '{c}' AS columna, count(*) AS total, count({c}) AS no_nulos FROM {t}"
    for t, cols in _SCHEMAS.items()
    for c in cols
)
COLUMN_DOMAINS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tabla, '{c}' AS columna, {c} AS valor, count(*) AS filas FROM {t} GROUP BY {c}"
    for t, cols in profiling.CATEGORICAL_COLUMNS.items()
    for c in cols
)
VALUE_RANGES_SQL = """
SELECT (SELECT max(fecha_apertura_tarjeta) FROM clientes) AS maxima_fecha_apertura,
       (SELECT min(fecha_apertura_tarjeta) FROM clientes) AS minima_fecha_apertura,
       (SELECT max(fecha_transaccion) FROM transacciones) AS maxima_fecha_transaccion,
       (SELECT min(fecha_transaccion) FROM transacciones) AS minima_fecha_transaccion,
       (SELECT max(valor_compra) FROM transacciones) AS maximo_valor,
       (SELECT min(valor_compra) FROM transacciones) AS minimo_valor"""
CUSTOMER_NAMES_PER_ID_SQL = """
SELECT identificacion, count(DISTINCT nombre) AS cantidad FROM clientes GROUP BY identificacion"""
NAMES_PER_ID_DOC_MAX_SQL = """
SELECT coalesce(max(n), 0) AS cantidad FROM (
  SELECT count(DISTINCT nombre) AS n FROM clientes GROUP BY identificacion, tipo_documento)"""
CATEGORY_NAMES_PER_CODE_MAX_SQL = """
SELECT coalesce(max(n), 0) AS cantidad FROM (
  SELECT count(DISTINCT nombre_categoria) AS n FROM categorias_consumo GROUP BY codigo_categoria)"""
TRANSACTION_ID_UNIQUENESS_SQL = """
SELECT count(id_transaccion) AS transacciones, count(DISTINCT id_transaccion) AS diferentes_transacciones
FROM transacciones"""
DOC_TYPE_DOMAIN_LOWER_SQL = "SELECT DISTINCT lower(tipo_documento) AS tipo_documento FROM clientes"
CARD_STATUS_FIXED_SQL = """
SELECT CASE WHEN lower(estado_tarjeta) = 'açtiva' THEN 'Activa'
            WHEN lower(estado_tarjeta) = 'inativa' THEN 'Inactiva'
            ELSE estado_tarjeta END AS estado_tarjeta
FROM clientes"""
CLEAN_CUSTOMERS_SQL = """
SELECT nombre, identificacion, lower(tipo_documento) AS tipo_documento, clasificacion, tipo_tarjeta,
       fecha_apertura_tarjeta,
       CASE WHEN lower(estado_tarjeta) = 'açtiva' THEN 'Activa'
            WHEN lower(estado_tarjeta) = 'inativa' THEN 'Inactiva'
            ELSE estado_tarjeta END AS estado_tarjeta
FROM clientes"""
DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT id_transaccion, count(*) AS filas,
       count(DISTINCT (identificacion, id_transaccion, fecha_transaccion, codigo_categoria, estado, valor_compra)) AS versiones
FROM transacciones WHERE id_transaccion IS NOT NULL
GROUP BY id_transaccion HAVING count(*) >= 2"""
BALANCE_DUPLICATES_SQL = f"""
SELECT 'rachas' AS tabla, identificacion, fecha, count(*) AS filas,
       count(DISTINCT saldo) + max(CASE WHEN saldo IS NULL THEN 1 ELSE 0 END) AS valores
FROM (SELECT identificacion, {parse_date_sql('corte_mes')} AS fecha, saldo FROM rachas)
WHERE identificacion IS NOT NULL AND fecha IS NOT NULL
GROUP BY identificacion, fecha HAVING count(*) >= 2
UNION ALL
SELECT 'retiros' AS tabla, identificacion, CAST(NULL AS DATE) AS fecha, count(*) AS filas,
       count(DISTINCT d) AS valores
FROM (SELECT identificacion, {parse_date_sql('fecha_retiro')} AS d FROM retiros)
WHERE identificacion IS NOT NULL AND d IS NOT NULL
GROUP BY identificacion HAVING count(*) >= 2"""
QUARANTINE_TRANSACTIONS_SQL = f"""
SELECT t.*, CASE
    WHEN {parse_date_sql('t.fecha_transaccion')} IS NULL THEN 'fecha'
    WHEN t.identificacion IS NULL OR t.identificacion NOT IN (
        SELECT identificacion FROM clientes WHERE identificacion IS NOT NULL) THEN 'cliente'
    WHEN t.codigo_categoria IS NULL OR t.codigo_categoria NOT IN (
        SELECT codigo_categoria FROM categorias_consumo WHERE codigo_categoria IS NOT NULL) THEN 'categoria'
    WHEN t.id_transaccion IS NULL THEN 'id'
  END AS motivo
FROM transacciones t"""
DESCRIBE_TABLES_SQL = """
SELECT table_name AS tabla, CAST(ordinal_position AS INTEGER) AS posicion, column_name AS columna,
       CASE WHEN data_type = 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS tipo
FROM information_schema.columns
WHERE table_name IN ('clientes', 'transacciones', 'categorias_consumo', 'rachas', 'retiros', 'tarjetas_crudas')"""
