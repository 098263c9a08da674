"""Raw-sheet jobs over a folder of stored tables: cleaning steps, type
inference and loads into typed tables.

Tables written without an explicit ``path`` are external Parquet tables
under ``<warehouse>/external/<name>``.  The ``*_SQL`` constants state the
results in DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartera.functions.text import NULL_TOKENS
from cartera.operators import inference
from cartera.plans import loading
from cartera.sinks import catalog
from cartera.sources.tables import read_table

RAW_SHEET = "tarjetas_crudas"


external_location = catalog.default_location


def null_tokens_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sheet with missing-value markers turned into NULL."""
    return inference.apply_null_tokens(read_table(spark, folder, RAW_SHEET))


def scrub_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sheet with each ``|`` replaced by a space."""
    return inference.apply_scrub(read_table(spark, folder, RAW_SHEET))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The storage type decided for each raw sheet column."""
    return loading.infer_column_types(spark, read_table(spark, folder, RAW_SHEET))


def load_sheet_table(spark: SparkSession, folder: str, name: str = "tarjetas", path: str | None = None) -> DataFrame:
    """Full-refresh load of the raw sheet into an external typed table."""
    return loading.load_sheet(spark, read_table(spark, folder, RAW_SHEET), name, path or external_location(spark, name))


def load_frame_table(spark: SparkSession, folder: str, name: str = "clientes_cargados", path: str | None = None) -> DataFrame:
    """Save the typed customer table as a table, keeping its types."""
    return loading.load_frame(spark, read_table(spark, folder, "clientes"), name, path or external_location(spark, name))


def create_empty_table(spark: SparkSession, folder: str, name: str = "transacciones_nueva", path: str | None = None) -> DataFrame:
    """An empty external table with the purchase table's columns and types."""
    schema = read_table(spark, folder, "transacciones").schema
    return catalog.create_table(spark, name, schema, path or external_location(spark, name))


_RAW_COLUMNS = [
    "identificacion", "tipo_documento", "numero_cuenta", "tarjeta", "codigo_oficina",
    "anio_apertura", "procentaje_interes", "cupo_aprobado", "cuotas", "plan", "observacion",
    "fecha_corte", "disenio", "saldo_mora",
]
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nulled(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END)"


NULL_TOKENS_TO_NULL_SQL = "SELECT " + ", ".join(f"{_nulled(c)} AS {c}" for c in _RAW_COLUMNS) + f" FROM {RAW_SHEET}"
SCRUB_DELIMITER_SQL = "SELECT " + ", ".join(f"replace({c}, '|', ' ') AS {c}" for c in _RAW_COLUMNS) + f" FROM {RAW_SHEET}"


def _type_sql(c: str) -> str:
    x = _nulled(c)
    return f"""SELECT '{c}' AS columna, CASE
    WHEN count({x}) = 0 THEN 'string'
    WHEN bool_or(starts_with({x}, '0')) AND bool_and(length({x}) BETWEEN 17 AND 19) THEN 'string'
    WHEN bool_and(CASE WHEN {x} IS NOT NULL THEN
                  regexp_full_match({x}, '[+-]?[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL END) THEN 'bigint'
    WHEN bool_and(CASE WHEN {x} IS NOT NULL THEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                  AND length(regexp_extract({x}, '^[+-]?([0-9]*)', 1)) <= 15 END) THEN 'decimal(20,5)'
    ELSE 'string' END AS tipo FROM {RAW_SHEET}"""


INFER_COLUMN_TYPES_SQL = "\nUNION ALL ".join(_type_sql(c) for c in _RAW_COLUMNS)

# Storage types the raw sheet's columns load as.
SHEET_TYPES = {
    "identificacion": "BIGINT", "codigo_oficina": "BIGINT", "anio_apertura": "BIGINT",
    "procentaje_interes": "DECIMAL(20,5)", "cupo_aprobado": "BIGINT", "cuotas": "BIGINT",
    "saldo_mora": "DECIMAL(20,5)",
}


def _loaded(c: str) -> str:
    t = SHEET_TYPES.get(c)
    return f"CAST({_nulled(c)} AS {t}) AS {c}" if t else f"replace({_nulled(c)}, '|', ' ') AS {c}"


LOAD_SHEET_TABLE_SQL = "SELECT " + ", ".join(_loaded(c) for c in _RAW_COLUMNS) + f" FROM {RAW_SHEET}"
LOAD_FRAME_TABLE_SQL = """
SELECT replace(nombre, '|', ' ') AS nombre, identificacion, replace(tipo_documento, '|', ' ') AS tipo_documento,
       replace(clasificacion, '|', ' ') AS clasificacion, replace(tipo_tarjeta, '|', ' ') AS tipo_tarjeta,
       replace(fecha_apertura_tarjeta, '|', ' ') AS fecha_apertura_tarjeta,
       replace(estado_tarjeta, '|', ' ') AS estado_tarjeta
FROM clientes"""
CREATE_EMPTY_TABLE_SQL = "SELECT * FROM transacciones WHERE false"
