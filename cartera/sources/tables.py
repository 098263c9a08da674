"""Reading stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The domain tables and the order their columns are stored in.
DOMAIN_TABLES = [
    "clientes",
    "transacciones",
    "categorias_consumo",
    "rachas",
    "retiros",
    "tarjetas_crudas",
]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder; filters and column selections made
    later are pushed into this scan by the optimizer."""
    return spark.read.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table, schema-qualified or not."""
    return spark.table(name)
