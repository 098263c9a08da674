"""Rows written to a few folders are not sorted, which would hold a task's rows in memory."""

import pytest
from pyspark.sql import DataFrameWriter

from cartera.sinks import catalog

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_while_writing(spark, monkeypatch):
    found, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        found.append(int(spark.conf.get(SETTING)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(SETTING)
    yield found
    assert spark.conf.get(SETTING) == before


def test_split_tables(spark, tmp_path, open_while_writing):
    df = spark.range(10).selectExpr("id", "if(id % 3 = 0, 'a', 'b') AS ruta")
    targets = {"a": ("abierta_a", ["id"]), "b": ("abierta_b", ["id"])}
    catalog.replace_external_split(spark, df, "ruta", targets, str(tmp_path / "t"))
    assert open_while_writing[0] >= 2
    assert sorted(r.id for r in spark.table("abierta_a").collect()) == [0, 3, 6, 9]
    assert spark.table("abierta_b").count() == 6
