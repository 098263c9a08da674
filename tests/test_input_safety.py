"""Loads that must neither change a value nor harm a table."""

import os
import tempfile

import pandas as pd
import pytest
from cartera.sinks import catalog
from cartera.sources.workbooks import iter_sheet_rows, read_workbooks
from xlsx_util import write_xlsx


@pytest.fixture
def folder(scratch):
    return tempfile.mkdtemp(dir=scratch)


def sheet_rows(folder, rows, **options):
    path = os.path.join(folder, "libro.xlsx")
    write_xlsx(path, [("hoja", rows)], **options)
    with open(path, "rb") as f:
        return list(iter_sheet_rows(f.read()))


def test_numbers_and_dates_of_workbooks(folder):
    cells = [("1.0000000000000001E-5", 0), ("12.0", 3), ("44957", 1), ("44957.5", 2), ("-3.5", 0), ("123456789012345678", 0), ("1", 1)]
    assert sheet_rows(folder, [cells]) == [
        ["0.00001", "12", "2023-01-31", "2023-01-31 12:00:00", "-3.5", "123456789012345678", "1900-01-01"]
    ]
    assert sheet_rows(folder, [[("43495", 1), ("0", 1)]], from_1904=True) == [["2023-01-31", "1904-01-01"]]


def test_cell_without_a_header_raises(spark, folder):
    write_xlsx(os.path.join(folder, "a.xlsx"), [("hoja", [["a", "b"], ["1", "2", None], ["1", "2", "3"]])])
    with pytest.raises(Exception, match="row 3 of the sheet has a cell without a header"):
        read_workbooks(spark, folder).collect()


def test_reading_the_target_by_path_is_refused(spark, folder):
    path = os.path.join(folder, "con espacio")
    catalog.replace_external(spark, spark.range(3), "espaciada", path)
    with pytest.raises(ValueError, match="it would replace"):
        catalog.replace_external(spark, spark.read.parquet(path), "espaciada", path)
    assert spark.read.parquet(path).count() == 3


def test_new_table_has_no_data_file(spark, folder):
    path = os.path.join(folder, "t")
    catalog.create_table(spark, "recien_creada", spark.range(1).schema, path)
    assert not [f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")]
    assert spark.table("recien_creada").count() == 0
    catalog.append_rows(spark, spark.range(2), "recien_creada")
    assert spark.table("recien_creada").count() == 2


def test_split_replaces_every_route(spark, folder):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        targets = {"a": ("ruta_a", ["id"]), "b": ("ruta_b", ["id"])}
        for routes in ("ab", "a", ""):
            df = spark.createDataFrame([(i, r) for i, r in enumerate(routes)], "id int, ruta string")
            catalog.replace_external_split(spark, df, "ruta", targets, os.path.join(folder, "s"))
            assert spark.table("ruta_a").count() == ("a" in routes) and spark.table("ruta_b").count() == ("b" in routes)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
