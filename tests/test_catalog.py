import os
import tempfile

import pytest

from cartera.sinks import catalog


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_create_table_is_external_empty_and_replaces(spark, tmp):
    a = spark.createDataFrame([(1, "x")], "k bigint, v string")
    path = os.path.join(tmp, "t")
    catalog.replace_external(spark, a, "creada", path)
    t = catalog.create_table(spark, "creada", a.schema, path)
    assert t.count() == 0 and t.schema == a.schema
    assert catalog.table_type(spark, "creada") == "EXTERNAL"
    assert catalog.table_location(spark, "creada").rstrip("/").endswith(path)


def test_append_matches_by_name_and_rejects_mismatch(spark, tmp):
    schema = spark.createDataFrame([], "v string, k bigint").schema
    catalog.create_table(spark, "anexo", schema, os.path.join(tmp, "t"))
    batch = spark.createDataFrame([(1, "x"), (1, "x")], "k bigint, v string")
    catalog.append_rows(spark, batch, "anexo")
    catalog.append_rows(spark, batch, "anexo")
    assert rows(spark.table("anexo")) == [("x", 1)] * 4
    for bad in (spark.createDataFrame([(1, "x")], "k bigint, w string"),
                spark.createDataFrame([(1, 2)], "k bigint, v bigint")):
        with pytest.raises(ValueError):
            catalog.append_rows(spark, bad, "anexo")
    assert spark.table("anexo").count() == 4


def test_truncate_managed_external_and_missing(spark, tmp):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k bigint, v string")
    catalog.replace_managed(spark, df, "trunc_g")
    catalog.replace_external(spark, df, "trunc_e", os.path.join(tmp, "e"))
    for name in ("trunc_g", "trunc_e", "trunc_nada"):
        catalog.truncate_table(spark, name)
    for name in ("trunc_g", "trunc_e"):
        assert spark.table(name).count() == 0 and spark.table(name).schema == df.schema
    assert spark.read.parquet(os.path.join(tmp, "e")).count() == 0
    assert not catalog.table_exists(spark, "trunc_nada")


def test_drop_missing_is_not_an_error(spark):
    catalog.drop_table(spark, "no_existe_nunca")


def test_replace_refuses_a_query_reading_its_target(spark, tmp):
    df = spark.createDataFrame([(1, "x")], "k bigint, v string")
    path = os.path.join(tmp, "t")
    catalog.replace_external(spark, df, "propia", path)
    with pytest.raises(ValueError, match="reads"):
        catalog.replace_external(spark, spark.table("propia").where("k > 0"), "propia", path)
    catalog.replace_managed(spark, df, "propia_g")
    with pytest.raises(ValueError, match="reads"):
        catalog.replace_managed(spark, spark.table("propia_g"), "propia_g")
    assert rows(spark.table("propia")) == [(1, "x")]


def test_replace_external_twice_keeps_only_new_rows(spark, tmp):
    path = os.path.join(tmp, "t")
    catalog.replace_external(spark, spark.createDataFrame([("a",)], "s string"), "doble", path)
    new = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    catalog.replace_external(spark, new, "doble", path)
    catalog.replace_external(spark, new, "doble", path)
    assert rows(spark.table("doble")) == [(1, 2)]
    assert catalog.table_type(spark, "doble") == "EXTERNAL"


def test_statistics_are_recorded(spark, tmp):
    df = spark.createDataFrame([(1, "x"), (None, "y"), (None, None)], "k bigint, v string")
    catalog.replace_external(spark, df, "con_est", os.path.join(tmp, "t"))
    catalog.compute_stats(spark, "con_est")
    assert catalog.recorded_row_count(spark, "con_est") == 3
    assert catalog.recorded_null_count(spark, "con_est", "k") == 2
    assert catalog.recorded_null_count(spark, "con_est", "v") == 1


def test_refresh_sees_files_added_by_another_writer(spark, tmp):
    path = os.path.join(tmp, "t")
    catalog.replace_external(spark, spark.createDataFrame([(1,)], "k bigint"), "refresco", path)
    assert spark.table("refresco").count() == 1
    spark.createDataFrame([(2,), (3,)], "k bigint").write.mode("append").parquet(path)
    catalog.refresh_table(spark, "refresco")
    assert rows(spark.table("refresco")) == [(1,), (2,), (3,)]


def test_union_by_name_and_mismatch(spark):
    a = spark.createDataFrame([(1, "x")], "k bigint, v string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "v string, k bigint")
    assert rows(catalog.union_tables([a, b])) == [(1, "x"), (2, "y"), (2, "y")]
    with pytest.raises(ValueError):
        catalog.union_tables([a, spark.createDataFrame([(1, 1)], "k bigint, v int")])
    with pytest.raises(ValueError):
        catalog.union_tables([a, spark.createDataFrame([(1, "x", 1)], "k bigint, v string, z int")])


def test_split_write_defines_one_table_per_route(spark, tmp):
    df = spark.createDataFrame([(1, "x", None), (2, "y", "mala"), (3, "z", None)], "k bigint, v string, motivo string")
    routed = df.selectExpr("*", "CASE WHEN motivo IS NULL THEN 'a' ELSE 'b' END AS ruta")
    targets = {"a": ("parte_buena", ["k", "v"]), "b": ("parte_mala", ["k", "v", "motivo"]), "c": ("parte_vacia", ["k"])}
    for _ in range(2):
        catalog.replace_external_split(spark, routed, "ruta", targets, os.path.join(tmp, "t"))
    assert rows(spark.table("parte_buena")) == [(1, "x"), (3, "z")]
    assert rows(spark.table("parte_mala")) == [(2, "y", "mala")]
    assert spark.table("parte_vacia").count() == 0 and spark.table("parte_vacia").columns == ["k"]
    with pytest.raises(ValueError, match="reads"):
        catalog.replace_external_split(spark, spark.table("parte_buena").selectExpr("*", "'a' AS ruta"), "ruta",
                                       {"a": ("parte_buena", ["k", "v"])}, os.path.join(tmp, "t"))
