import os

import pytest

from cartera.operators import quality
from cartera.plans import profiles, sheets
from fixtures import CATEGORIAS, CATEGORIAS_SCHEMA, CLIENTES, CLIENTES_SCHEMA, TRANSACCIONES, TRANSACCIONES_SCHEMA, frame
from helpers import assert_matches_sql, duck_rows


@pytest.fixture(scope="module")
def small(spark):
    return (
        frame(spark, CLIENTES, CLIENTES_SCHEMA),
        frame(spark, TRANSACCIONES, TRANSACCIONES_SCHEMA),
        frame(spark, CATEGORIAS, CATEGORIAS_SCHEMA),
    )


def test_duplicate_ids_tell_resends_from_conflicts(spark, small):
    t = small[1]
    resent = t.unionByName(t.where("id_transaccion = 101"))
    got = {r["id_transaccion"]: (r["filas"], r["versiones"]) for r in quality.duplicate_transaction_ids(resent).collect()}
    assert got == {101: (2, 1), 109: (2, 2)}


def test_approx_profile_within_five_percent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = {(r["tabla"], r["columna"]): r for r in profiles.profile_tables(spark, path).collect()}
    approx = profiles.approx_profile_tables(spark, path).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["tabla"], r["columna"])]
        assert (r["filas"], r["no_nulos"], r["minimo"], r["maximo"]) == (e["filas"], e["no_nulos"], e["minimo"], e["maximo"])
        if e["distintos"] == 0:
            assert r["distintos_aprox"] == 0
        else:
            assert abs(r["distintos_aprox"] - e["distintos"]) <= 0.05 * e["distintos"]
    u = profiles.approx_transaction_id_uniqueness(spark, path).first()
    _, want = duck_rows(path, profiles.TRANSACTION_ID_UNIQUENESS_SQL)
    assert u["transacciones"] == want[0][0]
    assert abs(u["diferentes_aprox"] - want[0][1]) <= 0.05 * want[0][1]


QUERIES = ["profile_tables", "null_profile", "column_domains", "value_ranges", "customer_names_per_id",
           "names_per_id_doc_max", "category_names_per_code_max", "transaction_id_uniqueness", "describe_tables",
           "doc_type_domain_lower", "card_status_fixed", "clean_customers", "duplicate_transaction_ids",
           "balance_duplicates", "quarantine_transactions"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(getattr(profiles, name)(spark, path), path, getattr(profiles, name.upper() + "_SQL"))


SHEET_QUERIES = ["null_tokens_to_null", "scrub_delimiter", "infer_column_types", "load_sheet_table",
                 "load_frame_table", "create_empty_table"]


@pytest.mark.parametrize("name", SHEET_QUERIES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sheet_jobs_match_duckdb(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(getattr(sheets, name)(spark, path), path, getattr(sheets, name.upper() + "_SQL"))


def test_estimates_take_one_scan_per_table(spark, sf001):
    plan = profiles.approx_profile_tables(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(profiles.SPENDING_TABLES)
