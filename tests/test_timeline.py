import os
from collections import Counter

from pyspark.sql import functions as F

from cartera.operators.timeline import exit_risk
from cartera.plans.sqlparts import parse_date_sql
from cartera.sources.tables import read_table
from helpers import duck_rows

TABLES = ("rachas", "retiros", "transacciones")
LEFT_SQL = f"""
WITH exits AS (SELECT identificacion, {parse_date_sql('fecha_retiro')} AS f FROM retiros)
SELECT DISTINCT identificacion, identificacion IN
  (SELECT identificacion FROM exits WHERE f > DATE '2024-06-30' AND f <= DATE '2024-09-28' AND identificacion IS NOT NULL)
FROM rachas
WHERE {parse_date_sql('corte_mes')} <= DATE '2024-06-30' AND identificacion IS NOT NULL
  AND identificacion NOT IN (SELECT identificacion FROM exits WHERE f <= DATE '2024-06-30' AND identificacion IS NOT NULL)"""


def test_risk_is_about_as_good_as_the_true_average(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = exit_risk(*(read_table(spark, folder, t) for t in TABLES)).toPandas()
    assert Counter(zip(found["identificacion"], found["salio"], strict=True)) == Counter(duck_rows(folder, LEFT_SQL)[1])
    share = found["salio"].mean()
    assert found["salio"].sum() >= 100 and found["riesgo"].nunique() > 1 and found["riesgo"].between(0, 1).all()
    assert ((found["riesgo"] - found["salio"]) ** 2).mean() <= 1.05 * share * (1 - share)


def test_later_rows_change_no_risk(spark, sf01):
    tables = [read_table(spark, sf01, t) for t in TABLES]
    before = {r.identificacion: r.riesgo for r in exit_risk(*tables).collect()}
    dates = ("corte_mes", "fecha_retiro", "fecha_transaccion")
    earlier = [t.where(~F.coalesce(F.col(d) > "2024-06-30 99", F.lit(False))) for t, d in zip(tables, dates, strict=True)]
    found = exit_risk(*earlier).collect()
    assert {r.identificacion: r.riesgo for r in found} == before
    assert not any(r.salio for r in found)


def test_past_leavers_raise_the_risk(spark):
    """Made-up customers: those who stop having balances leave, others stay."""
    months = [f"2023-{m:02d}-28" for m in range(1, 13)]
    stops = {i: i % 9 if i % 2 else 12 for i in range(2000)}
    balances = [(i, m, 5.0) for i, n in stops.items() for m in months[: n + 1]] + [(None, "2023-12-28", 1.0), (1, "0", 1.0)]
    exits = [(i, f"{months[n + 2][:8]}20") for i, n in stops.items() if n < 9] + [(5, None), (None, "2023-02-01")]
    rachas = spark.createDataFrame(balances, "identificacion long, corte_mes string, saldo double")
    retiros = spark.createDataFrame(exits, "identificacion long, fecha_retiro string")
    bought = spark.createDataFrame([], "identificacion long, fecha_transaccion string")
    found = exit_risk(rachas, retiros, bought, "2023-08-30", 30).toPandas().groupby("salio")["riesgo"].mean()
    assert found[True] > 5 * found[False]
    alone = exit_risk(rachas.where("corte_mes = '2023-12-28'"), retiros, bought, "2023-12-31").toPandas()
    assert set(alone["riesgo"]) == {0.5}
    assert exit_risk(rachas.limit(0), retiros, bought).count() == 0
