"""Plan shape: the flagship jobs stay in the JVM, never cross-join, prune
columns and push filters into the scans."""

import contextlib
import io

import pytest

from cartera.plans import balances, profiles, spending


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


FORBIDDEN = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize(
    "job",
    [spending.top_categories, balances.longest_streak, balances.longest_streak_keep_active,
     balances.complete_history, profiles.profile_tables],
)
def test_no_python_or_cross_products(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, op


def test_top_categories_prunes_and_pushes_down(spark, sf001):
    text = plan_text(spending.top_categories(spark, sf001))
    tx_scan = [line for line in text.splitlines() if "transacciones.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(identificacion)]" in tx_scan
    assert "estado" not in tx_scan and "valor_compra" not in tx_scan
    assert "BroadcastHashJoin" in text
    assert "WindowGroupLimit" in text
    assert "partial_count(id_transaccion" in text


def test_quarantine_classification_stays_in_jvm(spark, sf001):
    from cartera.operators.quality import classify_purchases
    from cartera.sources.tables import read_table

    df = classify_purchases(*(read_table(spark, sf001, t) for t in ("transacciones", "clientes", "categorias_consumo")))
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, op


@pytest.mark.parametrize("job", [balances.longest_streak, spending.top_categories])
def test_windows_are_partitioned_by_customer(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    windows = [line for line in text.splitlines() if "Window [" in line]
    # Window [functions], [partition keys], [order keys]: the keys start with the customer ID.
    assert windows and all("], [identificacion" in line for line in windows)


def test_streaks_read_balances_twice_and_drop_remaining_customers_first(spark, sf001):
    text = plan_text(balances.longest_streak(spark, sf001))
    scans = {line.split("FileScan")[1].split("Batched")[0] for line in text.splitlines() if "rachas.parquet" in line}
    assert len({"saldo" in s for s in scans}) == len(scans) == 2  # the balances, and the cut-offs alone
    # From the scan of the balances upwards, the leaving dates come before any shuffle.
    lines = text.splitlines()
    scan = next(i for i, line in enumerate(lines) if "rachas.parquet" in line and "saldo" in line)
    above = [line for line in reversed(lines[:scan]) if "Join" in line or "Exchange hash" in line]
    assert "BroadcastHashJoin" in above[0]


def test_customers_without_id_stay_out_of_the_join(spark, sf001):
    text = plan_text(spending.top_categories(spark, sf001))
    scans = [line for line in text.splitlines() if "clientes.parquet" in line]
    assert sum("PushedFilters: [IsNotNull(identificacion)]" in s for s in scans) == 1
    assert sum("PushedFilters: [IsNull(identificacion)]" in s for s in scans) == 1
