import os
import random
from decimal import Decimal

from cartera.functions.dates import parse_date
from cartera.plans.profiles import monthly_profile_rollup
from cartera.sinks.summaries import read_summaries, renew_summaries, rolling_profiles, span_profile
from cartera.sources.tables import read_table

SCHEMA = "identificacion long, fecha_transaccion string, valor_compra decimal(20,5), estado string"


def months_before(month, n):
    year, m = map(int, month.split("-"))
    return {f"{(year * 12 + m - 1 - i) // 12}-{(year * 12 + m - 1 - i) % 12 + 1:02}" for i in range(n)}


def assert_profile(row, rows):
    amounts = sorted(float(v) for _, _, v, *_ in rows if v is not None)
    customers = len({i for i, *_ in rows if i is not None})
    assert (row.filas, row.con_valor) == (len(rows), len(amounts))
    assert abs(row.clientes_aprox - customers) <= 0.05 * customers
    if not amounts:
        assert row.minimo is row.maximo is row.mediana_aprox is row.p95_aprox is None
        return
    assert (float(row.minimo), float(row.maximo)) == (amounts[0], amounts[-1])
    for value, share in ((row.mediana_aprox, 0.5), (row.p95_aprox, 0.95)):
        assert sum(a < value for a in amounts) <= (share + 0.01) * len(amounts)
        assert sum(a <= value for a in amounts) >= (share - 0.01) * len(amounts)


def purchases(rng, month, n):
    amount = lambda: None if rng.random() < 0.1 else Decimal(rng.randrange(1, 10**rng.randrange(2, 9))) / 100
    return [(rng.choice([None, rng.randrange(3000)]), f"{month}-{rng.randrange(1, 29):02}", amount(), "x") for _ in range(n)]


def test_profiles_from_summaries_match_a_full_pass(spark, tmp_path):
    rng, path = random.Random(6), str(tmp_path / "resumen")
    data = {m: purchases(rng, m, n) for m, n in (("2022-11", 4000), ("2023-01", 1), ("2023-10", 9000), ("2023-11", 50), ("2025-02", 700))}
    data["2026-05"] = [(None, "2026-05-01 10:00:00", None, None)] * 3
    rows = sum(data.values(), []) + [(1, "0", Decimal(5), "x"), (1, None, None, None), (1, "2023-02-30", None, None)]
    renewed = renew_summaries(spark.createDataFrame(rows, SCHEMA).repartition(5), path)
    assert renewed == sorted(data)
    found = {r.mes: r for r in rolling_profiles(read_summaries(spark, path)).collect()}
    assert set(found) == set(data)
    for month, row in found.items():
        assert_profile(row, sum((data[m] for m in months_before(month, 12) if m in data), []))
    (span,) = span_profile(read_summaries(spark, path), "2022-12", "2025-02").collect()
    assert_profile(span, sum((data[m] for m in data if "2022-12" <= m <= "2025-02"), []))
    assert span_profile(read_summaries(spark, path), "2020-01", "2020-12").count() == 0


def test_only_changed_months_are_written_again(spark, tmp_path):
    rng, path = random.Random(7), str(tmp_path / "resumen")
    data = {m: purchases(rng, m, 20) for m in ("2023-01", "2023-02", "2023-03")}
    frame = lambda: spark.createDataFrame(sum(data.values(), []), SCHEMA)
    files = lambda m: sorted(f for f in os.listdir(f"{path}/mes={m}") if f.endswith(".parquet"))
    assert renew_summaries(frame(), path) == list(data)
    before = {m: files(m) for m in data}
    rng.shuffle(data["2023-01"])
    assert renew_summaries(frame(), path) == []
    data["2023-02"].append(data["2023-02"][0])  # a repeated row counts
    data["2023-04"], data["2023-03"] = data["2023-03"][:0] + purchases(rng, "2023-04", 2), []
    assert renew_summaries(frame(), path) == ["2023-02", "2023-03", "2023-04"]
    assert files("2023-01") == before["2023-01"] and files("2023-02") != before["2023-02"]
    assert {r.mes: r.filas for r in read_summaries(spark, path).collect()} == {"2023-01": 20, "2023-02": 21, "2023-04": 2}
    assert renew_summaries(frame(), path) == []
    assert renew_summaries(frame(), path, ["2023-01"]) == ["2023-01"]


def test_job_matches_a_full_pass(spark, sf001, tmp_path):
    columns = ["identificacion", "fecha_transaccion", "valor_compra"]
    rows = read_table(spark, sf001, "transacciones").withColumn("f", parse_date("fecha_transaccion").cast("string"))
    rows = [tuple(r) for r in rows.where("f IS NOT NULL").select(columns[0], "f", columns[2]).collect()]
    for _ in range(2):  # the second time from the stored summaries alone
        found = monthly_profile_rollup(spark, sf001, str(tmp_path / "r")).collect()
        assert {r.mes for r in found} == {f[:7] for _, f, _ in rows}
        for row in found:
            span = months_before(row.mes, 12)
            assert_profile(row, [r for r in rows if r[1][:7] in span])
