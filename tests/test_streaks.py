import datetime as dt
import itertools
import os
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartera.operators import streaks
from cartera.plans import balances
from fixtures import (
    EXPECTED_AS_OF,
    EXPECTED_KEEP_ACTIVE_EXTRA,
    EXPECTED_LONGEST,
    RACHAS,
    RACHAS_SCHEMA,
    RETIROS,
    RETIROS_SCHEMA,
    expected,
    frame,
)
from helpers import assert_matches_sql, assert_same_rows

LONGEST_SCHEMA = "identificacion bigint, racha bigint, fecha_inicio date, fecha_fin date, nivel string"


@pytest.fixture(scope="module")
def small(spark):
    return frame(spark, RACHAS, RACHAS_SCHEMA), frame(spark, RETIROS, RETIROS_SCHEMA)


def test_longest_streak_golden(spark, small):
    got = streaks.longest_streak(*small)
    assert got.columns == ["identificacion", "racha", "fecha_inicio", "fecha_fin", "nivel"]
    assert_same_rows(got, expected(spark, EXPECTED_LONGEST, LONGEST_SCHEMA))


def test_keep_active_adds_customers_who_never_left(spark, small):
    got = streaks.longest_streak(*small, keep_active=True)
    want = expected(spark, EXPECTED_LONGEST, LONGEST_SCHEMA) + expected(spark, EXPECTED_KEEP_ACTIVE_EXTRA, LONGEST_SCHEMA)
    assert_same_rows(got, want)


def test_as_of_cuts_the_calendar_first(spark, small):
    assert_same_rows(streaks.longest_streak(*small, as_of="2023-03-31"), expected(spark, EXPECTED_AS_OF, LONGEST_SCHEMA))


def test_calendar_skips_month_missing_for_everyone(spark, small):
    cal = sorted(r[0] for r in streaks.balance_calendar(small[0]).collect())
    assert cal == [dt.date(2023, m, d) for m, d in [(1, 31), (2, 28), (3, 31), (4, 30), (6, 30), (7, 31)]]


def test_active_periods_counts_calendar_dates(spark, small):
    got = {r["identificacion"]: r["periodos"] for r in streaks.active_periods(*small).collect()}
    # 5 left before its first cut-off; 7 has no balances; 4 never left.
    assert got == {1: 6, 2: 6, 3: 3, 6: 3, 8: 2}


def test_period_grid_is_ids_times_calendar(spark, small):
    grid = streaks.period_grid(small[0])
    assert grid.count() == 7 * 6
    assert grid.distinct().count() == 7 * 6


# --- properties against a plain Python model -------------------------------------------------

DATES = [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31), dt.date(2023, 4, 30),
         dt.date(2023, 5, 31), dt.date(2023, 6, 15), dt.date(2023, 6, 30)]
BALANCES = [None, "-1", "0", "299999", "300000", "1000000", "3000000", "5000000", "7000000"]


def level(s):
    if s is None:
        return "N0"
    v = Decimal(s)
    for label, bound in (("N4", 5000000), ("N3", 3000000), ("N2", 1000000), ("N1", 300000)):
        if v >= bound:
            return label
    return "N0"


def model(balance_rows, exit_rows, as_of=None, keep_active=False):
    obs = {}
    for i, d, s in balance_rows:
        if d is None:
            continue
        key = (i, d)
        cur = obs.get(key, "missing")
        if cur == "missing" or (s is not None and (cur is None or Decimal(s) > Decimal(cur))):
            obs[key] = s
    calendar = sorted({d for (_, d) in obs if as_of is None or d <= as_of})
    firsts = {}
    for (i, d) in obs:
        if i is not None:
            firsts[i] = min(firsts.get(i, d), d)
    exits = {}
    for i, d in exit_rows:
        if i is not None and d is not None:
            exits[i] = max(exits.get(i, d), d)
    runs, longest = [], []
    for i in firsts:
        if i not in exits and not (keep_active and calendar):
            continue
        last = exits.get(i, calendar[-1] if calendar else None)
        hist = [(d, level(obs.get((i, d)))) for d in calendar if firsts[i] <= d <= last]
        mine = []
        for lv, grp in itertools.groupby(hist, key=lambda x: x[1]):
            grp = list(grp)
            mine.append((i, grp[0][0], grp[-1][0], len(grp), lv))
        runs += mine
        if mine:
            best = max(mine, key=lambda r: (r[3], r[2]))
            longest.append((i, best[3], best[1], best[2], best[4]))
    return runs, longest


def text(d):
    return None if d is None else d.isoformat()


balance_row = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(DATES + [None]), st.sampled_from(BALANCES))
exit_row = st.tuples(st.sampled_from([1, 2, 3, 4]), st.sampled_from(DATES + [None, dt.date(2024, 1, 1)]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(balance_row, min_size=1, max_size=25), st.lists(exit_row, max_size=6), st.randoms())
def test_streaks_agree_with_python_model(spark, balance_rows, exit_rows, rnd):
    rnd.shuffle(balance_rows)
    r = spark.createDataFrame([(i, text(d), s) for i, d, s in balance_rows],
                              "identificacion bigint, corte_mes string, saldo string").selectExpr(
        "identificacion", "corte_mes", "CAST(saldo AS DECIMAL(20,5)) AS saldo")
    x = spark.createDataFrame([(i, text(d)) for i, d in exit_rows], RETIROS_SCHEMA)
    want_runs, want_longest = model(balance_rows, exit_rows)
    history = streaks.complete_history(r, x)
    runs = streaks.streaks(history)
    assert_same_rows(runs, want_runs)
    assert_same_rows(streaks.longest_from_history(history), want_longest)
    # Laws: run lengths sum to the history; neighbouring runs differ in level.
    per_id = {}
    for row in runs.collect():
        per_id.setdefault(row["identificacion"], []).append(row)
    hist_counts = {row["identificacion"]: row["count"] for row in history.groupBy("identificacion").count().collect()}
    for i, rs in per_id.items():
        assert sum(x["racha"] for x in rs) == hist_counts[i]
        rs.sort(key=lambda x: x["fecha_inicio"])
        assert all(a["nivel"] != b["nivel"] for a, b in zip(rs, rs[1:]))


def test_run_labels_never_decrease(spark, small):
    rows = streaks.run_labels(streaks.complete_history(*small)).collect()
    by_id = {}
    for row in rows:
        by_id.setdefault(row["identificacion"], []).append(row)
    for rs in by_id.values():
        rs.sort(key=lambda x: x["posicion"])
        assert [x["posicion"] for x in rs] == list(range(1, len(rs) + 1))
        assert all(a["id_racha"] <= b["id_racha"] for a, b in zip(rs, rs[1:]))
        assert all(a["nivel"] == b["nivel"] for a, b in zip(rs, rs[1:]) if a["id_racha"] == b["id_racha"])


def test_level_transitions_cover_every_step(spark, small):
    history = streaks.complete_history(*small)
    moves = streaks.level_transitions(history).collect()
    steps = history.count() - history.select("identificacion").distinct().count()
    assert sum(r["transiciones"] for r in moves) == steps
    got = {(r["nivel_desde"], r["nivel_hasta"]): r["transiciones"] for r in moves}
    # Customer 2 stays at N0 from February to June (3 moves), customer 6 once.
    assert got[("N0", "N0")] == 3 + 1


def test_exits_by_level_counts_last_periods(spark, small):
    got = {r["nivel"]: r["clientes"] for r in streaks.exits_by_level(streaks.complete_history(*small)).collect()}
    # Last periods: 1 N4 (July), 2 N1 (July), 3 N4 (June), 6 N0 (March), 8 N3 (July).
    assert got == {"N4": 2, "N1": 1, "N0": 1, "N3": 1}


QUERIES = ["longest_streak", "longest_streak_keep_active", "longest_streak_as_of", "complete_history",
           "balance_streaks", "ranked_runs", "level_changes", "run_labels", "level_transitions", "exits_by_level", "active_periods", "balance_calendar",
           "balance_first_seen", "balance_levels", "exit_dates", "period_grid", "parse_cutoff_dates"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(getattr(balances, name)(spark, path), path, getattr(balances, name.upper() + "_SQL"))


def test_text_ids_work_like_numbers(spark, small):
    r, x = small
    as_text = streaks.longest_streak(
        r.selectExpr("CAST(identificacion AS STRING) AS identificacion", "corte_mes", "saldo"),
        x.selectExpr("CAST(identificacion AS STRING) AS identificacion", "fecha_retiro"),
    )
    want = [(str(i), *rest) for i, *rest in expected(spark, EXPECTED_LONGEST, LONGEST_SCHEMA)]
    assert_same_rows(as_text, want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(balance_row, min_size=1, max_size=25), st.lists(exit_row, max_size=6),
       st.sampled_from([None] + DATES), st.booleans())
def test_options_agree_with_python_model(spark, balance_rows, exit_rows, as_of, keep_active):
    r = spark.createDataFrame([(i, text(d), s) for i, d, s in balance_rows],
                              "identificacion bigint, corte_mes string, saldo string").selectExpr(
        "identificacion", "corte_mes", "CAST(saldo AS DECIMAL(20,5)) AS saldo")
    x = spark.createDataFrame([(i, text(d)) for i, d in exit_rows], RETIROS_SCHEMA)
    _, want = model(balance_rows, exit_rows, as_of, keep_active)
    assert_same_rows(streaks.longest_streak(r, x, as_of=as_of, keep_active=keep_active), want)
