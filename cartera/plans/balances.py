"""Balance-history jobs over a folder of stored tables.

They read the month-end balances (``rachas``) and customer exits
(``retiros``).  The ``*_SQL`` constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartera.operators import streaks
from cartera.plans.sqlparts import level_sql, parse_date_sql
from cartera.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "rachas"), read_table(spark, folder, "retiros")


def longest_streak(spark: SparkSession, folder: str, as_of: str | None = None,
                   keep_active: bool = False) -> DataFrame:
    """Each departed customer's longest run at one balance level."""
    r, x = _inputs(spark, folder)
    return streaks.longest_streak(r, x, as_of=as_of, keep_active=keep_active)


def longest_streak_keep_active(spark: SparkSession, folder: str) -> DataFrame:
    """Longest streak for every customer, those who never left included."""
    return longest_streak(spark, folder, keep_active=True)


def longest_streak_as_of(spark: SparkSession, folder: str, as_of: str = "2023-12-31") -> DataFrame:
    """Longest streak as it stood at the ``as_of`` cut-off."""
    return longest_streak(spark, folder, as_of=as_of)


def complete_history(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-filled level per departed customer and active calendar date."""
    return streaks.complete_history(*_inputs(spark, folder))


def balance_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal level run of every departed customer."""
    return streaks.streaks(streaks.complete_history(*_inputs(spark, folder)))


def ranked_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All runs per customer ranked longest first, most recent on ties."""
    return streaks.rank_runs(streaks.streaks(streaks.complete_history(*_inputs(spark, folder))))


def level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Previous level and continuation flag for every history row."""
    return streaks.level_changes(streaks.complete_history(*_inputs(spark, folder)))


def run_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Position and run number for every history row."""
    return streaks.run_labels(streaks.complete_history(*_inputs(spark, folder)))


def level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Period-to-period level moves over all departed customers' histories."""
    return streaks.level_transitions(streaks.complete_history(*_inputs(spark, folder)))


def exits_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Departed customers by the level of their last active period."""
    return streaks.exits_by_level(streaks.complete_history(*_inputs(spark, folder)))


def balance_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readable cut-off dates: the periods of every history."""
    return streaks.balance_calendar(read_table(spark, folder, "rachas"))


def balance_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First readable cut-off per customer."""
    return streaks.balance_first_seen(read_table(spark, folder, "rachas"))


def balance_levels(spark: SparkSession, folder: str) -> DataFrame:
    """One balance and level per customer and cut-off."""
    return streaks.balance_levels(read_table(spark, folder, "rachas"))


def exit_dates(spark: SparkSession, folder: str) -> DataFrame:
    """One leaving date per customer."""
    return streaks.exit_dates(read_table(spark, folder, "retiros"))


def active_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each departed customer's active span and its number of periods."""
    return streaks.active_periods(*_inputs(spark, folder))


def period_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every balance customer at every calendar date."""
    return streaks.period_grid(read_table(spark, folder, "rachas"))


def parse_cutoff_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every balance row with its cut-off text and parsed date."""
    return streaks.parse_cutoff_dates(read_table(spark, folder, "rachas"))


def _base_ctes(as_of: str | None = None, keep_active: bool = False) -> str:
    cal_filter = f"WHERE corte_mes <= DATE '{as_of}'" if as_of else ""
    if keep_active:
        spans = """spans AS (
  SELECT f.identificacion, f.desde, e.fecha_retiro,
         coalesce(e.fecha_retiro, (SELECT max(corte_mes) FROM cal)) AS hasta
  FROM firsts f LEFT JOIN exits e USING (identificacion))"""
    else:
        spans = """spans AS (
  SELECT f.identificacion, f.desde, e.fecha_retiro, e.fecha_retiro AS hasta
  FROM firsts f JOIN exits e USING (identificacion))"""
    return f"""
obs AS (
  SELECT identificacion, corte_mes, max(saldo) AS saldo
  FROM (SELECT identificacion, {parse_date_sql('corte_mes')} AS corte_mes, saldo FROM rachas)
  WHERE corte_mes IS NOT NULL GROUP BY ALL
), cal AS (
  SELECT DISTINCT corte_mes FROM obs {cal_filter}
), firsts AS (
  SELECT identificacion, min(corte_mes) AS desde FROM obs
  WHERE identificacion IS NOT NULL GROUP BY ALL
), exits AS (
  SELECT identificacion, max(d) AS fecha_retiro
  FROM (SELECT identificacion, {parse_date_sql('fecha_retiro')} AS d FROM retiros)
  WHERE identificacion IS NOT NULL AND d IS NOT NULL GROUP BY ALL
), {spans}, hist AS (
  SELECT s.identificacion, c.corte_mes, {level_sql('o.saldo')} AS nivel
  FROM spans s JOIN cal c ON c.corte_mes BETWEEN s.desde AND s.hasta
  LEFT JOIN obs o ON o.identificacion = s.identificacion AND o.corte_mes = c.corte_mes
), chg AS (
  SELECT *, lag(nivel) OVER (PARTITION BY identificacion ORDER BY corte_mes) AS nivel_anterior
  FROM hist
), lab AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY identificacion ORDER BY corte_mes) AS BIGINT) AS posicion,
         CAST(sum(CASE WHEN nivel_anterior IS NULL OR nivel_anterior = nivel THEN 0 ELSE 1 END)
              OVER (PARTITION BY identificacion ORDER BY corte_mes ROWS UNBOUNDED PRECEDING) AS BIGINT) AS id_racha
  FROM chg
), runs AS (
  SELECT identificacion, min(corte_mes) AS fecha_inicio, max(corte_mes) AS fecha_fin,
         count(*) AS racha, nivel
  FROM lab GROUP BY identificacion, id_racha, nivel
), ranked AS (
  SELECT identificacion,
         CAST(row_number() OVER (PARTITION BY identificacion ORDER BY racha DESC, fecha_fin DESC) AS BIGINT) AS orden,
         racha, fecha_inicio, fecha_fin, nivel
  FROM runs
)"""


def _longest_sql(as_of: str | None = None, keep_active: bool = False) -> str:
    return f"""WITH {_base_ctes(as_of, keep_active)}
SELECT identificacion, racha, fecha_inicio, fecha_fin, nivel FROM ranked WHERE orden = 1"""


LONGEST_STREAK_SQL = _longest_sql()
LONGEST_STREAK_KEEP_ACTIVE_SQL = _longest_sql(keep_active=True)
LONGEST_STREAK_AS_OF_SQL = _longest_sql(as_of="2023-12-31")
COMPLETE_HISTORY_SQL = f"WITH {_base_ctes()} SELECT identificacion, corte_mes, nivel FROM hist"
BALANCE_STREAKS_SQL = f"WITH {_base_ctes()} SELECT identificacion, fecha_inicio, fecha_fin, racha, nivel FROM runs"
RANKED_RUNS_SQL = f"WITH {_base_ctes()} SELECT * FROM ranked"
LEVEL_CHANGES_SQL = f"""WITH {_base_ctes()}
SELECT identificacion, corte_mes, nivel, nivel_anterior,
       CAST(CASE WHEN nivel_anterior IS NULL OR nivel_anterior = nivel THEN 1 ELSE 0 END AS INTEGER) AS continua
FROM chg"""
RUN_LABELS_SQL = f"WITH {_base_ctes()} SELECT identificacion, corte_mes, nivel, posicion, id_racha FROM lab"
ACTIVE_PERIODS_SQL = f"""WITH {_base_ctes()}
SELECT s.identificacion, s.desde AS primera_corte, s.fecha_retiro, count(*) AS periodos
FROM spans s JOIN cal c ON c.corte_mes BETWEEN s.desde AND s.hasta
GROUP BY ALL"""
BALANCE_CALENDAR_SQL = f"WITH {_base_ctes()} SELECT corte_mes FROM cal"
BALANCE_FIRST_SEEN_SQL = f"""
SELECT identificacion, min({parse_date_sql('corte_mes')}) AS primera_corte
FROM rachas WHERE identificacion IS NOT NULL GROUP BY ALL"""
BALANCE_LEVELS_SQL = f"""WITH {_base_ctes()}
SELECT identificacion, corte_mes, saldo, {level_sql('saldo')} AS nivel
FROM obs WHERE identificacion IS NOT NULL"""
EXIT_DATES_SQL = f"WITH {_base_ctes()} SELECT identificacion, fecha_retiro FROM exits"
PERIOD_GRID_SQL = f"""WITH {_base_ctes()}
SELECT i.identificacion, c.corte_mes
FROM (SELECT DISTINCT identificacion FROM rachas WHERE identificacion IS NOT NULL) i, cal c"""
PARSE_CUTOFF_DATES_SQL = f"""
SELECT identificacion, corte_mes AS corte_mes_texto, {parse_date_sql('corte_mes')} AS corte_mes, saldo
FROM rachas"""
LEVEL_TRANSITIONS_SQL = f"""WITH {_base_ctes()}
SELECT nivel_anterior AS nivel_desde, nivel AS nivel_hasta, count(*) AS transiciones,
       count(DISTINCT identificacion) AS clientes
FROM chg WHERE nivel_anterior IS NOT NULL GROUP BY ALL"""
EXITS_BY_LEVEL_SQL = f"""WITH {_base_ctes()}, last_period AS (
  SELECT *, row_number() OVER (PARTITION BY identificacion ORDER BY corte_mes DESC) AS n FROM hist
)
SELECT nivel, count(*) AS clientes FROM last_period WHERE n = 1 GROUP BY nivel"""
