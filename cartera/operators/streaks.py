"""Gap-filled balance histories and each customer's longest streak at one level.

Plan shape:

* Balances meet the leaving dates first, so those of customers who never left
  are dropped before anything is shuffled.  The rest are collapsed to one row
  per (ID, cut-off) with a partial aggregate before the shuffle, so repeated
  rows of a customer are folded where they are read.
* The calendar is the set of distinct cut-off dates, read from that column
  alone.  It holds at most 366 dates per year of range and reaches every
  customer as one array.
* A customer's history is its own balances together with the calendar dates of
  its active span: no join with the calendar, and no pair outside a span.
* A customer's history has at most one row per calendar date, so the window
  steps (gaps and islands) are bounded per partition whatever the skew of the
  raw table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import date_literal, parse_date
from cartera.functions.levels import balance_level, continues_run

ID = "identificacion"
PERIOD = "corte_mes"


def parse_cutoff_dates(rachas: DataFrame) -> DataFrame:
    """Every balance row with its cut-off text and the parsed date (NULL when
    the text is not a date)."""
    return rachas.select(
        ID,
        F.col(PERIOD).alias("corte_mes_texto"),
        parse_date(PERIOD).alias(PERIOD),
        "saldo",
    )


def dated_balances(rachas: DataFrame) -> DataFrame:
    """ID, parsed cut-off and balance of the rows with a readable cut-off."""
    return rachas.select(ID, parse_date(PERIOD).alias(PERIOD), "saldo").where(F.col(PERIOD).isNotNull())


def observations(rachas: DataFrame) -> DataFrame:
    """One row per (ID, parsed cut-off) with the highest balance of its rows.

    Rows with an unreadable cut-off are dropped.  Rows with a NULL ID are kept
    as their own group, because their dates still belong to the calendar.
    """
    return dated_balances(rachas).groupBy(ID, PERIOD).agg(F.max("saldo").alias("saldo"))


def _until(dated: DataFrame, as_of: str | _dt.date | None) -> DataFrame:
    """Rows with a cut-off on or before ``as_of``, or all without one."""
    return dated if as_of is None else dated.where(F.col(PERIOD) <= date_literal(as_of))


def _calendar_dates(dated: DataFrame) -> Column:
    """The distinct cut-off dates of all rows as one array."""
    return dated.select(PERIOD).distinct().agg(F.sort_array(F.collect_list(PERIOD))).scalar()


def balance_calendar(rachas: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """The periods of every history: distinct readable cut-off dates of any
    row, whatever its ID or balance.  No date is invented."""
    return _until(dated_balances(rachas), as_of).select(PERIOD).distinct()


def balance_levels(rachas: DataFrame) -> DataFrame:
    """One balance and its level per (ID, cut-off), NULL IDs left out."""
    obs = observations(rachas).where(F.col(ID).isNotNull())
    return obs.select(ID, PERIOD, F.col("saldo").cast("decimal(20,5)").alias("saldo"),
                      balance_level("saldo").alias("nivel"))


def balance_first_seen(rachas: DataFrame) -> DataFrame:
    """Earliest readable cut-off per non-null ID (NULL-balance rows count);
    an ID with no readable date gets NULL."""
    return (
        rachas.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.min(parse_date(PERIOD)).alias("primera_corte"))
    )


def exit_dates(retiros: DataFrame) -> DataFrame:
    """Latest readable leaving date per non-null ID; IDs with no readable date
    are absent, which counts as never having left."""
    return (
        retiros.select(ID, parse_date("fecha_retiro").alias("fecha_retiro"))
        .where(F.col(ID).isNotNull() & F.col("fecha_retiro").isNotNull())
        .groupBy(ID)
        .agg(F.max("fecha_retiro").alias("fecha_retiro"))
    )


def history_from(
    dated: DataFrame,
    exits: DataFrame,
    as_of: str | _dt.date | None = None,
    keep_active: bool = False,
) -> DataFrame:
    """Gap-filled history from balances with parsed cut-offs and one leaving
    date per ID.

    Customers without a leaving date are left out, unless ``keep_active`` keeps
    them through the last calendar date.
    """
    dated = _until(dated, as_of)
    customers = (
        dated.where(F.col(ID).isNotNull())
        .join(exits, ID, "left" if keep_active else "inner")
        .groupBy(ID, PERIOD)
        .agg(F.max("saldo").alias("saldo"), F.max("fecha_retiro").alias("fecha_retiro"))
        .groupBy(ID)
        .agg(
            F.min(PERIOD).alias("_desde"),
            F.max("fecha_retiro").alias("_hasta"),
            F.collect_list(F.struct(PERIOD, "saldo")).alias("_saldos"),
        )
    )
    no_balance = F.lit(None).cast(dated.schema["saldo"].dataType).alias("saldo")
    filled = customers.withColumn("_fechas", _calendar_dates(dated)).withColumn(
        "_saldos", F.concat("_saldos", F.transform("_fechas", lambda d: F.struct(d.alias(PERIOD), no_balance)))
    )
    active = F.filter(
        "_saldos",
        lambda p: (p[PERIOD] >= F.col("_desde")) & (F.col("_hasta").isNull() | (p[PERIOD] <= F.col("_hasta"))),
    )
    return (
        filled.select(ID, F.inline(active))
        .groupBy(ID, PERIOD)
        .agg(F.max("saldo").alias("saldo"))
        .select(ID, PERIOD, balance_level("saldo").alias("nivel"))
    )


def complete_history(
    rachas: DataFrame,
    retiros: DataFrame,
    as_of: str | _dt.date | None = None,
    keep_active: bool = False,
) -> DataFrame:
    """Gap-filled level for every customer and calendar date of its active
    span, from its first cut-off to its leaving date, both inclusive.
    Missing months are ``N0``.  Columns: identificacion, corte_mes, nivel."""
    return history_from(dated_balances(rachas), exit_dates(retiros), as_of, keep_active)


def active_periods(rachas: DataFrame, retiros: DataFrame) -> DataFrame:
    """Each departed customer's first cut-off, leaving date and the number of
    calendar dates between them (inclusive); empty spans are absent."""
    dated = dated_balances(rachas)
    spans = (
        dated.join(exit_dates(retiros), ID)
        .groupBy(ID)
        .agg(F.min(PERIOD).alias("primera_corte"), F.max("fecha_retiro").alias("fecha_retiro"))
    )
    active = F.filter("_fechas", lambda d: d.between(F.col("primera_corte"), F.col("fecha_retiro")))
    return (
        spans.withColumn("_fechas", _calendar_dates(dated))
        .select(*spans.columns, F.size(active).cast("bigint").alias("periodos"))
        .where("periodos > 0")
    )


def period_grid(rachas: DataFrame) -> DataFrame:
    """Every distinct non-null ID of the balance table at every calendar date."""
    ids = rachas.where(F.col(ID).isNotNull()).select(ID).distinct()
    return ids.select(ID, F.explode(_calendar_dates(dated_balances(rachas))).alias(PERIOD))


def _by_period():
    """A customer's periods in date order."""
    return Window.partitionBy(ID).orderBy(PERIOD)


def level_changes(history: DataFrame) -> DataFrame:
    """Previous period's level and whether the level continues (1) or
    changes (0); the first period continues."""
    prev = F.lag("nivel", 1).over(_by_period())
    return history.select(ID, PERIOD, "nivel", prev.alias("nivel_anterior")).withColumn(
        "continua", continues_run("nivel", "nivel_anterior")
    )


def run_labels(history: DataFrame) -> DataFrame:
    """1-based position of each period and a 0-based run number that rises by
    one exactly where the level changes (gaps and islands)."""
    changes = level_changes(history)
    running = _by_period().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        ID,
        PERIOD,
        "nivel",
        F.row_number().over(_by_period()).cast("bigint").alias("posicion"),
        F.sum(1 - F.col("continua")).over(running).cast("bigint").alias("id_racha"),
    )


def streaks(history: DataFrame) -> DataFrame:
    """Every maximal run of one level: start, end, length and level."""
    return (
        run_labels(history)
        .groupBy(ID, "id_racha", "nivel")
        .agg(
            F.min(PERIOD).alias("fecha_inicio"),
            F.max(PERIOD).alias("fecha_fin"),
            F.count(F.lit(1)).alias("racha"),
        )
        .select(ID, "fecha_inicio", "fecha_fin", "racha", "nivel")
    )


def rank_runs(runs: DataFrame) -> DataFrame:
    """Number each customer's runs: longest first, later end first on ties."""
    w = Window.partitionBy(ID).orderBy(F.col("racha").desc(), F.col("fecha_fin").desc())
    return runs.select(
        ID,
        F.row_number().over(w).cast("bigint").alias("orden"),
        "racha",
        "fecha_inicio",
        "fecha_fin",
        "nivel",
    )


def longest_from_history(history: DataFrame) -> DataFrame:
    """The first-ranked run of every customer with a history."""
    return (
        rank_runs(streaks(history))
        .where(F.col("orden") == 1)
        .select(ID, "racha", "fecha_inicio", "fecha_fin", "nivel")
    )


def longest_streak(
    rachas: DataFrame,
    retiros: DataFrame,
    as_of: str | _dt.date | None = None,
    keep_active: bool = False,
) -> DataFrame:
    """Each customer's longest run of consecutive periods at one level.

    Columns: identificacion, racha, fecha_inicio, fecha_fin, nivel.
    ``as_of`` keeps only calendar dates on or before it; ``keep_active``
    keeps customers who never left through the last calendar date.
    """
    return longest_from_history(complete_history(rachas, retiros, as_of, keep_active))


def level_transitions(history: DataFrame) -> DataFrame:
    """Moves between levels from one period to the next, over all histories:
    (nivel_desde, nivel_hasta) with the number of moves and of customers making
    them; staying at a level counts as a move to itself."""
    changes = level_changes(history).where(F.col("nivel_anterior").isNotNull())
    return changes.groupBy(F.col("nivel_anterior").alias("nivel_desde"), F.col("nivel").alias("nivel_hasta")).agg(
        F.count(F.lit(1)).alias("transiciones"),
        F.count_distinct(ID).alias("clientes"),
    )


def exits_by_level(history: DataFrame) -> DataFrame:
    """Departed customers counted by the level of their last active period:
    (nivel, clientes)."""
    last = Window.partitionBy(ID).orderBy(F.col(PERIOD).desc())
    final = history.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
    return final.groupBy("nivel").agg(F.count(F.lit(1)).alias("clientes"))
