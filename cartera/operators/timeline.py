"""What was known about a customer at a date: balances in force, and the risk of
leaving learned from how earlier customers went on."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import date_literal, parse_date
from cartera.operators.streaks import balance_levels

ID = "identificacion"
# Earlier dates that a risk is learned from, each one term before the next.
PAST_TERMS = 8
# Customers of average risk that each group of alike customers is mixed with.
PRIOR_CUSTOMERS = 500
# Months without a balance that are told apart; longer absences count as one.
LONGEST_ABSENCE = 4


def balance_at_purchase(transacciones: DataFrame, rachas: DataFrame) -> DataFrame:
    """Every purchase with the customer's latest balance on or before its date.

    The dates on which a customer bought are sorted in among those of the
    balances, and each takes over the balance before it.  A customer has few
    different dates, however many purchases, and these are then looked up by
    customer and date, so no task gets all purchases of one customer.  Purchases
    without an ID or a readable date stay, without a balance.
    """
    bought = transacciones.withColumn("_fecha", parse_date("fecha_transaccion"))
    placed = F.col(ID).isNotNull() & F.col("_fecha").isNotNull()
    known = F.struct("corte_mes", "saldo", "nivel")
    levels = balance_levels(rachas).select(ID, F.col("corte_mes").alias("_fecha"), known.alias("_saldo"))
    none = F.lit(None).cast(levels.schema["_saldo"].dataType)
    days = bought.where(placed).select(ID, "_fecha").distinct().withColumn("_saldo", none)
    # A balance of the same day is already in force.
    until = Window.partitionBy(ID).orderBy("_fecha").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = (
        levels.union(days)
        .select(ID, "_fecha", F.col("_saldo").isNull().alias("_compra"), F.max("_saldo.corte_mes").over(until).alias("corte_mes"))
        .where("_compra AND corte_mes IS NOT NULL")
        .join(balance_levels(rachas), [ID, "corte_mes"])
        .select(ID, "_fecha", "corte_mes", "saldo", "nivel")
    )
    columns = [*transacciones.columns, "corte_mes", "saldo", "nivel"]
    others = bought.where(~placed).select(*transacciones.columns, F.inline(F.array(none)))
    return bought.where(placed).join(in_force, [ID, "_fecha"], "left").select(columns).union(others)


def _situations(
    rachas: DataFrame, retiros: DataFrame, transacciones: DataFrame, corte: str | _dt.date, plazo: int, terms: int
) -> DataFrame:
    """Each customer at ``corte`` and at ``terms`` dates before it: how it stood
    then, and whether it left within ``plazo`` days.

    Only customers with a balance by then who had not left appear.
    """
    end = date_literal(corte)
    term = lambda date: F.floor(F.date_diff(end, date) / plazo).cast("int")
    balances = balance_levels(rachas).where(F.col("corte_mes") <= end)
    calendar = balances.select("corte_mes").distinct().agg(F.collect_list("corte_mes")).scalar()
    # Each list has one entry per date or term at most, whatever the customer's rows.
    known = balances.groupBy(ID).agg(F.collect_list(F.struct("corte_mes", "nivel")).alias("saldos"))
    exits = (
        retiros.select(ID, parse_date("fecha_retiro").alias("fecha"))
        .where(F.col(ID).isNotNull() & F.col("fecha").isNotNull())
        .groupBy(ID)
        .agg(F.collect_set("fecha").alias("salidas"))
    )
    bought = (
        transacciones.select(ID, parse_date("fecha_transaccion").alias("fecha"))
        .where(F.col(ID).isNotNull() & (F.col("fecha") <= end))
        .groupBy(ID)
        .agg(F.collect_set(term(F.col("fecha"))).alias("compras"))
    )
    months = lambda date: F.year(date) * 12 + F.month(date)
    return (
        known.join(exits, ID, "left")
        .join(bought, ID, "left")
        .withColumn("calendario", calendar)
        .withColumn("hace", F.explode(F.sequence(F.lit(0), F.lit(terms))))
        .withColumn("dia", F.date_sub(end, F.col("hace") * plazo))
        .withColumn("ultimo", F.array_max(F.filter("saldos", lambda s: s["corte_mes"] <= F.col("dia"))))
        .where(F.col("ultimo").isNotNull() & ~F.coalesce(F.exists("salidas", lambda f: f <= F.col("dia")), F.lit(False)))
        .withColumn("corte", F.array_max(F.filter("calendario", lambda d: d <= F.col("dia"))))
        .select(
            ID,
            "hace",
            F.least(months(F.col("corte")) - months(F.col("ultimo.corte_mes")), F.lit(LONGEST_ABSENCE)).alias("ausencia"),
            F.col("ultimo.nivel").alias("nivel"),
            F.coalesce(F.array_contains("compras", F.col("hace")), F.lit(False)).alias("compra"),
            F.coalesce(
                F.exists("salidas", lambda f: (f > F.col("dia")) & (f <= F.date_add("dia", plazo))), F.lit(False)
            ).alias("salio"),
        )
    )


def exit_risk(
    rachas: DataFrame,
    retiros: DataFrame,
    transacciones: DataFrame,
    corte: str | _dt.date = "2024-06-30",
    plazo: int = 90,
    terms: int = PAST_TERMS,
) -> DataFrame:
    """How likely each current customer is to leave within ``plazo`` days of
    ``corte`` (``riesgo``), beside whether it did (``salio``).

    The risk is the share of leavers among customers in the same situation at
    earlier dates: months without a balance, level of the last one, and whether
    they bought within the last ``plazo`` days.  Small groups lean on the average
    risk.  Only rows dated on or before ``corte`` count for it.  Without any
    earlier customers everybody's risk is one half.
    """
    situation = ["ausencia", "nivel", "compra"]
    customers = _situations(rachas, retiros, transacciones, corte, plazo, terms)
    counts = F.count("*").alias("clientes"), F.count_if("salio").alias("salidas")
    past = customers.where("hace > 0").groupBy(*situation).agg(*counts)
    average = past.agg((F.coalesce(F.sum("salidas"), F.lit(0)) + 1) / (F.coalesce(F.sum("clientes"), F.lit(0)) + 2)).scalar()
    known = [F.coalesce(c, F.lit(0)) for c in ("salidas", "clientes")]
    risk = (known[0] + PRIOR_CUSTOMERS * F.col("media")) / (known[1] + PRIOR_CUSTOMERS)
    return (
        customers.where("hace = 0")
        .join(past, situation, "left")
        .withColumn("media", average)
        .select(ID, risk.alias("riesgo"), "salio")
    )
