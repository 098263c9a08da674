"""Who the customers are, how they spend and what they leave behind."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import parse_date
from cartera.functions.levels import balance_level
from cartera.operators.streaks import dated_balances, exit_dates

ID = "identificacion"
# Stored spellings of an active card, in lower case and without outer spaces.
ACTIVE_STATUSES = ["activa", "açtiva"]
APPROVED_STATUS = "aprobada"
# Amounts are first counted in blocks of equal logarithm, this many to a factor of ten.
BLOCKS_PER_DECADE = 400


def _plain(col: str) -> Column:
    return F.lower(F.trim(col))


def customer_master(clientes: DataFrame) -> DataFrame:
    """One row per person: an ID with its document type.

    Equal rows are one card sent again.  The most frequent name wins, the
    first in code point order on a tie.  Rows without an ID are left out.
    """
    per_name = (
        clientes.where(F.col(ID).isNotNull())
        .distinct()
        .groupBy(ID, _plain("tipo_documento").alias("tipo_documento"), "nombre")
        .agg(
            F.count("*").alias("tarjetas"),
            F.count_if(F.coalesce(_plain("estado_tarjeta").isin(ACTIVE_STATUSES), F.lit(False))).alias("activas"),
            F.min(parse_date("fecha_apertura_tarjeta")).alias("apertura"),
        )
    )
    name = F.when(F.col("nombre").isNotNull(), F.struct(-F.col("tarjetas"), "nombre"))
    return per_name.groupBy(ID, "tipo_documento").agg(
        F.min(name)["nombre"].alias("nombre"),
        F.sum("tarjetas").alias("tarjetas"),
        F.sum("activas").alias("tarjetas_activas"),
        F.min("apertura").alias("primera_apertura"),
    )


def category_affinity(transacciones: DataFrame, categorias: DataFrame) -> DataFrame:
    """Customers in common and lift of every pair of categories.

    Customers with the same set of categories are counted together before
    their pairs are listed, so the pairs grow with the different sets, not
    with the customers.
    """
    names = (
        categorias.where("codigo_categoria IS NOT NULL AND nombre_categoria IS NOT NULL")
        .select("codigo_categoria", _plain("nombre_categoria").alias("categoria"))
        .distinct()
    )
    sets = (
        transacciones.where(F.col(ID).isNotNull())
        .select(ID, "codigo_categoria")
        .distinct()
        .join(names, "codigo_categoria")
        .groupBy(ID)
        .agg(F.sort_array(F.collect_set("categoria")).alias("categorias"))
        .groupBy("categorias")
        .agg(F.count("*").alias("clientes"))
    )
    # A category beside itself counts its customers; a pair of NULLs counts everybody.
    counts = (
        sets.select("clientes", F.explode(F.concat(F.array(F.lit(None).cast("string")), "categorias")).alias("a"), "categorias")
        .select("clientes", "a", F.explode(
            F.when(F.col("a").isNull(), F.array(F.lit(None).cast("string")))
            .otherwise(F.filter("categorias", lambda b: b >= F.col("a")))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("clientes").alias("ambos"))
    )
    single = counts.where("a = b")
    total = counts.where("a IS NULL").select("ambos").scalar()
    return (
        counts.where("a < b")
        .join(single.select("a", F.col("ambos").alias("clientes_a")), "a")
        .join(single.select("b", F.col("ambos").alias("clientes_b")), "b")
        .select(
            F.col("a").alias("categoria_a"), F.col("b").alias("categoria_b"), "clientes_a", "clientes_b", "ambos",
            (F.col("ambos").cast("double") * total / (F.col("clientes_a").cast("double") * F.col("clientes_b"))).alias("lift"),
        )
    )


def _medians(purchases: DataFrame, least: int) -> DataFrame:
    """The lower middle amount of each customer with ``least`` purchases.

    Each customer's purchases are counted by block of similar amounts, and
    only the block in the middle is sorted: a customer with a third of all
    purchases needs no task that sees them all.
    """
    amounts = (
        purchases.groupBy(ID, "valor_compra")
        .agg(F.count("*").alias("n"))
        .withColumn("bloque", F.floor(F.log10(F.col("valor_compra").cast("double")) * BLOCKS_PER_DECADE))
    )
    customer = Window.partitionBy(ID)
    middle = (
        amounts.groupBy(ID, "bloque")
        .agg(F.sum("n").alias("n"))
        .select(ID, "bloque", "n", F.sum("n").over(customer).alias("total"),
                F.sum("n").over(customer.orderBy("bloque")).alias("hasta"))
        .where((F.col("total") >= least) & (F.col("hasta") * 2 >= F.col("total"))
               & ((F.col("hasta") - F.col("n")) * 2 < F.col("total")))
        .select(ID, "bloque", "total", (F.col("hasta") - F.col("n")).alias("antes"))
    )
    upto = F.sum("n").over(Window.partitionBy(ID, "bloque").orderBy("valor_compra")) + F.col("antes")
    return (
        amounts.join(middle, [ID, "bloque"])
        .select(ID, "valor_compra", "total", upto.alias("hasta"))
        .where(F.col("hasta") * 2 >= F.col("total"))
        .groupBy(ID)
        .agg(F.min("valor_compra").alias("mediana"))
    )


def unusual_purchases(transacciones: DataFrame, factor: int | Decimal = 20, least: int = 10) -> DataFrame:
    """Approved purchases of more than ``factor`` times the customer's median.

    Equal rows are one purchase sent again.  Customers with fewer than
    ``least`` purchases have no usual amount and are left out.
    """
    purchases = transacciones.where(
        (_plain("estado") == APPROVED_STATUS) & F.col(ID).isNotNull() & (F.col("valor_compra") > 0)
    ).distinct()
    return (
        purchases.join(_medians(purchases, least), ID)
        .where(F.col("valor_compra") > F.lit(factor) * F.col("mediana"))
        .select(*transacciones.columns, "mediana")
    )


def debt_after_exit(tarjetas: DataFrame, retiros: DataFrame) -> DataFrame:
    """Accounts that still owe at their latest cut-off, on or after the day
    their customer left.

    ``tarjetas`` is the typed card sheet.  The highest balance of the latest
    date counts; a customer's rows without an account number are one account.
    """
    accounts = (
        tarjetas.select(ID, "numero_cuenta", parse_date("fecha_corte").alias("fecha_corte"),
                        F.col("saldo_mora").cast("decimal(20,5)").alias("saldo_mora"))
        .where(F.col(ID).isNotNull() & F.col("fecha_corte").isNotNull())
        .groupBy(ID, "numero_cuenta")
        .agg(F.max(F.struct("fecha_corte", "saldo_mora")).alias("ultimo"))
        .select(ID, "numero_cuenta", "ultimo.*")
        .where("saldo_mora > 0")
    )
    return (
        accounts.join(exit_dates(retiros), ID)
        .where("fecha_corte >= fecha_retiro")
        .select(ID, "numero_cuenta", "fecha_retiro", "fecha_corte", "saldo_mora")
    )


def customer_survival(rachas: DataFrame, retiros: DataFrame) -> DataFrame:
    """Share of customers still there after each number of months, by the
    balance level they started at (Kaplan-Meier estimate).

    Customers who had not left at the latest cut-off count until then.
    """
    dated = dated_balances(rachas)
    end = dated.agg(F.max("corte_mes")).scalar()
    saldo = F.col("saldo")
    starts = (
        dated.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.min(F.struct("corte_mes", saldo.isNull().alias("vacio"), (-saldo).alias("menos"))).alias("p"))
        .select(ID, F.col("p.corte_mes").alias("entrada"), balance_level(-F.col("p.menos")).alias("nivel_inicial"))
    )
    left = F.coalesce(F.col("fecha_retiro") <= F.col("fin"), F.lit(False))
    last = F.least("fecha_retiro", "fin")
    times = (
        starts.join(exit_dates(retiros), ID, "left")
        .where("fecha_retiro IS NULL OR fecha_retiro >= entrada")
        .withColumn("fin", end)
        .select("nivel_inicial", left.alias("salio"), (
            (F.year(last) - F.year("entrada")) * 12 + F.month(last) - F.month("entrada")).cast("long").alias("meses"))
        .groupBy("nivel_inicial", "meses")
        .agg(F.count("*").alias("clientes"), F.count_if("salio").alias("retiros"))
    )
    # From here on there is one row per level and month.
    level = Window.partitionBy("nivel_inicial")
    months = times.groupBy("nivel_inicial").agg(F.explode(F.sequence(F.lit(0).cast("long"), F.max("meses"))).alias("meses"))
    return (
        months.join(times, ["nivel_inicial", "meses"], "left")
        .select("nivel_inicial", "meses", F.coalesce("retiros", F.lit(0)).alias("retiros"),
                F.sum("clientes").over(level.orderBy(F.desc("meses"))).alias("en_riesgo"))
        .select("nivel_inicial", "meses", "en_riesgo", "retiros", F.product(
            1 - F.col("retiros") / F.col("en_riesgo")).over(level.orderBy("meses")).alias("supervivencia"))
    )
