"""People who are probably registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON = ["identificacion", "tipo_documento"]


def _name(col: str) -> Column:
    """A name in lower case, without outer spaces and with single inner ones."""
    return F.regexp_replace(F.trim(F.lower(col)), " +", " ")


def _without_one(name: Column) -> Column:
    """Hashes of the name and of all it becomes without one character.

    Two names that one insertion, removal or replacement makes equal always have
    one of these in common.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names (``nombre``) that one edit makes equal.

    Names meet only where they share what is left without one character; a common
    first name or surname makes no large group.
    """
    keys = names.select("nombre", F.explode(_without_one(F.col("nombre"))).alias("clave"))
    other = keys.select(F.col("nombre").alias("otro"), "clave")
    return (
        keys.join(other, "clave")
        .where("nombre < otro AND levenshtein(nombre, otro, 1) = 1")
        .select("nombre", "otro")
        .distinct()
    )


def identity_links(clientes: DataFrame) -> DataFrame:
    """Pairs of different persons whose names are equal or one edit apart.

    A person is an ID with a document type.  ``distancia`` is 0 or 1, the least
    over their names.  Names are compared once, however many persons have them.
    Rows without an ID or a name are left out.
    """
    people = (
        clientes.where("identificacion IS NOT NULL AND nombre IS NOT NULL")
        .select("identificacion", F.lower(F.trim("tipo_documento")).alias("tipo_documento"), _name("nombre").alias("nombre"))
        .distinct()
    )
    pairs = similar_names(people.select("nombre").distinct())
    both = F.array(F.struct("nombre", "otro"), F.struct(F.col("otro").alias("nombre"), F.col("nombre").alias("otro")))
    near = people.join(pairs.select(F.inline(both)), "nombre").select(*PERSON, F.col("otro").alias("nombre"), F.lit(1).alias("distancia"))
    first = people.select(*PERSON, "nombre", F.lit(0).alias("distancia")).union(near)
    first = first.select("nombre", "distancia", *(F.col(c).alias(f"{c}_a") for c in PERSON))
    second = people.select("nombre", *(F.col(c).alias(f"{c}_b") for c in PERSON))
    # A missing document type comes first.
    place = lambda side: F.struct(f"identificacion_{side}", F.col(f"tipo_documento_{side}").isNotNull(), F.coalesce(f"tipo_documento_{side}", F.lit("")))
    return (
        first.join(second, "nombre")
        .where(place("a") < place("b"))
        .groupBy("identificacion_a", "tipo_documento_a", "identificacion_b", "tipo_documento_b")
        .agg(F.min("distancia").cast("long").alias("distancia"))
    )
