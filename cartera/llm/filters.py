"""How text filters act together, whatever order they are applied in.

Each filter has a table of the documents that fail it.  What a filter removes
depends only on the set of filters before it, not on their order, so survivors
are computed once per set, by leaving out (left anti join) the documents that
fail one more filter; those that fail the next filter (left semi join) are what
it removes.  Documents that pass every filter are counted, never joined.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartera.llm.storage import stored
from cartera.sources.tables import read_table

# What a document fails by; E is failed by later copies of a text.
FILTERS = {"A": "too short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "copy"}
LEAST_WORDS = 100


def _failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at one document alone."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_documents(documents: DataFrame) -> DataFrame:
    """The documents that fail each filter: ``filter, doc_id``.

    Later copies of a text fail as copies; NULL counts as empty.  Only digests of
    the texts are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    failed = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in _failures(text).items())))
    read = stored(documents.select("doc_id", F.sha2(text, 256).alias("digest"), failed.alias("failed")), "filtered")
    # Written, so that the join has a shuffle of its own, whose large partitions
    # Spark can split.
    repeated = stored(read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated")
    copies = read.select("digest", "doc_id").join(repeated, "digest").where("doc_id > first").select(F.lit("E").alias("filter"), "doc_id")
    return read.select(F.explode("failed").alias("filter"), "doc_id").union(copies)


def filter_interaction(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does in every order of the filters, per language.

    Returns ``part`` (the language; NULL is ''), ``filter_order`` and ``step``,
    and how many documents are ``kept`` after the step's filter, ``removed`` by
    it, ``redundant`` (failing it, but removed before) and fail it alone
    (``unique_fails``); how many of the removed are labelled good (``good_lost``)
    and toxic (``toxic_lost``); and ``shapley``, what the filter removes summed
    over all orders.  ``doc_id`` must be unique in both tables.
    """
    part = F.coalesce("lang", F.lit("")).alias("part")
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    failing = stored(failing_documents(documents), "failing", "filter")
    reasons = failing.select(F.col("doc_id").alias("id"), F.col("filter").alias("next"))
    # Of the documents that fail anything, those that survive each set of filters.
    level = stored(
        documents.select("doc_id", part).join(failing.select("doc_id").distinct(), "doc_id").join(marks, "doc_id", "left").withColumn("before", F.lit("")),
        "survivors",
    )
    counts = [F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")]
    removed = []
    for n in range(len(FILTERS)):
        others = F.filter(F.lit(list(FILTERS)), lambda name: ~F.contains(F.col("before"), name))
        candidates = level.withColumn("next", F.explode(others))
        fails = (F.col("doc_id") == F.col("id")) & (candidates["next"] == reasons["next"])
        removed.append(candidates.join(reasons, fails, "left_semi").groupBy("part", "before", "next").agg(*counts))
        if n + 1 < len(FILTERS):
            # Each set is reached once, by its letters in order.
            in_order = candidates.where("next > right(before, 1)")
            survivors = in_order.join(reasons, fails, "left_anti").withColumn("before", F.concat("before", "next"))
            level = stored(survivors.drop("next"), "survivors")
    return _by_order(documents.groupBy(part).agg(F.count("*").alias("documents")), reduce(DataFrame.union, removed))


def _by_order(parts: DataFrame, removed: DataFrame) -> DataFrame:
    """Counts per set of earlier filters, laid out for every order of the filters."""
    steps = parts.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)]))).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    earlier = F.expr("array_join(array_sort(split(left(filter_order, step - 1), '')), '')")
    steps = steps.select("*", earlier.alias("before"), F.expr("substr(filter_order, step, 1)").alias("next"))
    known = ["removed", "good_lost", "toxic_lost"]
    found = steps.join(removed, ["part", "before", "next"], "left").fillna(0, known)
    order, own = Window.partitionBy("part", "filter_order").orderBy("step"), Window.partitionBy("part", "next")
    others = F.length("before") == len(FILTERS) - 1
    return found.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(order)).alias("kept"),
        "removed",
        (F.max(F.when(F.col("before") == "", F.col("removed"))).over(own) - F.col("removed")).alias("redundant"),
        F.max(F.when(others, F.col("removed"))).over(own).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(own).alias("shapley"),
    )


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the filters of the document table act together in every order."""
    return filter_interaction(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
