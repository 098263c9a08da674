"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of fixed size and the distinct blocks, sorted,
are numbered.  Then the distinct pairs of adjacent numbers are sorted and
numbered in turn, and so on, until each document is down to one number.  Two
documents get the same number exactly when their texts are equal.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.storage import stored
from cartera.sources.tables import read_table

BLOCK_CHARS = 4096


def squeezed(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _numbered(keys: DataFrame) -> DataFrame:
    """Distinct rows in sorted order, each with an integer name."""
    ordered = keys.distinct().orderBy(*keys.columns)
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), "block-names")


def _keyed_texts(documents: DataFrame) -> DataFrame:
    """Each text's digest, and its blocks as pairs of hashes no two blocks share.

    The hashes stand for the blocks wherever these need not be compared, so the
    text is shuffled once.  Should two different blocks ever have equal hashes,
    the next seeds are tried.
    """
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)
    for seed in count():
        keys = lambda block: [F.xxhash64(block, F.lit(2 * seed + i)).alias(f"key{i}") for i in (0, 1)]
        contents = documents.select(F.explode(blocks).alias("block")).select("block", *keys("block")).distinct()
        if contents.groupBy("key0", "key1").count().where("count > 1").isEmpty():
            return stored(
                documents.select(
                    "doc_id",
                    F.sha2("text", 256).alias("text_sha256"),
                    F.transform(blocks, lambda b: F.struct(*keys(b))).alias("blocks"),
                ),
                "keyed-texts",
            )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    Returns ``doc_id, keep_id`` (the smallest ``doc_id`` with that text),
    ``group_size, kept`` and ``text_sha256`` (of the text with each run as one
    space), a row per document.  NULL counts as the empty text.  ``doc_id`` must
    be unique and not NULL.
    """
    texts = _keyed_texts(documents.select("doc_id", squeezed().alias("text")))
    blocks = texts.select("doc_id", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "keys")).select(
        "doc_id", "n", "i", "keys.*"
    )
    left, right = "key0", "key1"
    named = []
    for level in count():
        names = _numbered(blocks.select(left, right))
        blocks = stored(blocks.join(names, [left, right]).select("doc_id", "n", "i", "name"), "named-blocks")
        named.append(blocks.where("n = 1").select("doc_id", F.lit(level).alias("level"), "name"))
        longer = blocks.where("n > 1")
        if longer.isEmpty():
            break
        left, right = "left", "right"
        at = lambda side: F.max(F.when(F.col("i") % 2 == side, F.col("name")))
        blocks = longer.groupBy("doc_id", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("i") / 2).alias("i")).agg(
            at(0).alias(left), F.coalesce(at(1), F.lit(-1)).alias(right)
        )
    identities = reduce(DataFrame.union, named)
    sizes = F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    # Written, so that the join below has a shuffle of its own, whose large
    # partitions Spark can split.
    groups = stored(identities.groupBy("level", "name").agg(*sizes), "exact-groups")
    return (
        identities.join(groups, ["level", "name"])
        .join(texts.select("doc_id", "text_sha256"), "doc_id")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
