"""How much the sources of a language differ in the words they use.

Each source's word shares are compared with those of every other source of its
language.  The kept terms are numbered and cut into blocks; a pair of sources is
a task per block, in which two sorted arrays of term numbers and counts are
merged.  Terms that only one of them has, or neither, count with the share of a
term that never occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartera.llm.storage import stored
from cartera.llm.words import slices
from cartera.sources.tables import read_table

# Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 10
# Terms that a source is told by at most.
TOLD_TERMS = 10
# Bits of a term's number inside its block; a block bounds what a task holds.
BLOCK_BITS = 12
TOLD = pa.list_(pa.struct([("id", pa.int64()), ("value", pa.int64())]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term per language and source, and documents that hold it.

    Each source also has a row with the empty term, so that none is lost.
    """
    for batch in slices(batches):
        rows = zip(*(pc.fill_null(batch[c], "").to_pylist() for c in ("lang", "source")), strict=True)
        groups: dict[tuple[str, str], int] = {}
        group = np.array([groups.setdefault(row, len(groups)) for row in rows], np.int64)
        letters = pc.replace_substring_regex(pc.fill_null(batch["text"], ""), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", " ")
        # One space more, so that every document has the empty term.
        words = pc.split_pattern(pc.binary_join_element_wise(pc.ascii_lower(letters), "", " "), " ")
        flat = words.flatten().dictionary_encode()
        size = len(flat.dictionary)
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets.to_numpy()))
        held, counts = np.unique(row * size + flat.indices.to_numpy(), return_counts=True)  # terms of each document
        keys, at = np.unique(group[held // size] * size + held % size, return_inverse=True)
        names = [pa.array([g[i] for g in groups]).take(pa.array(keys // size)) for i in (0, 1)]
        sums = [pa.array(np.bincount(at, counts).astype(np.int64)), pa.array(np.bincount(at))]
        columns = [*names, flat.dictionary.take(pa.array(keys % size)), *sums]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """One more than the billionths, rounded down, that ``counts + 2`` are of ``total``.

    Divided by thousands, so that no product leaves 64 bits.
    """
    whole, rest = np.divmod(counts + 2, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of two shares over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of two groups over the terms of a block, and the terms that tell
    the first from the second: those it uses more."""
    for batch in batches:
        values, told = [], []
        sizes = zip(*(batch[c].to_pylist() for c in ("block_terms", "total", "other_total")), strict=True)
        for i, (block_terms, total, other_total) in enumerate(sizes):
            ids, counts, other_ids, other_counts = (
                batch[c][i].values.to_numpy() for c in ("ids", "counts", "other_ids", "other_counts")
            )
            # Where each of the first group's terms stands among the second's.
            place = np.searchsorted(other_ids, ids)
            both = np.append(other_ids, -1)[place] == ids
            theirs = np.where(both, np.append(other_counts, 0)[place], 0)
            only = np.delete(other_counts, place[both])
            absent = block_terms - len(ids) - len(only)
            none = np.zeros(1, np.int64)
            p, q = shares(counts, total), shares(theirs, other_total)
            own = distances(p, q)
            other = distances(shares(none, total), shares(only, other_total))
            neither = distances(shares(none, total), shares(none, other_total))
            values.append(int(own.sum() + other.sum() + absent * neither[0]))
            more = np.flatnonzero(p > q)
            more = more[np.argsort(-own[more], kind="stable")][:TOLD_TERMS]
            told.append([{"id": t, "value": v} for t, v in zip(ids[more].tolist(), own[more].tolist(), strict=True)])
        columns = [batch["lang"], batch["source"], batch["other"], pa.array(values, pa.int64()), pa.array(told, TOLD)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "other", "value", "told"])


def _vectors(counts: DataFrame, *group: str) -> DataFrame:
    """Sorted term numbers and counts of each group and block."""
    pairs = F.sort_array(F.collect_list(F.struct("id", "n")))  # no more than a block has terms
    return counts.groupBy(*group, "block").agg(pairs.alias("pairs")).select(
        *group, "block", F.col("pairs.id").alias("ids"), F.col("pairs.n").alias("counts")
    )


def source_divergence(documents: DataFrame) -> DataFrame:
    """Compare the sources of each language by the words they use.

    Words are runs of letters, A-Z in lower case; those in at least
    ``LEAST_DOCUMENTS`` documents of the language count.  Each source has a share
    of each word, smoothed by two occurrences.  Returns ``lang, source, part,
    item, value, rank``: for the part ``pair`` the distance to every other source
    of the language, and for ``term`` the words that the source uses most beyond
    their share in the whole language.  NULL language, source and text count as
    empty.  A language without such words has distances of 0.
    """
    schema = "lang string, source string, term string, n long, documents long"
    counted = documents.select("lang", "source", "text").mapInArrow(_count_terms, schema)
    sums = F.sum("n").alias("n"), F.sum("documents").alias("documents")
    counted = stored(counted.groupBy("lang", "source", "term").agg(*sums), "term-counts")
    kept = counted.where("term != ''").groupBy("lang", "term").agg(*sums).where(F.col("documents") >= LEAST_DOCUMENTS)
    numbered = kept.orderBy("lang", "term").withColumn("id", F.monotonically_increasing_id())
    terms = stored(numbered.withColumn("block", F.shiftright("id", BLOCK_BITS)), "terms")
    counts = stored(counted.join(terms.select("lang", "term", "id", "block"), ["lang", "term"]), "kept-counts")

    # The language as a whole is a group without a source.
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n"))
    groups = counted.where("term = ''").select("lang", "source")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = groups.join(totals, ["lang", "source"], "left").join(languages.select("lang", "terms"), "lang")
    whole = F.lit(None).cast("string").alias("source")
    sizes = sizes.select("lang", "source", "n", "terms").union(languages.select("lang", whole, "n", "terms"))
    sizes = sizes.select("lang", "source", (F.coalesce("n", F.lit(0)) + 2 * F.col("terms")).alias("total"))
    vectors = _vectors(counts, "lang", "source").unionByName(_vectors(terms, "lang").withColumn("source", whole))
    blocks = terms.groupBy("lang", "block").agg(F.count("*").alias("block_terms"))
    same = F.expr("g.lang = v.lang AND g.source <=> v.source AND g.block = v.block")
    none = F.array().cast("array<long>")
    every = stored(
        sizes.join(blocks, "lang")
        .alias("g")
        .join(vectors.alias("v"), same, "left")
        .select("g.*", *(F.coalesce(c, none).alias(c) for c in ("ids", "counts"))),
        "term-vectors",
    )
    others = every.select("lang", "block", *(F.col(c).alias(f"other_{c}") for c in ("source", "total", "ids", "counts")))
    pairs = every.join(others.withColumnRenamed("other_source", "other"), ["lang", "block"]).where("other IS NULL OR source < other")
    merged = stored(
        pairs.where("source IS NOT NULL").mapInArrow(_merge, "lang string, source string, other string, value long, told array<struct<id: long, value: long>>"),
        "source-distances",
    )
    return _between(groups, merged).union(_told(terms, merged)).select("lang", "source", "part", "item", "value", "rank")


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _between(groups: DataFrame, merged: DataFrame) -> DataFrame:
    """Every source beside each other one of its language."""
    pairs = groups.join(groups.withColumnRenamed("source", "other"), "lang").where("source < other")
    values = merged.where("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    side = lambda a, b: F.struct(F.col(a).alias("source"), F.col(b).alias("item"))
    both = F.inline(F.array(side("source", "other"), side("other", "source")))
    return _ranked(pairs.join(values, ["lang", "source", "other"], "left").select("lang", F.coalesce("value", F.lit(0)).alias("value"), both), "pair")


def _told(terms: DataFrame, merged: DataFrame) -> DataFrame:
    """The terms that tell each source from its whole language."""
    found = merged.where("other IS NULL").select("lang", "source", F.inline("told"))
    named = found.join(terms.select("id", F.col("term").alias("item")), "id")
    return _ranked(named, "term").where(F.col("rank") <= TOLD_TERMS)


def compared_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of the document table differ in their words."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
