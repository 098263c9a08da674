"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct runs of a few words.  The smallest values
of many hash functions over that set are kept; groups of them in full form the
band keys that bring similar documents together, and their low bits form a
small signature whose equal entries, corrected for chance, estimate the
similarity of two documents by counting bits.  Pairs the estimate cannot rule
out are settled on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.components import block_pairs, connected_components, whole_groups
from cartera.llm.storage import stored
from cartera.llm.words import WindowHashes, hash_words, lists, slices, split_words
from cartera.sources.tables import read_table

SHINGLE_WORDS = 5
# Two documents are linked when they share this percentage of their shingles.
SIMILAR_PERCENT = 80
# 32 bands of 4 hashes each: a pair of similarity 0.8 shares no band with a
# probability of 5e-8.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
LOW_BITS = 4
# Standard errors by which an estimate may fall short before a pair is ruled out.
SLACK = 5.5
# Documents, and shingles, that one block of a group holds.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2_000, 4_000_000
# Bytes of text signed at once; its hashes take several times as much.
SIGNED_BYTES = 2_000_000

_RNG = np.random.default_rng(20_011)
_FACTORS = _RNG.integers(1, 2**32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, HASHES, np.uint32)
_BAND_FACTORS = _RNG.integers(1, 2**63, BAND_ROWS, np.uint64) | np.uint64(1)
_BAND_SHIFTS = _RNG.integers(0, 2**63, BANDS, np.uint64)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their bounds.

    A text with fewer words than a shingle has its whole sequence as one shingle.
    """
    bounds, codes, vocabulary = split_words(texts)
    words = hash_words(pc.ascii_lower(vocabulary))[codes]
    shingles = WindowHashes(words).of(shingle_words)
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= shingle_words:
            found.append(np.unique(shingles[start : end - shingle_words + 1]))
        else:
            found.append(WindowHashes(words[start:end]).of(end - start) if end > start else np.zeros(0, np.uint64))
    sizes = np.cumsum([0, *map(len, found)])
    return np.concatenate([np.zeros(0, np.uint64), *found]), sizes


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over each non-empty set."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((HASHES, len(starts)), np.uint32)
    mixed = np.empty_like(short)
    for i in range(HASHES):
        np.multiply(short, _FACTORS[i], out=mixed)
        np.add(mixed, _SHIFTS[i], out=mixed)
        np.minimum.reduceat(mixed, starts, out=out[i])
    return out.T


def _packed(minima: np.ndarray) -> np.ndarray:
    """The low bits of the minima, one plane of bits after the other."""
    planes = [(minima >> np.uint32(bit)) & np.uint32(1) for bit in range(LOW_BITS)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def _estimates(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one signature to each of the others."""
    differ = (others ^ signature).reshape(len(others), LOW_BITS, HASHES // 64)
    unequal = np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1)
    chance = 2.0**-LOW_BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def _least_estimate() -> float:
    """The smallest estimate that a pair of the wanted similarity may get."""
    chance, similar = 2.0**-LOW_BITS, SIMILAR_PERCENT / 100
    equal = similar + (1 - similar) * chance
    return similar - SLACK * np.sqrt(equal * (1 - equal) / HASHES) / (1 - chance)


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SIGNED_BYTES):
            values, bounds = _shingle_sets(batch["text"], shingle_words)
            filled = np.flatnonzero(np.diff(bounds))
            minima = _minima(values, bounds[filled]) if len(filled) else np.zeros((0, HASHES), np.uint32)
            keys = (minima.reshape(-1, BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + _BAND_SHIFTS
            keys ^= keys >> np.uint64(31)
            digests = [hashlib.blake2b(values[bounds[i] : bounds[i + 1]], digest_size=16).digest() for i in filled]
            row = np.full(batch.num_rows, -1)
            row[filled] = np.arange(len(filled))
            at = pa.array(row, mask=row < 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(bounds)),
                    pa.array(digests, pa.binary()).take(at),
                    lists(keys.view(np.int64).ravel(), np.arange(len(filled) + 1) * BANDS).take(at),
                    pa.array([s.tobytes() for s in _packed(minima)], pa.binary()).take(at),
                ],
                ["doc_id", "n_shingles", "set_id", "bands", "signature"],
            )

    return run


def _forest(ids: np.ndarray, signatures: np.ndarray, sizes: np.ndarray, linked) -> tuple[np.ndarray, np.ndarray]:
    """Members of a group that hang together, each with the smallest of them.

    Estimates rule pairs out; ``linked(i, j)`` settles the rest, and is asked
    only about members that no chain of links connects yet, likeliest first.
    """
    root = np.arange(len(ids))
    for i in range(1, len(ids)):
        close = np.minimum(sizes[:i], sizes[i]) * 100 >= np.maximum(sizes[:i], sizes[i]) * SIMILAR_PERCENT
        near = np.flatnonzero(close)
        estimates = _estimates(signatures[i], signatures[near])
        likely = estimates >= _least_estimate()
        near, estimates = near[likely], estimates[likely]
        near = near[np.argsort(-estimates, kind="stable")]
        while len(near):
            j = near[0]
            if linked(i, j):
                root[root == root[j]] = root[i]
                near = near[root[near] != root[i]]
            else:
                near = near[1:]
    _, group = np.unique(root, return_inverse=True)
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    joined = least[group] != ids
    return ids[joined], least[group][joined]


def _members(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64)
    return table["doc_id"].to_numpy(), signatures.reshape(table.num_rows, -1), table["n_shingles"].to_numpy()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each bucket that the signatures cannot tell apart."""
    for table, bounds in whole_groups(batches, "part"):
        ids, signatures, sizes = _members(table)
        links = [
            _forest(ids[a:b], signatures[a:b], sizes[a:b], lambda i, j: True)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        ]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links, strict=True)], ["a", "b"])


def _confirmed(shingle_words: int):
    """Links within each part that hold on the full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            ids, signatures, sizes = _members(table)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                values, cuts = _shingle_sets(table["text"].slice(a, b - a).combine_chunks(), shingle_words)

                def linked(i: int, j: int, values=values, cuts=cuts) -> bool:
                    x, y = values[cuts[i] : cuts[i + 1]], values[cuts[j] : cuts[j + 1]]
                    both = len(x) + len(y)
                    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                    shared = int(np.count_nonzero(x[at] == y))
                    return 100 * shared >= SIMILAR_PERCENT * (both - shared)

                found = _forest(ids[a:b], signatures[a:b], sizes[a:b], linked)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that share at least 80 percent of their word shingles.

    Words are the runs of characters other than ASCII white space, with A-Z
    lower-cased; shingles are runs of ``shingle_words`` words, or the whole text if it is
    shorter.  Documents without words are linked with nothing.  Groups follow
    links: a document belongs to every document it can reach.

    Returns ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` of the
    group) and ``kept`` (whether the document is that one), a row per document.
    ``doc_id`` is an integer, unique and not NULL.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        documents.mapInArrow(
            _sign(shingle_words), "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary"
        ),
        "near-signatures",
    )
    # Documents with equal sets are one node of the graph.
    # They are written, so that the join with them has a shuffle of its own,
    # whose large partitions Spark can split.
    classes = stored(
        signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "near-classes"
    )
    nodes = signed.join(classes, F.col("doc_id") == F.col("first_id"), "left_semi")

    in_band = nodes.select("doc_id", F.explode("bands").alias("bucket"))
    # Buckets with the same members need comparing once.
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"members{seed}") for seed in (1, 2)]
    buckets = (
        in_band.groupBy("bucket")
        .agg(F.count("*").alias("size"), *members)
        .where("size > 1")
        .groupBy("size", "members1", "members2")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    compared = block_pairs(
        in_band.join(buckets, "bucket").join(nodes.select("doc_id", "n_shingles", "signature"), "doc_id"),
        "bucket",
        "doc_id",
        F.ceil(F.col("size") / BLOCK_DOCUMENTS),
    ).select("part", "doc_id", "n_shingles", "signature")
    likely = connected_components(
        compared.repartition("part").sortWithinPartitions("part").mapInArrow(_candidates, "a long, b long")
    )

    suspects = stored(
        nodes.select("doc_id", "n_shingles", "signature").join(likely.withColumnRenamed("node", "doc_id"), "doc_id"),
        "near-suspects",
    )
    loads = suspects.groupBy("component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("load"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_DOCUMENTS, F.col("load") / BLOCK_SHINGLES))
    checked = block_pairs(
        suspects.join(loads, "component").join(documents, "doc_id"), "component", "doc_id", blocks
    ).select("part", "doc_id", "n_shingles", "signature", "text")
    groups = connected_components(
        checked.repartition("part").sortWithinPartitions("part").mapInArrow(_confirmed(shingle_words), "a long, b long")
    )

    component = F.coalesce("component", "first_id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4)
