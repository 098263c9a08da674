"""Removing passages that repeat across documents.

A passage is a window of consecutive words.  Windows are compared level by
level: first short ones, and only where such a window occurs in several documents
are windows of twice its length compared, until the wanted length is reached or
none is left.  The shorter windows compared are those whose hash is the smallest
within some full window around them.  Which ones these are depends only on the
words of that full window, so two equal full windows always share one, and a
repeat cannot be missed although few windows are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.storage import stored
from cartera.llm.words import WindowHashes, hash_words, lists, slices, split_words
from cartera.sources.tables import read_table

# Words in a passage that counts as repeated.
PASSAGE_WORDS = 50
# Words in the windows compared first, at least.
SHORTEST = 25

_SECOND_BASE = 0xC2B2AE3D27D4EB4F


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def _window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Whether a window of ``width`` words of one text starts at each word."""
    fits = np.zeros(bounds[-1] + 1, np.int32)
    ends = np.maximum(bounds[1:] - width + 1, bounds[:-1])
    np.add.at(fits, bounds[:-1], 1)
    np.add.at(fits, ends, -1)
    return np.cumsum(fits)[:-1] > 0


def _levels(width: int, shortest: int) -> list[int]:
    """Lengths of the windows compared, each about twice the one before."""
    lengths = [width]
    while -(-lengths[0] // 2) >= shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _anchors(hashes: WindowHashes, full: np.ndarray, width: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the shorter windows that stand for full windows.

    ``full`` tells at which words a full window to look at starts.
    """
    inner, reach = hashes.of(length), width - length + 1
    if len(inner) < reach:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = _sliding(inner, reach, np.minimum)
    lowest[~full[: len(lowest)]] = 0
    edge = np.zeros(reach - 1, np.uint64)
    highest = _sliding(np.concatenate((edge, lowest, edge)), reach, np.maximum)
    chosen = np.flatnonzero((highest == inner) & (inner > 0))
    return chosen, inner[chosen]


def _fingerprint(width: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bounds, codes, vocabulary = split_words(batch["text"])
            hashes = WindowHashes(hash_words(vocabulary)[codes])
            at, anchors = _anchors(hashes, _window_starts(bounds, width), width, length)
            cuts = np.searchsorted(at, bounds)
            row = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(bounds)),
                    pa.array([_sha256(t.encode().split()) if t else _sha256([]) for t in batch["text"].to_pylist()]),
                    lists((at - bounds[row]).astype(np.int32), cuts),
                    lists(anchors.view(np.int64), cuts),
                ],
                ["doc_id", "n_words", "words_sha256", "starts", "anchors"],
            )

    return run


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _around(batch: pa.RecordBatch, bounds: np.ndarray, width: int, length: int) -> np.ndarray:
    """Whether a full window starts at each word that holds one of the windows of
    ``length`` words found repeated."""
    offsets = batch["starts"].offsets.to_numpy()
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    at = bounds[row] + batch["starts"].flatten().to_numpy(zero_copy_only=False)
    near = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(near, np.maximum(at - (width - length), bounds[row]), 1)
    np.add.at(near, at + 1, -1)
    return (np.cumsum(near)[:-1] > 0) & _window_starts(bounds, width)


def _extended(width: int, length: int, longer: int):
    """Windows of ``longer`` words that stand for the full windows around those of
    ``length`` words found repeated; at the last level, these full windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bounds, codes, vocabulary = split_words(batch["text"])
            words = hash_words(vocabulary)[codes]
            chosen, first = _anchors(WindowHashes(words), _around(batch, bounds, width, length), width, longer)
            row = np.searchsorted(bounds, chosen, side="right") - 1
            second = WindowHashes(words, _SECOND_BASE).of(longer)[chosen]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array((chosen - bounds[row]).astype(np.int32)),
                    pa.array(first.view(np.int64)),
                    pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ],
                ["doc_id", "start", "first", "second"],
            )

    return run


def _cut(width: int):
    """Leave out the words covered by the windows that start at ``repeats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "repeats")), strict=True):
                words = text.encode().split()
                marks = np.zeros(len(words) + 1, np.int32)
                np.add.at(marks, repeats, 1)
                np.add.at(marks, np.asarray(repeats) + width, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(marks)[:-1] == 0)]
                rows.append((doc_id, len(words) - len(kept), b" ".join(kept).decode()))
            ids, removed, texts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch["doc_id"].type), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_removed", "kept_text"],
            )

    return run


def _repeated(windows: DataFrame, label: str) -> DataFrame:
    """Windows that occur in several documents, with the first of these.

    They are written, so that the join with them has a shuffle of its own, whose
    large partitions Spark can split.
    """
    found = windows.groupBy("first", "second").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return stored(found.where("low < high").select("first", "second", "low"), label)


def remove_repeats(documents: DataFrame, width: int = PASSAGE_WORDS, shortest: int = SHORTEST) -> DataFrame:
    """Cut every passage that an earlier document already has.

    Words are the runs of characters other than ASCII white space.  A word goes
    when a window of ``width`` consecutive words covers it whose word sequence
    also starts in a document with a smaller ``doc_id``; windows are judged on
    the input, not on what is left.  Windows are first compared at ``shortest``
    words or a little more, which changes the work but not the result.

    Returns ``doc_id, n_words, n_removed, words_sha256`` (of all words joined by
    one space) and ``kept_text``, which is NULL where nothing was removed.  NULL
    and empty texts have no words.  ``doc_id`` must be unique and not NULL.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    length, *longer = _levels(width, shortest)
    prints = stored(
        documents.mapInArrow(
            _fingerprint(width, length),
            f"doc_id {kind}, n_words long, words_sha256 string, starts array<int>, anchors array<long>",
        ),
        "passage-anchors",
    )
    # Documents with the same words need one representative: the first of them
    # has every window of the others.
    # They are written, so that the join with them has a shuffle of its own,
    # whose large partitions Spark can split.
    firsts = stored(prints.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id")), "passage-firsts")
    classes = stored(
        prints.select("doc_id", "n_words", "words_sha256").join(firsts, "words_sha256"), "passage-classes"
    )
    first_ids = classes.where("doc_id = first_id AND n_words >= " + str(width)).select("doc_id")
    windows = (
        prints.select("doc_id", F.arrays_zip("starts", "anchors").alias("found"))
        .join(first_ids, "doc_id", "left_semi")
        .select("doc_id", F.inline("found"))
        .select("doc_id", F.col("starts").alias("start"), F.col("anchors").alias("first"), F.lit(0).alias("second"))
    )
    suspects = documents
    origins = _repeated(windows, "passage-origins")
    for next_length in longer:
        if origins.isEmpty():
            break
        candidates = windows.join(origins, ["first", "second"], "left_semi").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
        suspects = stored(suspects.select("doc_id", "text").join(candidates, "doc_id"), "passage-candidates")
        # Found twice, as finding windows costs less than writing them.
        windows = suspects.mapInArrow(_extended(width, length, next_length), f"doc_id {kind}, start int, first long, second int")
        length = next_length
        origins = _repeated(windows, "passage-origins")
    repeats = (
        windows.join(origins, ["first", "second"])
        .where("doc_id > low")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("repeats"))
    )
    cut = suspects.select("doc_id", "text").join(repeats, "doc_id").mapInArrow(
        _cut(width), f"doc_id {kind}, n_removed long, kept_text string"
    )
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= width)
    return classes.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        "words_sha256",
        F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words left after removing passages of 50 words that an
    earlier document has: ``doc_id, n_words, n_removed, kept_sha256``."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.coalesce(F.sha2("kept_text", 256), F.col("words_sha256")).alias("kept_sha256"),
    )
