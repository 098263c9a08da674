"""Toxicity scores from the most similar labelled documents.

A text is a sparse vector of terms, weighted by how dense they are in the text
and how rare among the labelled examples.  Terms count if toxic examples hold them
more often than chance explains; all others would weigh nothing.  The examples lie
in an inverted index whose posting lists are cut into blocks.  The largest weight
in each block bounds the cosine of all its examples, so a search opens only blocks
that may still hold one of the nearest.  These vote, closer ones with more weight,
and what such votes meant among the examples themselves turns them into
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.storage import stored
from cartera.llm.tokens import spread
from cartera.llm.words import slices, split_words
from cartera.sources.tables import read_table

# Labelled documents that a model is fitted on at most.
EXAMPLES = 20_000
# Examples that vote at least; all examples as near as the last one do.
VOTERS = 15
# Weight of the part that all texts share, against which terms stand out.
COMMON = 0.5
# Examples in a block of the index, and blocks that a search opens first.
BLOCK, OPENED = 64, 8
# Examples of average toxicity that each group of like votes is mixed with.
PRIOR = 1.0

_LETTERS = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[str]:
    """The words of letters in a word, and their first 4 and 6 letters."""
    found = []
    for letters in _LETTERS.findall(word.lower()):
        found.append(letters)
        found += [f"{letters[:n]}*" for n in (4, 6) if len(letters) > n]
    return found


def _likelihood_ratio(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely terms in so many documents of each kind favour one kind."""

    def log_likelihood(k: np.ndarray, n: int, rate: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, 1e-12, 1 - 1e-12)
        return k * np.log(rate) + (n - k) * np.log(1 - rate)

    rate = (toxic + clean) / (n_toxic + n_clean)
    apart = log_likelihood(toxic, n_toxic, toxic / n_toxic) + log_likelihood(clean, n_clean, clean / n_clean)
    return apart - log_likelihood(toxic, n_toxic, rate) - log_likelihood(clean, n_clean, rate)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each kind that hold each term."""
    for batch in slices(batches):
        bounds, codes, vocabulary = split_words(batch["text"])
        terms = [word_terms(w) for w in vocabulary.to_pylist()]
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for a, b, toxic in zip(bounds[:-1], bounds[1:], batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({t for c in np.unique(codes[a:b]) for t in terms[c]})
        names = list(counts[0] | counts[1])
        columns = [pa.array([counts[kind][t] for t in names], pa.int64()) for kind in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *columns], ["term", "toxic", "clean"])


@dataclass
class Postings:
    """For each term the examples that hold it, in blocks of ``BLOCK`` examples."""

    terms: np.ndarray  # where the blocks of each term begin
    blocks: np.ndarray
    peaks: np.ndarray  # largest weight of the term in the block
    starts: np.ndarray  # where the examples of each block begin
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, n_terms: int, term: np.ndarray, example: np.ndarray, weight: np.ndarray) -> Postings:
        order = np.lexsort((example, term))
        term, example, weight = term[order], example[order], weight[order]
        key = term * (len(order) + example.max(initial=0) + 1) + example // BLOCK
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        peaks = np.maximum.reduceat(weight, starts) if len(starts) else weight
        terms = np.searchsorted(term[starts], np.arange(n_terms + 1))
        return cls(terms, example[starts] // BLOCK, peaks, np.append(starts, len(order)), example, weight)


@dataclass
class ToxicityModel:
    """Terms, and the index over the distinct vectors of the labelled examples."""

    terms: dict[str, int]
    rarity: np.ndarray
    postings: Postings | None = None
    common: np.ndarray = field(default_factory=lambda: np.zeros(0))  # weight of the shared part of each example
    votes: np.ndarray = field(default_factory=lambda: np.zeros(0))  # documents that have this vector
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))  # toxic ones among them
    examples: np.ndarray = field(default_factory=lambda: np.zeros(0))  # the smallest doc_id among them
    shares: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))  # of votes, ascending
    chances: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))  # of being toxic with such a share

    def vectors(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Terms and their weights in each text; with the shared part, their length is 1."""
        bounds, codes, vocabulary = split_words(texts)
        known = [[self.terms[t] for t in word_terms(w) if t in self.terms] for w in vocabulary.to_pylist()]
        holds = np.fromiter(map(len, known), np.int64, len(known))
        at = np.flatnonzero(holds[codes])
        rows = np.repeat(np.searchsorted(bounds, at, side="right") - 1, holds[codes[at]])
        columns = np.array([t for c in codes[at] for t in known[c]], np.int64)
        keys, counts = np.unique(rows * len(self.terms) + columns, return_counts=True)
        rows, columns = np.divmod(keys, max(len(self.terms), 1))
        weights = np.sqrt(counts / np.diff(bounds)[rows]) * self.rarity[columns]
        weights /= np.sqrt(np.bincount(rows, weights**2, len(texts)) + COMMON**2)[rows]
        ends = np.searchsorted(rows, np.arange(1, len(texts)))
        return list(zip(np.split(columns, ends), np.split(weights, ends), strict=True))

    def score(self, terms: np.ndarray, weights: np.ndarray, own: int | None = None) -> tuple[float, int, float]:
        """The toxic share of the votes, the nearest example and its cosine.

        ``own`` is the label of the text if it is an example itself; it then has
        no vote.
        """
        index = self.postings
        shared = np.sqrt(max(1 - weights @ weights, 0))
        listed = spread(index.terms[terms], index.terms[terms + 1] - index.terms[terms])
        weight = np.repeat(weights, index.terms[terms + 1] - index.terms[terms])
        blocks = -(-len(self.votes) // BLOCK)
        bounds = shared * np.maximum.reduceat(self.common, np.arange(0, len(self.common), BLOCK))
        bounds = bounds + np.bincount(index.blocks[listed], weight * index.peaks[listed], blocks)
        order = np.argsort(-bounds, kind="stable")
        cosines, members, least, done, opened = np.zeros(0), np.zeros(0, np.int64), -1.0, 0, OPENED
        while done < blocks and bounds[order[done]] >= least - 1e-9:
            new = np.sort(order[done : done + opened])
            done, opened = done + opened, 2 * opened
            rows = (new[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(self.votes)]
            here = np.isin(index.blocks[listed], new)
            sizes = index.starts[listed[here] + 1] - index.starts[listed[here]]
            found = spread(index.starts[listed[here]], sizes)
            places = np.searchsorted(rows, index.examples[found])
            cosine = shared * self.common[rows] + np.bincount(places, np.repeat(weight[here], sizes) * index.weights[found], len(rows))
            cosines, members = np.concatenate((cosines, cosine)), np.concatenate((members, rows))
            ranked = np.lexsort((self.examples[members], -np.round(cosines, 9)))
            cosines, members = cosines[ranked], members[ranked]
            enough = np.searchsorted(np.cumsum(self.votes[members]), VOTERS + (own is not None))
            if enough < len(members):
                least = cosines[enough]
                near = cosines >= least - 1e-9
                cosines, members = cosines[near], members[near]
        weight = 1 / (np.maximum(1 - cosines, 0) + 0.02)
        toxic, votes = weight @ self.toxic[members], weight @ self.votes[members]
        if own is not None:  # its own vector is the nearest
            toxic, votes = toxic - own * weight[0], votes - weight[0]
        return float(toxic / votes) if votes > 1e-9 else 0.0, int(self.examples[members[0]]), float(min(cosines[0], 1))

    def calibrate(self, found: pd.DataFrame) -> None:
        """Learn the chance of being toxic from the examples that got each ``share``
        of votes, ``toxic`` ones among ``n``.

        It never falls as the share grows: neighbouring shares whose chances are
        out of order are taken together.
        """
        prior = found["toxic"].sum() / found["n"].sum()
        groups: list[list[float]] = []  # toxic examples, examples and shares of each
        for toxic, n in zip(found["toxic"].tolist(), found["n"].tolist(), strict=True):
            groups.append([toxic, n, 1])
            while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
                last = groups.pop()
                groups[-1] = [a + b for a, b in zip(groups[-1], last, strict=True)]
        toxic, n, size = np.array(groups).T
        self.shares = found["share"].to_numpy()
        self.chances = np.repeat((toxic + PRIOR * prior) / (n + PRIOR), size.astype(int))


def _telling_terms(labelled: DataFrame, n_clean: int, n_toxic: int) -> tuple[dict[str, int], np.ndarray]:
    """Terms that toxic examples hold more often than chance explains, and their rarity.

    The evidence for a term must outweigh the number of terms looked at, so that
    less than one is expected to pass by chance.
    """
    counted = labelled.mapInArrow(_count_terms, "term string, toxic long, clean long").groupBy("term")
    counted = stored(counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "term-counts")
    needed = log(counted.count() + 1)
    # No term in fewer toxic examples can have that much.
    least = needed / log((n_clean + n_toxic) / n_toxic)
    found = counted.where((F.col("toxic") >= least) & (F.col("toxic") * n_clean > F.col("clean") * n_toxic))
    found = found.toPandas().sort_values("term")  # bounded by the examples
    toxic, clean = found["toxic"].to_numpy(), found["clean"].to_numpy()
    telling = _likelihood_ratio(toxic, clean, n_toxic, n_clean) >= needed
    rarity = np.log((n_toxic + n_clean + 1) / (1 + toxic + clean)[telling])
    return {t: i for i, t in enumerate(found["term"][telling])}, rarity


def fit_toxicity(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel | None:
    """Learn from ``documents`` that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    At most ``examples`` labels are used, chosen by a hash of ``doc_id``, which
    bounds the model.  Without examples of both kinds there is no model.
    """
    chosen = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    labelled = documents.select("doc_id", "text").join(chosen, "doc_id")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    model = ToxicityModel(*_telling_terms(labelled, sizes[0], sizes[1]))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, weights = zip(*((t.tolist(), np.round(w, 6).tolist()) for t, w in model.vectors(batch["text"])), strict=True)
            columns = [batch["doc_id"], batch["toxic"], pa.array(terms, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "terms", "weights"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    distinct = stored(
        labelled.mapInArrow(vectors, f"doc_id {kind}, toxic int, terms array<long>, weights array<double>")
        .groupBy("terms", "weights")
        .agg(F.count("*").alias("votes"), F.sum("toxic").alias("toxic"), F.min("doc_id").alias("example"))
        .withColumn("toxic", F.col("toxic").cast("long")),
        "toxicity-vectors",
    )
    rows = distinct.orderBy("terms", "weights").toPandas()  # as many as examples at most, like ones together
    terms, weights = (np.fromiter(chain.from_iterable(rows[c]), t) for c, t in (("terms", np.int64), ("weights", float)))
    example = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
    model.postings = Postings.of(len(model.terms), terms, example, weights)
    model.common = np.sqrt(np.maximum(1 - np.bincount(example, weights**2, len(rows)), 0))
    model.votes, model.toxic = rows["votes"].to_numpy(), rows["toxic"].to_numpy()
    model.examples = rows["example"].to_numpy()
    model.calibrate(_own_shares(model, distinct))
    return model


def _own_shares(model: ToxicityModel, distinct: DataFrame) -> pd.DataFrame:
    """How often examples of each kind get each share of the others' votes."""
    shared = distinct.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(np.array(r["terms"], np.int64), np.array(r["weights"]), r["votes"], r["toxic"]) for r in batch.to_pylist()]
            found = [
                (shared.value.score(terms, weights, label)[0], label, n)
                for terms, weights, votes, toxic in rows
                for label, n in ((0, votes - toxic), (1, toxic))
                if n
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.float64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["share", "label", "n"])

    counted = distinct.mapInArrow(run, "share double, label long, n long").groupBy("share")
    toxic = F.sum(F.col("n") * F.col("label")).alias("toxic")
    return counted.agg(toxic, F.sum("n").alias("n")).toPandas().sort_values("share")


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score whole texts.

    Returns ``doc_id``, ``score`` (the chance of being toxic, from 0 to 1), and as
    evidence the ``nearest`` labelled document and its ``cosine``.  NULL and empty
    texts have none of the terms and are scored like other texts without them.
    Without a model the score is 0 and there is no evidence.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    if model is None:
        return documents.selectExpr("doc_id", "0D AS score", f"CAST(NULL AS {kind}) AS nearest", "CAST(NULL AS DOUBLE) AS cosine")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        without = index.score(np.zeros(0, np.int64), np.zeros(0))
        for batch in slices(batches):
            found = [index.score(t, w) if len(t) else without for t, w in index.vectors(batch["text"])]
            share, nearest, cosine = zip(*found, strict=True)
            score = np.interp(share, index.shares, index.chances)
            columns = [pa.array(score), pa.array(nearest, batch["doc_id"].type), pa.array(cosine, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "score", "nearest", "cosine"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, nearest {kind}, cosine double")


def held_out() -> Column:
    """Whether a document's label is kept from learning, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "nearest",
        "cosine",
    )
