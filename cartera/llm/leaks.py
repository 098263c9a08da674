"""Finding benchmark items in documents, reworded ones too.

An item counts as found where most of its words stand in order, or a good part
of them together with its answer; the longest common subsequence of words tells.
To compare only stretches of text that can hold an item, the words of items and
of short steps of text are weighted by rarity, and a singular value decomposition
turns the items into short vectors without loss.  The product of an item and the
steps of a stretch is at least the weight of the words they share, whatever else
stands there.  Where it is below the least weight that a found item can have,
the item cannot be there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cartera.llm.tokens import spread
from cartera.llm.words import slices, split_words
from cartera.sources.tables import read_table

# Words in a step of text.  Items are looked for in stretches of whole steps that
# cover any run of twice their length.
STEP = 16
# Items that are decomposed together, into as many dimensions as they span.  The
# fewer, the fewer stretches of text have a telling word of any.
BLOCK = 32
# Steps of text compared at once; bounds a task's memory.
COMPARED_STEPS = 16_384
# Share of an item's words that must stand in order; and where its answer, by
# default its last words, stands there too.
COPIED, REWORDED = 0.8, 0.6
ANSWER_WORDS = 4


def _plain(words: pa.Array) -> pa.Array:
    """Words in lower case without marks."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


def plain_words(text: str | None) -> list[str]:
    """The compared words of a text."""
    _, codes, vocabulary = split_words(pa.array([text], pa.string()))
    return [w for w in _plain(vocabulary).take(pa.array(codes)).to_pylist() if w]


def common_words(item: list, text: list) -> int:
    """Length of the longest common subsequence, by the bits of one number."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(item)) - 1
    free = everything
    for word in text:
        if word in places:
            hit = free & places[word]
            free = ((free + hit) | (free - hit)) & everything
    return len(item) - free.bit_count()


def _contains(text: list[int], part: list[int]) -> bool:
    return any(text[i : i + len(part)] == part for i in range(len(text) - len(part) + 1))


@dataclass
class Item:
    """A benchmark item, its words given by their places in the vocabulary."""

    item_id: object
    words: list[int]
    answer: list[int]

    @property
    def steps(self) -> int:
        """Steps of text that cover any run of twice the item's length."""
        outside = len(self.answer) if set(self.answer) - set(self.words) else 0
        return -(-2 * (len(self.words) + outside) // STEP) + 1

    def least_weight(self, weights: np.ndarray) -> float:
        """The least weight of the item's words in a text where it is found."""
        answer, rest = Counter(self.answer) & Counter(self.words), Counter(self.words)
        rest -= answer
        needed = [np.sort(weights[list(words.elements())]) for words in (Counter(self.words), rest)]
        copied, reworded = (ceil(share * len(self.words) - 1e-9) for share in (COPIED, REWORDED))
        with_answer = weights[list(answer.elements())].sum() + needed[1][: max(reworded - answer.total(), 0)].sum()
        return min(needed[0][:copied].sum(), with_answer)

    def telling_words(self, weights: np.ndarray) -> list[int]:
        """Rare words, at least one of which is in every text where the item is found."""
        missing = len(self.words) - ceil(COPIED * len(self.words) - 1e-9)
        rarest = sorted(self.words, key=lambda w: -weights[w])[: missing + 1]
        return [*rarest, max(self.answer, key=lambda w: weights[w])]


@dataclass
class Block:
    """Items of similar length in the space that they span."""

    items: np.ndarray  # places in the index
    steps: int  # of the longest item
    least: np.ndarray  # least weight of each item
    telling: np.ndarray  # whether each vocabulary word is a telling one of an item
    place: np.ndarray  # row of each vocabulary word in the basis; -1 for words not in the block
    basis: np.ndarray
    vectors: np.ndarray


@dataclass
class LeakIndex:
    """The benchmark's items and the blocks they are compared in."""

    items: list[Item]
    vocabulary: pa.Array
    rarity: np.ndarray  # of each vocabulary word
    blocks: list[Block]


def _document_counts(vocabulary: pa.Array):
    """Documents that hold each benchmark word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches):
            bounds, codes, words = split_words(batch["text"])
            known = pc.fill_null(pc.index_in(_plain(words), vocabulary), len(vocabulary)).to_numpy()[codes]
            rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            held = known < len(vocabulary)
            pairs = np.unique(rows[held] * len(counts) + known[held])
            counts += np.bincount(pairs % len(counts), minlength=len(counts))
            counts[-1] += batch.num_rows
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["word", "n"])

    return run


def _decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Right singular vectors of each block of items, given as ``words, weights``."""
    for batch in batches:
        for number, rows in zip(batch["block"].to_pylist(), batch["rows"].to_pylist(), strict=True):
            words = np.unique(np.concatenate([r["words"] for r in rows]))
            matrix = np.zeros((len(rows), len(words)))
            for line, r in zip(matrix, rows, strict=True):
                line[np.searchsorted(words, r["words"])] = r["weights"]
            _, sizes, directions = np.linalg.svd(matrix, full_matrices=False)
            basis = directions[sizes > 1e-9 * sizes[0]].T
            columns = [pa.array([number]), pa.array([words.tolist()]), pa.array([basis.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "words", "basis"])


def _blocks(spark: SparkSession, items: list[Item], weights: np.ndarray) -> Iterator[Block]:
    """Cut the items into blocks of similar length and least weight."""
    least = np.array([item.least_weight(weights**2) for item in items])
    alike: dict[tuple[int, int], list[int]] = {}
    for i, item in enumerate(items):
        alike.setdefault((item.steps.bit_length(), int(np.log10(least[i]))), []).append(i)
    parts = [same[i : i + BLOCK] for same in alike.values() for i in range(0, len(same), BLOCK)]
    held = [np.unique(item.words) for item in items]
    rows = [(b, [(held[i].tolist(), weights[held[i]].tolist()) for i in part]) for b, part in enumerate(parts)]
    sets = spark.createDataFrame(rows, "block long, rows array<struct<words: array<long>, weights: array<double>>>")
    for r in sets.mapInArrow(_decompose, "block long, words array<long>, basis binary").toLocalIterator():
        part = parts[r.block]
        place = np.full(len(weights) + 1, -1)
        place[r.words] = np.arange(len(r.words))
        basis = np.frombuffer(r.basis).reshape(len(r.words), -1) * weights[r.words, None]
        vectors = np.array([basis[place[held[i]]].sum(axis=0) for i in part])
        telling = np.zeros(len(weights) + 1, bool)
        telling[[w for i in part for w in items[i].telling_words(weights)]] = True
        yield Block(np.array(part), max(items[i].steps for i in part), least[part], telling, place, basis, vectors)


def build_index(documents: DataFrame, benchmark: DataFrame) -> LeakIndex | None:
    """Index a benchmark of ``item_id, text`` and, if it has one, ``answer``.

    The benchmark is the set of queries and must fit into a task; the rarity of
    its words is counted over all documents.  Without any words there is no
    index.
    """
    spark = documents.sparkSession
    answer = benchmark["answer"] if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).where("item_id IS NOT NULL").collect()
    texts = [(r.item_id, w, plain_words(r.answer) or w[-ANSWER_WORDS:]) for r in rows if (w := plain_words(r.text))]
    if not texts:
        return None
    vocabulary = pa.array(sorted({w for _, words, answer in texts for w in words + answer}))
    size = len(vocabulary)
    counted = documents.select("text").mapInArrow(_document_counts(vocabulary), "word long, n long")
    counts = np.zeros(size + 1)
    for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect():  # one row per benchmark word
        counts[r.word] = r.n
    rarity = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
    number = {w: i for i, w in enumerate(vocabulary.to_pylist())}
    items = [Item(i, [number[w] for w in words], [number[w] for w in answer]) for i, words, answer in texts]
    return LeakIndex(items, vocabulary, rarity, list(_blocks(spark, items, rarity**2)))


def _sums(values: np.ndarray, n: int) -> np.ndarray:
    """Sum of each value and the ``n - 1`` after it, as far as there are any."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)))
    return total[np.minimum(np.arange(len(values)) + n, len(values))] - total[:-1]


def _likely_places(index: LeakIndex, numbers: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Steps from which a stretch may hold an item, and the items.

    ``starts`` are the places in ``numbers`` where steps begin.
    """
    lengths = np.diff(np.append(starts, len(numbers)))
    step = np.repeat(np.arange(len(starts)), lengths)
    for block in index.blocks:
        told = np.bincount(step[block.telling[numbers]], minlength=len(starts))
        open_ = np.flatnonzero(_sums(told, block.steps))
        if not len(open_):
            continue
        # Steps that any of these stretches has.
        needed = np.bincount(open_, minlength=len(starts) + 1)
        needed -= np.bincount(np.minimum(open_ + block.steps, len(starts)), minlength=len(starts) + 1)
        needed = np.flatnonzero(np.cumsum(needed[:-1]))
        # A little less, for rounding.
        least = 0.999 * block.least
        for first in range(0, len(needed), COMPARED_STEPS):
            # The last stretches reach into the steps of the next part.
            part = needed[first : first + COMPARED_STEPS + block.steps]
            places = block.place[numbers[spread(starts[part], lengths[part])]]
            held = places >= 0
            filled, begin = np.unique(np.repeat(np.arange(len(part)), lengths[part])[held], return_index=True)
            products = np.zeros((len(part), len(block.items)))
            products[filled] = np.add.reduceat(block.basis[places[held]], begin) @ block.vectors.T
            row, item = np.nonzero(_sums(products, block.steps)[:COMPARED_STEPS] >= least)
            yield part[row], block.items[item]


def _cosine(index: LeakIndex, item: list[int], text: np.ndarray) -> float:
    """Cosine of an item and a text over the words of the benchmark."""
    a, b = (np.bincount(x, minlength=len(index.rarity)) * index.rarity for x in (item, text[text < len(index.rarity)]))
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items that documents hold.

    Returns a row for each document and item found in it: ``doc_id, item_id``,
    the ``share`` of the item's words that stand there in order, and the
    ``cosine`` of the item and that stretch of text over the words of the
    benchmark.  Case and marks do not matter.  NULL and
    empty texts hold nothing.
    """
    kind, item_kind = documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {kind.simpleString()}, item_id {item_kind.simpleString()}, share double, cosine double"
    index = build_index(documents, benchmark)
    if index is None:
        return documents.sparkSession.createDataFrame([], schema)
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches):
            bounds, codes, vocabulary = split_words(batch["text"])
            plain = _plain(vocabulary)
            filled = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[codes]
            bounds = np.concatenate(([0], np.cumsum(filled)))[bounds]
            numbers = pc.fill_null(pc.index_in(plain, index.vocabulary), len(index.vocabulary)).to_numpy()[codes[filled]]
            steps = -(-np.diff(bounds) // STEP)
            starts = np.repeat(bounds[:-1], steps) + STEP * spread(np.zeros(len(steps), np.int64), steps)
            owner = np.repeat(np.arange(len(steps)), steps)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for places, found in _likely_places(index, numbers, starts):
                for row, start, i in zip(owner[places].tolist(), starts[places].tolist(), found.tolist(), strict=True):
                    item = index.items[i]
                    around = numbers[start : min(start + STEP * item.steps, bounds[row + 1])]
                    text = around.tolist()
                    share = common_words(item.words, text) / len(item.words)
                    if share >= COPIED or (share >= REWORDED and _contains(text, item.answer)):
                        best[row, i] = max(best.get((row, i), (0.0, 0.0)), (share, _cosine(index, item.words, around)))
            rows = pa.array([row for row, _ in best], pa.int64())
            ids = pa.array([index.items[i].item_id for _, i in best], to_arrow_type(item_kind))
            share, cosine = (pa.array([b[i] for b in best.values()], pa.float64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), ids, share, cosine], ["doc_id", "item_id", "share", "cosine"]
            )

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
