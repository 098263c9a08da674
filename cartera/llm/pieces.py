"""SentencePiece encoding and decoding of whole corpora.

A text's encoding ends in one certain piece, and so does that of each of its
prefixes.  An automaton finds the pieces that end at a position; the right one
is that which, next to the last piece of the prefix before it, would not be
merged differently.  Once every prefix has its last piece, the ids follow from
the end of the text backwards.  Time is in proportion to the text, however long
a word is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.tokens import Codebook, packed, spread
from cartera.llm.words import slices
from cartera.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
# Pairs of pieces whose compatibility a worker remembers; it starts anew beyond.
KEPT_PAIRS = 1_000_000
# Distinct segments whose ids a worker keeps.  More save little time: most of
# the others are rare.
KEPT_SEGMENTS = 200_000


class PieceModel:
    """Encodes and decodes with the pieces and scores of a model file.

    The model must be of the BPE kind with byte fallback, keep white space as it
    is, and have no piece in which a space follows another character.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bos, self.eos = model.bos_id(), model.eos_id()
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self._pieces = {i: model.id_to_piece(i) for i in ids if i not in special}
        self._id = {piece: i for i, piece in self._pieces.items()}
        self._score = {piece: model.get_score(i) for piece, i in self._id.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self._id):
            raise ValueError("a piece has a space after another character")
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._id.items():
            if self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()
        self._fits: dict[int, bool] = {}
        contents = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else " ⁇ ".encode() if model.is_unknown(i)
            else self._pieces.get(i, "").replace(SPACE, " ").encode()
            for i in ids
        ]
        self._content = np.frombuffer(b"".join(contents), np.uint8)
        self._size = np.array([len(c) for c in contents])
        self._start = np.cumsum(self._size) - self._size
        self.codebook = Codebook(lambda segments: [self._encode_segment(SPACE + s) for s in segments], KEPT_SEGMENTS)

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored adjacent pair, the first of equals, until none is left."""
        parts = list(text)
        while True:
            scores = [self._score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when they stand side by side."""
        pair = left << 32 | right
        if pair not in self._fits:
            if len(self._fits) >= KEPT_PAIRS:
                self._fits = {}
            a, b = self._pieces[left], self._pieces[right]
            self._fits[pair] = self._merged(a + b) == [a, b]
        return self._fits[pair]

    def _encode_segment(self, text: str) -> bytes:
        """Ids of a text that has spaces only at its start."""
        last: list[int] = [-1] * len(text)  # of each prefix; -1: a character without a piece
        for end, (piece, size) in self._automaton.iter(text):
            before = end - size
            if before < 0 or last[before] < 0 or self._compatible(last[before], piece):
                last[end] = piece
        ids: list[int] = []
        end = len(text) - 1
        while end >= 0:
            if last[end] < 0:
                ids.extend(self._bytes[b] for b in reversed(text[end].encode()))
                end -= 1
            else:
                ids.append(last[end])
                end -= len(self._pieces[last[end]])
        return packed(ids[::-1])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, with begin and end, as unsigned 32-bit integers."""
        texts = pc.fill_null(texts, "")
        # Segments begin at a run of spaces, whose first is left out.  Where no
        # two spaces meet, these are simply the parts between spaces.
        odd = pc.match_substring_regex(texts, f"^ |  | $|{SPACE}|^$").to_numpy(zero_copy_only=False)
        simple, others = np.flatnonzero(~odd), np.flatnonzero(odd)
        cut = [
            [s[1:] for s in re.findall(f"{SPACE}+[^{SPACE}]*", (SPACE + t).replace(" ", SPACE))] if t else []
            for t in texts.take(pa.array(others)).to_pylist()
        ]
        segments = pa.concat_arrays(
            [pc.split_pattern(texts.take(pa.array(simple)), " "), pa.array(cut, pa.list_(pa.string()))]
        )
        flat = segments.flatten().dictionary_encode()
        ids, starts = self.codebook.ids(flat.dictionary, flat.indices.to_numpy(zero_copy_only=False))
        bounds = starts[segments.offsets.to_numpy()]
        begin, end = (packed([i]) for i in (self.bos, self.eos))
        encoded = [b""] * len(texts)
        for row, a, b in zip(np.concatenate((simple, others)).tolist(), bounds[:-1], bounds[1:], strict=True):
            encoded[row] = begin + ids[a:b].tobytes() + end
        return encoded

    def decode(self, encoded: list[bytes]) -> list[str]:
        """Texts of ids given as unsigned 32-bit integers."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        sizes = self._size[ids]
        content = self._content[spread(self._start[ids], sizes)].tobytes()
        # The space that encoding puts before a text; a space given as a byte stays.
        ids = np.append(ids, self._bytes[0x20])
        visible = np.append(np.flatnonzero(sizes), len(sizes))
        cuts = np.cumsum([0, *(len(e) // 4 for e in encoded)])
        first = ids[visible[np.searchsorted(visible, cuts[:-1])]]
        added = (first != self._bytes[0x20]) & (self._content[self._start[first]] == 0x20)
        ends = np.concatenate(([0], np.cumsum(sizes)))[cuts]
        begins = np.minimum(ends[:-1] + added, ends[1:])
        return [_readable(content[a:b]) for a, b in zip(begins.tolist(), ends[1:].tolist(), strict=True)]


def _readable(content: bytes) -> str:
    """Text of UTF-8 bytes, with a mark for each byte that belongs to no character."""
    try:
        return content.decode()
    except UnicodeDecodeError as e:
        return content[: e.start].decode() + "�" + _readable(content[e.start + 1 :])


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model of a file, read once per worker."""
    return PieceModel(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Encode whole texts with a SentencePiece model file.

    Returns ``doc_id`` and ``ids``: begin, pieces and end as little-endian
    unsigned 32-bit integers, the same as the sentencepiece library gives.  NULL
    counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = pa.array(load_model(model).encode(batch["text"]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` of each row's ``ids`` to ``doc_id, ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            texts = pa.array(load_model(model).decode(batch["ids"].to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")


def model_path(folder: str | None = None) -> str:
    """The model file in a folder of tokenizers, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of pieces, and digests of its ids and of the text
    decoded from them."""
    model = model_path()
    return decode_pieces(encode_pieces(read_table(spark, sf_dir, "documents"), model), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
