"""Byte-level BPE encoding and decoding of whole corpora.

The merges of a vocabulary are replayed over all new words of a task together:
an index from each mergeable pair to the places where it stands applies one
merge after the other, in rank order, and only the pairs next to a merged place
are looked at again.  Each distinct word is merged once, however often it occurs.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.tokens import Codebook, spread
from cartera.llm.words import slices
from cartera.sources.tables import read_table

# How texts are split before merging; L, N and S stand for the letters, numbers
# and white space that the tiktoken library knows.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"
# Distinct segments whose ids a worker keeps.
KEPT_SEGMENTS = 100_000
# Places that enter the index at once; bounds a task's memory.
NOTED_PLACES = 500_000


@lru_cache
def _members(kind: str) -> str:
    """Ranges of the characters that a class such as ``\\s`` has in tiktoken.

    Each library follows another version of Unicode.
    """
    single = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    codes = np.fromiter(map(ord, single.decode(single.encode_ordinary(every))), np.int64)
    ends = np.flatnonzero(np.diff(codes, append=-1) != 1)
    starts = np.concatenate(([0], ends[:-1] + 1))
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in zip(codes[starts].tolist(), codes[ends].tolist(), strict=True))


class BytePairModel:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self._rank = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._gap = max(self._rank.values()) + 1  # stands for no token
        self._byte = np.array([self._rank[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (self._rank[token[:i]] * (self._gap + 1) + self._rank[token[i:]], rank)
            for token, rank in self._rank.items()
            for i in range(1, len(token))
            if token[:i] in self._rank and token[i:] in self._rank
        )
        self._pairs, self._made = np.array(pairs or [(-1, 0)], np.int64).T.copy()
        # Tokens that can stand in a pair of lower rank than their own.
        self._gives_way = np.zeros(self._gap, bool)
        for side in (self._pairs // (self._gap + 1), self._pairs % (self._gap + 1)):
            self._gives_way[side[side > self._made]] = True
        classes = {"L": _members(r"\p{L}"), "N": _members(r"\p{N}"), "S": _members(r"\s")}
        # Contractions hold no capital letters, so these only stand for classes.
        self._split = re.compile(re.sub("[LNS]", lambda m: classes[m[0]], SPLIT)).findall
        # Texts that can't be cut at every space: it must stand before a word.
        self._odd = rf"\x00| $| [\s\v\x{{1c}}-\x{{1f}}\x{{85}}\pZ]"
        self._segments = re.compile(rf"[{classes['S']}]*[^{classes['S']}]+|[{classes['S']}]+").findall
        token = {rank: token for token, rank in self._rank.items()}
        contents = [token.get(i, b"") for i in range(self._gap)]
        self._content = np.frombuffer(b"".join(contents), np.uint8)
        self._size = np.array([len(c) for c in contents])
        self._start = np.cumsum(self._size) - self._size
        self._codebook = Codebook(self._encode_segments, KEPT_SEGMENTS)

    def _pair_ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Rank of the token that each pair of tokens makes, or the gap."""
        keys = left * np.int64(self._gap + 1) + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._made[at], self._gap)

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words after all merges, and how many each word has.

        The words lie in one array, with a gap before and behind each.  Where
        several places of a word can be merged with the same rank, the first
        comes first; if that may allow a merge of lower rank, the others wait.
        """
        gap = self._gap
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = 1 + np.cumsum(lengths + 1) - (lengths + 1)
        parts = np.full(lengths.sum() + len(words) + 1, gap, np.int32)
        parts[spread(starts, lengths)] = self._byte[np.frombuffer(b"".join(words), np.uint8)]
        before, after = (np.arange(len(parts), dtype=np.int32) + step for step in (-1, 1))
        rank_at = np.full(len(parts), gap, np.int32)  # of the pair that begins at each place
        places: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def note(left: np.ndarray) -> None:
            """Enter the pairs that begin at these places into the index."""
            rank_at[left] = found = self._pair_ranks(parts[left], parts[after[left]])
            left, found = left[found < gap], found[found < gap]
            order = np.argsort(found, kind="stable")
            left, found = left[order], found[order]
            cuts = np.flatnonzero(found != np.append(-1, found[:-1])).tolist()
            for a, b in pairwise([*cuts, len(found)]):
                rank = int(found[a])
                if rank not in places:
                    places[rank] = []
                    heappush(ranks, rank)
                places[rank].append(left[a:b])

        for start in range(1, len(parts) - 1, NOTED_PLACES):
            note(np.arange(start, min(start + NOTED_PLACES, len(parts) - 1)))
        while ranks:
            rank = heappop(ranks)
            left = np.concatenate(places.pop(rank))
            left = np.sort(left[rank_at[left] == rank])  # the others were merged otherwise since
            if not len(left):
                continue
            left = every = left[np.append(True, left[1:] != left[:-1])]
            if (linked := left[1:] == after[left[:-1]]).any():  # as in a run of equal letters
                n = np.arange(len(left))
                begin = np.maximum.accumulate(np.where(np.append(False, linked), 0, n))
                left = left[(n - begin) % 2 == 0]
            if self._gives_way[rank]:
                next_to = parts[before[left]]
                next_to[1:][left[1:] == after[after[left[:-1]]]] = rank
                lower = np.minimum(self._pair_ranks(next_to, rank), self._pair_ranks(rank, parts[after[after[left]]])) < rank
                if lower.any():
                    word = np.searchsorted(starts, left, side="right")
                    earlier = np.cumsum(lower) - lower
                    left = left[earlier == earlier[np.searchsorted(word, word)]]
                    places[rank] = [every]
                    heappush(ranks, rank)
            right = after[left]
            parts[left], parts[right], rank_at[right] = rank, gap, gap
            after[left] = after[right]
            before[after[left]] = left
            note(np.concatenate((before[left], left)))
        kept = parts < gap
        counts = np.concatenate(([0], np.cumsum(kept)))
        return parts[kept], counts[starts + lengths] - counts[starts]

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        """Ids of each segment, whose words are merged separately."""
        cut = list(map(self._split, segments))
        words = [word.encode() for found in cut for word in found]
        # A word that is a token is never merged from smaller ones.
        whole = np.array([self._rank.get(word, -1) for word in words], np.int64)
        open_ = np.flatnonzero(whole < 0)
        sizes = np.ones(len(words), np.int64)
        merged, sizes[open_] = self.merged([words[i] for i in open_.tolist()])
        ids = np.repeat(whole, sizes).astype("<u4")
        ids[np.repeat(whole < 0, sizes)] = merged
        ends = 4 * np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0, *map(len, cut)])]
        content = ids.tobytes()
        return [content[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, self._odd).to_numpy(zero_copy_only=False)
        simple, others = np.flatnonzero(~odd), np.flatnonzero(odd)
        # A segment is a word with the white space before it.
        segments = pa.concat_arrays(
            [
                pc.split_pattern(pc.replace_substring(texts.take(pa.array(simple)), " ", "\0 "), "\0"),
                pa.array([self._segments(t) for t in texts.take(pa.array(others)).to_pylist()], pa.list_(pa.string())),
            ]
        )
        flat = segments.flatten().dictionary_encode()
        ids, starts = self._codebook.ids(flat.dictionary, flat.indices.to_numpy(zero_copy_only=False))
        encoded = pa.ListArray.from_arrays(pa.array(starts[segments.offsets.to_numpy()], pa.int32()), pa.array(ids.astype(np.int32)))
        return encoded.take(pa.array(np.argsort(np.concatenate((simple, others)))))

    def decode(self, encoded: pa.ListArray) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        ids = encoded.flatten().to_numpy()
        sizes = self._size[ids]
        content = self._content[spread(self._start[ids], sizes)].tobytes()
        offsets = encoded.offsets.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes)))[offsets - offsets[0]].tolist()
        return [content[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=2)
def load_model(path: str) -> BytePairModel:
    """The model of a file, read once per worker."""
    return BytePairModel(path)


def encode_byte_pairs(documents: DataFrame, model: str) -> DataFrame:
    """Encode whole texts with the ranks of a ``.tiktoken`` file.

    Returns ``doc_id`` and ``ids``, the same as the tiktoken library gives
    without special tokens.  NULL counts as empty and has no ids; repeated rows
    stay, and other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], load_model(model).encode(batch["text"])], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_byte_pairs(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``content`` of each row's ``ids``, as bytes of UTF-8, to ``doc_id, ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            content = pa.array(load_model(model).decode(batch["ids"]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], content], ["doc_id", "ids", "content"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, content binary")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes
    decoded from them."""
    model = ranks_path()
    return decode_byte_pairs(encode_byte_pairs(read_table(spark, sf_dir, "documents"), model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        # Written as JSON, the ids are joined without a string for each.
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )
