"""Token ids of a corpus as flat binary files.

The documents are sorted by ``doc_id`` and written as shards.  A shard has three
files of little-endian integers: the ids of all its documents, one after the
other; where each document begins, as 64-bit offsets counted within the shard;
and the documents' own numbers.  A shard's place in the corpus, its base, is the
number of ids in the shards before it.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartera.llm.storage import stored, work_dir
from cartera.llm.tokens import Codebook, packed
from cartera.llm.words import slices, split_words
from cartera.sources.tables import read_table

# Id written after each document.
END_ID = 1

# Lower-case Latin letters, then ASCII punctuation other than apostrophes and the
# angle brackets and bars of special tokens.
_PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:;=?-@\[-`{}~]*)")


class WordTokenizer:
    """Encodes texts with a tokenizer file whose tokens never span white space."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self._model = self._tokenizer.model
        self._letters = {c: self._letter(c) for c in map(chr, range(0x21, 0x100)) if _PLAIN_WORD.fullmatch(c)}
        self._runs: dict[str, list[int]] = {"": []}
        self.codebook = Codebook(self._encode)

    def _letter(self, character: str) -> str:
        """The stand-ins that the tokenizer's model has for a character's bytes."""
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(character)[0][0]

    def _run(self, run: str) -> list[int]:
        """Ids of letters only or of punctuation only, which nothing splits."""
        if run not in self._runs:
            if len(self._runs) > 200_000:
                self._runs = {"": []}
            letters = run if run.isascii() else "".join(map(self._letters.__getitem__, run))
            self._runs[run] = [t.id for t in self._model.tokenize(letters)]
        return self._runs[run]

    def _encode(self, words: list[str]) -> list[bytes]:
        encoded: list[list[int] | None] = []
        for word in words:
            # Lower-casing Latin-1 letters is what the file's own rules do to them.
            plain = _PLAIN_WORD.fullmatch(word.lower()) if word.isascii() or max(word) <= "ÿ" else None
            encoded.append(self._run(plain[1]) + self._run(plain[2]) if plain else None)
        others = [i for i, ids in enumerate(encoded) if ids is None]
        full = self._tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, found in zip(others, full, strict=True):
            encoded[i] = found.ids
        return list(map(packed, encoded))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and where each text begins."""
        bounds, codes, vocabulary = split_words(texts)
        ids, starts = self.codebook.ids(vocabulary, codes)
        bounds = starts[bounds]
        return np.insert(ids, bounds[1:], END_ID).astype(self.dtype), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once per worker."""
    return WordTokenizer(path)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, shards: int | None = None) -> DataFrame:
    """Write the ids of all texts, in ascending order of ``doc_id``.

    ``folder`` is a path or URI that all executors reach.  Returns one row per
    shard: ``shard, path`` (of its files, without their endings), ``n_docs,
    n_ids, id_bytes`` and ``base``.  A task that runs again writes files of its
    own, and only those of the run that counts are listed.  NULL texts are empty.
    """
    shards = shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06}-{uuid.uuid4().hex[:8]}"
        encoder = load_tokenizer(tokenizer)
        n_docs = n_ids = 0
        with (
            store.open_output_stream(f"{root}/{name}.ids") as ids_file,
            store.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
            store.open_output_stream(f"{root}/{name}.docs") as docs_file,
        ):
            for batch in slices(batches):
                ids, starts = encoder.encode(batch["text"])
                ids_file.write(ids.tobytes())
                offsets_file.write((starts[:-1] + n_ids).astype("<i8").tobytes())
                docs_file.write(batch["doc_id"].to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs += batch.num_rows
                n_ids += len(ids)
        if n_docs:
            row = {"shard": shard, "path": f"{folder}/{name}", "n_docs": n_docs, "n_ids": n_ids, "id_bytes": encoder.dtype.itemsize}
            yield pa.RecordBatch.from_pylist([row])

    written = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "shard long, path string, n_docs long, n_ids long, id_bytes long"),
        "token-shards",
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return written.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _open(path: str) -> pa.NativeFile:
    """A file for reading at any place; a local one is mapped into memory."""
    store, name = fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)
    return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)


def read_token_files(shards: DataFrame) -> DataFrame:
    """Read written shards back, a row per document.

    Returns ``doc_id, start`` (the number of ids of all documents before it) and
    ``ids``, as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with _open(shard["path"] + ".offsets") as f, _open(shard["path"] + ".docs") as g:
                offsets = np.append(np.frombuffer(f.read(), "<i8"), shard["n_ids"])
                doc_ids = np.frombuffer(g.read(), "<i8")
                width = shard["id_bytes"]
                with _open(shard["path"] + ".ids") as ids_file:
                    for a in range(0, len(doc_ids), 1000):
                        cuts = offsets[a : a + 1001]
                        held = ids_file.read_at(int(cuts[-1] - cuts[0]) * width, int(cuts[0]) * width)
                        ids = np.frombuffer(held, f"<u{width}").astype("<u4")
                        texts = [ids[x:y].tobytes() for x, y in zip(cuts[:-1] - cuts[0], cuts[1:] - cuts[0], strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids[a : a + 1000]), pa.array(cuts[:-1] + shard["base"]), pa.array(texts, pa.binary())],
                            ["doc_id", "start", "ids"],
                        )

    n = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(n).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give every document's
    place, number of ids and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_token_files(read_table(spark, sf_dir, "documents"), tokenizer, work_dir(spark, "token-files"))
    return read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
