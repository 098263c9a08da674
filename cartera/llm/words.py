"""Words of whole batches of texts as numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text handled at once inside a task; bounds a task's memory.
SLICE_BYTES = 8_000_000


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or of
    token ids given as lists.

    A single longer text stays whole, in a slice of its own.  After the last one,
    memory that Arrow no longer needs goes back to the system, as the worker
    stays for later tasks.
    """
    for batch in batches:
        ids = pa.types.is_list(batch[column].type)
        sizes = pc.multiply(pc.list_value_length(batch[column]), 4) if ids else pc.binary_length(batch[column])
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, of each text.

    Returns ``(bounds, codes, vocabulary)``: the words of text ``i`` are
    ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.  NULL counts as empty.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = words.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    bounds = words.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    empty = pc.index(flat.dictionary, "").as_py()
    if empty >= 0:  # white space at an end of a text
        keep = codes != empty
        bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        codes = codes[keep]
    return bounds, codes, flat.dictionary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


class WindowHashes:
    """Hashes of every run of consecutive words, in constant time each.

    ``of(n)[p]`` identifies the word sequence ``p .. p + n - 1``; it is a sum of
    word hashes weighted by powers of an odd number, modulo 2**64, so equal
    sequences get equal hashes wherever they stand.
    """

    def __init__(self, hashes: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        n = len(hashes)
        power = np.full(n + 1, base, np.uint64)
        power[0] = 1
        self._inverse = np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
        self._inverse[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self._inverse, out=self._inverse)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * power[:-1], out=self._sums[1:])

    def of(self, n: int) -> np.ndarray:
        """One hash for each start at which ``n`` words follow."""
        if len(self._sums) <= n:
            return np.zeros(0, np.uint64)
        found = (self._sums[n:] - self._sums[:-n]) * self._inverse[: len(self._sums) - n]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Values cut at ``bounds`` as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
