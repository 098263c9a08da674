"""Token ids of many texts from the ids of their distinct parts."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

# Distinct strings whose ids a worker keeps by default.
KEPT_STRINGS = 500_000


def packed(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + size - 1`` of each run, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Codebook:
    """Ids of strings, encoded when first seen.

    ``encode`` takes a list of new strings and returns the ids of each as bytes
    of little-endian unsigned 32-bit integers.  Beyond ``kept`` distinct strings,
    the later half is forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kept: int = KEPT_STRINGS) -> None:
        self._encode = encode
        self._kept = kept
        self._known: dict[str, bytes] = {}

    def ids(self, strings: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings at ``codes``, in order, and where each begins.

        The second array has one more entry, the number of all ids.
        """
        words = strings.to_pylist()
        found = list(map(self._known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = [words[i] for i in missing]
            for i, word, ids in zip(missing, new, self._encode(new), strict=True):
                found[i] = self._known[word] = ids
            if len(self._known) > self._kept:
                self._known = dict(islice(self._known.items(), self._kept // 2))  # the first are the common ones
        flat = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        own = sizes[codes]
        return flat[spread(starts[codes], own)], np.concatenate(([0], np.cumsum(own)))
