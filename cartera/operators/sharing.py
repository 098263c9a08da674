"""Preparing customer tables for people who must not know the customers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block size of SHA-256 and the two padding bytes of a keyed hash (HMAC).
HASH_BLOCK, INNER_PAD, OUTER_PAD = 64, 0x36, 0x5C


def keyed_hash(col: Column | str, secret: str) -> Column:
    """HMAC-SHA256 of a value's text in lowercase hex; NULL stays NULL."""
    key = secret.encode()
    if len(key) > HASH_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (INNER_PAD, OUTER_PAD))
    value = (F.col(col) if isinstance(col, str) else col).cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value), 256))), 256)


def pseudonymize(df: DataFrame, secret: str, key: str = "identificacion", names: tuple[str, ...] = ("nombre",)) -> DataFrame:
    """Replace ``key`` by its keyed hash and remove the columns ``names``.

    One secret gives an ID the same pseudonym in every table.  Without the
    secret, trying all IDs finds nothing.  Spark shows the padded secret in the
    query plan: keep plans and event logs as private as the secret.
    """
    return df.withColumn(key, keyed_hash(key, secret)).drop(*names)
