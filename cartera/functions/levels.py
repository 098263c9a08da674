"""Balance levels and run continuation flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Balance levels: (label, inclusive lower bound in pesos), lowest first.
# Below the first bound, a NULL balance and a missing month are all N0.
LEVEL_BOUNDS = [("N1", 300000), ("N2", 1000000), ("N3", 3000000), ("N4", 5000000)]
BASE_LEVEL = "N0"


def bucketize(value: Column | str, bounds: list[tuple[str, int]], base: str) -> Column:
    """Label of the highest inclusive lower bound ``value`` reaches, ``base``
    below the first bound or when ``value`` is NULL.  ``bounds`` are
    (label, bound) pairs in ascending order."""
    c = F.col(value) if isinstance(value, str) else value
    label = F.lit(base)
    for name, bound in bounds:
        label = F.when(c >= F.lit(bound), F.lit(name)).otherwise(label)
    return label


def balance_level(saldo: Column | str) -> Column:
    """Map a balance to its level; each lower bound is inclusive.

    NULL and negative balances are ``N0`` like any balance under 300,000.
    """
    return bucketize(saldo, LEVEL_BOUNDS, BASE_LEVEL)


def continues_run(state: Column | str, previous: Column | str) -> Column:
    """1 on a partition's first row or when the state is unchanged, else 0."""
    s = F.col(state) if isinstance(state, str) else state
    p = F.col(previous) if isinstance(previous, str) else previous
    return F.when(p.isNull() | (s == p), F.lit(1)).otherwise(F.lit(0))
