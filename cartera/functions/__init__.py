"""Column-level functions: every one returns a Spark ``Column`` built from
``pyspark.sql.functions``, so it stays inside whole-stage code generation."""

from cartera.functions.dates import parse_date
from cartera.functions.levels import balance_level, bucketize, continues_run

__all__ = [
    "balance_level",
    "bucketize",
    "continues_run",
    "parse_date",
]
